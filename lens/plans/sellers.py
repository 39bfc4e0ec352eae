"""Seller reports: delivery and review performance per seller.

Review scores are averaged per order first (an order may have several
reviews), then attached to the order's lines, so a seller's score weighs each
sold line once. All aggregates are partial then final, which keeps the seller
holding a large share of the lines from gathering its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.plans.enrich import order_lines
from lens.sources.tables import Sources


def seller_scorecard(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, mean delivery days, late share, mean review score."""
    order_score = reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("order_score"))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    scored = lines.join(order_score, "order_id", "left")
    return scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
        F.avg(F.when(delivered, F.col("delivery_days").cast("double"))).alias("avg_delivery_days"),
        (100.0 * F.avg(F.when(delivered, F.col("is_delayed").cast("double")))).alias("late_pct"),
        F.avg("order_score").alias("avg_review_score"))


def seller_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue, delivery days, late share, review score."""
    src = Sources(spark, data_dir)
    lines = order_lines(src, ("order_id", "seller_id", "revenue", "order_delivered_customer_date",
                              "delivery_days", "is_delayed"))
    return seller_scorecard(lines, src.order_reviews)
