"""Approximate distinct counts and quantiles for dashboards over the whole data.

Both are single-pass sketches with mergeable partial states (HyperLogLog
sketches, Greenwald-Khanna summaries), so the work is partial per task and
no exact per-value state is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.operators.ranking import with_scalars
from lens.plans.enrich import order_lines
from lens.sources.tables import Sources

#: log2 of the HyperLogLog sketch size: relative standard error about 0.4 %,
#: so the 2 % bound is about five standard errors.
SKETCH_LG_K = 16
#: Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str) -> F.Column:
    """HyperLogLog estimate of the distinct non-null values of ``col`` (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)), F.lit(0))


def entity_counts(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    from_items = items.agg(distinct_estimate("order_id").alias("orders"),
                           distinct_estimate("seller_id").alias("sellers"),
                           distinct_estimate("product_id").alias("products"))
    from_orders = orders.agg(distinct_estimate("customer_id").alias("customers"))
    from_people = customers.agg(distinct_estimate("customer_unique_id").alias("persons"))
    row = with_scalars(with_scalars(from_items, from_orders), from_people)
    return row.select("orders", "customers", "persons", "sellers", "products")


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct orders, customers, persons, sellers, products."""
    src = Sources(spark, data_dir)
    return entity_counts(src.raw("order_items"), src.raw("shop_orders"), src.raw("customers"))


def category_price_quartiles(lines: DataFrame) -> DataFrame:
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_cat = (lines.filter(F.col("product_category_name_english").isNotNull())
               .groupBy(F.col("product_category_name_english").alias("category"))
               .agg(F.count(F.lit(1)).alias("lines"), q.alias("q")))
    return per_cat.select("category", "lines", F.col("q")[0].alias("p25"),
                          F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_category_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per English category."""
    return category_price_quartiles(order_lines(Sources(spark, data_dir), (
        "price", "product_category_name_english")))
