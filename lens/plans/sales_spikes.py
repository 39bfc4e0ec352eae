"""Days on which a category sells far more than in the four weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lens.operators.ranking import with_scalars
from lens.plans.enrich import order_lines
from lens.sources.tables import Sources

DAYS_BEFORE = 28
SPIKE_SCORE = 3


def spikes(daily: DataFrame, days: int = DAYS_BEFORE, least_score: float = SPIKE_SCORE) -> DataFrame:
    """Score each day of each category against the ``days`` before it.

    ``daily`` has (category, day, revenue) for days with sales. The calendar is
    filled for every category from the first to the last day of all, so a
    window of rows is a window of days. It has one row per category and day, a
    size that does not grow with sales. Days without a full history, or whose
    history never varies, have no score.
    """
    range_of_days = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = with_scalars(daily.select("category").distinct(), range_of_days) \
        .select("category", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    filled = calendar.join(daily, ["category", "day"], "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(23,2)"))
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-days, -1)
    value = F.col("revenue").cast("double")
    full = F.count(F.lit(1)).over(before) == days
    varies = F.max("revenue").over(before) > F.min("revenue").over(before)
    spread = F.when(varies, F.stddev_samp(value).over(before)).otherwise(F.lit(0.0))
    return (filled.withColumn("expected", F.when(full, F.avg(value).over(before)))
            .withColumn("spread", F.when(full, spread))
            .withColumn("score", F.when(F.col("spread") > 0, (value - F.col("expected")) / F.col("spread")))
            .withColumn("is_spike", F.coalesce(F.col("score") > least_score, F.lit(False)))
            .select("category", "day", "revenue", "expected", "spread", "score", "is_spike"))


def category_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each category and day, what the four weeks before let expect, and whether it is a spike."""
    lines = order_lines(Sources(spark, data_dir), (
        "revenue", "order_purchase_timestamp", "product_category_name_english"))
    daily = (lines.where("product_category_name_english is not null and order_purchase_timestamp is not null")
             .groupBy(F.col("product_category_name_english").alias("category"),
                      F.to_date("order_purchase_timestamp").alias("day"))
             .agg(F.sum("revenue").cast("decimal(23,2)").alias("revenue")))
    return spikes(daily)
