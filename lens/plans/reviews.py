"""Review reports: review features, score distribution, length boxes, delay buckets.

The review feature table joins distinct reviews to distinct orders and to the
per-order value (aggregated on ``order_id`` first). The order-value quartile
edges are exact percentiles over the review rows (two passes, see
``lens.operators.quantiles``), applied as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import cut, token_count, whole_days
from lens.operators.quantiles import exact_quantiles
from lens.operators.ranking import with_scalars, top_k
from lens.plans.cleaning import normalise_comment
from lens.plans.enrich import distinct_items, distinct_orders, order_lines
from lens.sources.tables import Sources

DELAY_BUCKETS = ((0, 2, 5, 10, float("inf")), ("0–2d", "3–5d", "6–10d", ">10d"))
LENGTH_BUCKETS = ((0, 50, 100, 200, float("inf")), ("1–50", "51–100", "101–200", ">200"))

FEATURE_COLUMNS = ("review_id", "order_id", "review_score", "message", "review_length_chars",
                   "review_length_tokens", "order_value", "delay_days", "is_late",
                   "delay_bucket", "value_quartile", "length_bucket", "is_5star")


def review_feature_table(src: Sources) -> DataFrame:
    reviews = src.order_reviews.select("review_id", "order_id", "review_score",
                                       "review_comment_message")
    orders = distinct_orders(src, ("order_id", "order_delivered_customer_date",
                                   "order_estimated_delivery_date"))
    value = distinct_items(src).groupBy("order_id").agg(
        F.sum("price").cast("decimal(22,2)").alias("order_value"))
    joined = reviews.join(orders, "order_id", "left").join(value, "order_id", "left")
    message = F.lower(F.coalesce(F.col("review_comment_message"), F.lit("")))
    raw_delay = whole_days("order_estimated_delivery_date", "order_delivered_customer_date")
    delay = F.when(raw_delay.isNotNull(), F.greatest(raw_delay, F.lit(0)))
    base = joined.select(
        "review_id", "order_id", "review_score", message.alias("message"),
        F.length(message).cast("int").alias("review_length_chars"),
        token_count(message).alias("review_length_tokens"),
        "order_value", delay.cast("bigint").alias("delay_days"))
    q = exact_quantiles(base, ["order_value"], [0.25, 0.5, 0.75])["order_value"]
    v = F.col("order_value")
    if q[0.5] is None:
        quartile = F.lit(None).cast("int")
    else:
        quartile = (F.when(v.isNull(), None).when(v <= q[0.25], 1).when(v <= q[0.5], 2)
                    .when(v <= q[0.75], 3).otherwise(4))
    _, delay_label = cut("delay_days", *DELAY_BUCKETS)
    _, length_label = cut("review_length_chars", *LENGTH_BUCKETS)
    return base.select(
        *base.columns[:-1], "delay_days",
        F.coalesce(F.col("delay_days") > 0, F.lit(False)).alias("is_late"),
        delay_label.alias("delay_bucket"), quartile.cast("int").alias("value_quartile"),
        length_label.alias("length_bucket"),
        (F.col("review_score") == 5).alias("is_5star")).select(*FEATURE_COLUMNS)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: text measures, delivery delay, buckets, value quartile, five-star flag."""
    return review_feature_table(Sources(spark, data_dir))


def score_distribution(reviews: DataFrame) -> DataFrame:
    per_score = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    overall = reviews.agg(F.count(F.lit(1)).alias("all_reviews"),
                          F.avg(F.col("review_score").cast("double")).alias("mean_score"))
    return with_scalars(per_score, overall).select(
        "review_score", "reviews",
        (100.0 * F.col("reviews") / F.col("all_reviews")).alias("share_pct"), "mean_score")


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per score with share and the overall mean score."""
    return score_distribution(Sources(spark, data_dir).order_reviews)


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Box-plot statistics per group: quartiles (interpolated), whiskers at 1.5·IQR, outliers.

    Pass 1 computes count, extremes and exact quartiles per group (values of a
    group repeat heavily, so the per-group counters stay small); pass 2 joins
    those few rows back (broadcast) to find the whisker ends and outliers.
    """
    x = df.select(group_col, F.col(value_col).cast("double").alias("x"))
    first = x.groupBy(group_col).agg(
        F.count("x").alias("n"), F.min("x").alias("min"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("q"), F.max("x").alias("max"))
    first = first.select(group_col, "n", "min", F.col("q")[0].alias("q1"),
                         F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")
    fences = first.select(group_col, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    second = x.join(F.broadcast(fences), group_col).groupBy(group_col).agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))).alias("outliers"))
    return first.join(second, group_col).select(
        group_col, "n", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high",
        "outliers")


def review_length_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of comment length per score over reviews with a comment."""
    reviews = Sources(spark, data_dir).order_reviews.select(
        "review_score", F.length(normalise_comment("review_comment_message")).alias("len"))
    return box_stats(reviews.filter(F.col("len") > 0), "review_score", "len")


def review_length_box_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of comment length per score over all reviews."""
    feats = review_feature_table(Sources(spark, data_dir))
    return box_stats(feats, "review_score", "review_length_chars")


def score_by_bucket(features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    labels = DELAY_BUCKETS[1]
    per = (features.filter(F.col("delay_bucket").isNotNull()).groupBy("delay_bucket")
           .agg(F.avg(F.col("review_score").cast("double")).alias("mean_score"),
                F.count(F.lit(1)).alias("reviews")))
    dims = spark.createDataFrame(list(enumerate(labels, start=1)),
                                 "bucket_no int, delay_bucket string")
    return (F.broadcast(dims).join(per, "delay_bucket", "left")
            .select("bucket_no", "delay_bucket", "mean_score",
                    F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews")))


def review_score_by_delay_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and count per delivery-delay bucket, all buckets listed."""
    return score_by_bucket(review_feature_table(Sources(spark, data_dir)))


def delay_score_counts(features: DataFrame) -> DataFrame:
    return (features.filter(F.col("delay_days").isNotNull())
            .groupBy("review_score", "delay_days").agg(F.count(F.lit(1)).alias("reviews")))


def delay_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per (score, delay days) pair."""
    return delay_score_counts(review_feature_table(Sources(spark, data_dir)))


def delivery_vs_review_table(reviews: DataFrame, lines: DataFrame, k: int = 25) -> DataFrame:
    """Slowest-delivery categories with their mean review score.

    Each review meets its order's first line (smallest order_item_id), taken
    with a partial ``min_by`` aggregate per order before the join.
    """
    first = lines.groupBy("order_id").agg(
        F.min_by(F.struct("order_purchase_timestamp", "order_delivered_customer_date",
                          "delivery_days", "product_category_name_english"),
                 "order_item_id").alias("l")).select("order_id", "l.*")
    joined = reviews.select("order_id", "review_score").join(first, "order_id").filter(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("review_score").isNotNull()
        & F.col("product_category_name_english").isNotNull())
    per_cat = joined.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count(F.lit(1)).alias("reviews"))
    return top_k(per_cat, k, [F.desc("avg_delivery_days"), F.asc("category")])


def category_delivery_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days and review score of the 25 slowest categories."""
    src = Sources(spark, data_dir)
    lines = order_lines(src, (
        "order_id", "order_item_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "delivery_days", "product_category_name_english"))
    return delivery_vs_review_table(src.order_reviews, lines)

