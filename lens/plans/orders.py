"""Per-order summaries and payment reports.

Per-order aggregates are computed on the line and payment tables before any
join to orders (aggregate first, join after), so the joins see one row per
order instead of one per line or payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import year_month
from lens.operators.ranking import with_scalars
from lens.plans.enrich import category_lookup, distinct_items, distinct_orders
from lens.sources.tables import Sources

UNKNOWN = "Unknown"


def payment_summary_table(payments: DataFrame) -> DataFrame:
    """One row per order: first type, total paid, most instalments, payment count.

    Rows typed 'not_defined' are excluded; rows with a null type are kept.
    """
    kept = payments.filter(~F.col("payment_type").eqNullSafe(F.lit("not_defined")))
    return kept.groupBy("order_id").agg(
        F.min_by("payment_type", "payment_sequential").alias("payment_type"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_payment_value"),
        F.max("payment_installments").alias("num_installments"),
        F.count(F.lit(1)).alias("payment_count"))


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: first payment type, total paid, most instalments, payment count."""
    return payment_summary_table(Sources(spark, data_dir).order_payments)


def categorised_items(src: Sources) -> DataFrame:
    """Distinct item lines with their English category ('Unknown' when missing)."""
    products = src.products.select("product_id", "product_category_name", "product_weight_g")
    return (distinct_items(src)
            .join(products, "product_id", "left")
            .join(category_lookup(src), "product_category_name", "left")
            .withColumn("category", F.coalesce(F.col("product_category_name_english"),
                                               F.lit(UNKNOWN))))


def item_summary_table(lines: DataFrame) -> DataFrame:
    """One row per order: value, mean freight and weight, categories, lines, category list."""
    return lines.groupBy("order_id").agg(
        F.sum("price").cast("decimal(22,2)").alias("order_value"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        F.count_distinct("category").alias("distinct_categories"),
        F.count(F.lit(1)).alias("item_count"),
        F.array_join(F.array_sort(F.collect_set("category")), ", ").alias("category_list"))


def order_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: value, mean freight and weight, categories, lines and category list."""
    return item_summary_table(categorised_items(Sources(spark, data_dir)))


def payment_type_table(payments: DataFrame) -> DataFrame:
    """Payments per type with their share of all distinct payment rows."""
    per_type = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))
    total = per_type.agg(F.sum("payments").alias("all_payments"))
    return (with_scalars(per_type, total)
            .withColumn("share_pct", 100.0 * F.col("payments") / F.col("all_payments"))
            .drop("all_payments"))


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per payment type with their share."""
    return payment_type_table(Sources(spark, data_dir).order_payments)


def payment_month_table(payments: DataFrame, orders: DataFrame) -> DataFrame:
    purchase = orders.select("order_id", "order_purchase_timestamp")
    joined = payments.join(purchase, "order_id", "left").filter(
        F.col("order_purchase_timestamp").isNotNull())
    return (joined.groupBy(year_month("order_purchase_timestamp").alias("month"),
                           "payment_type")
            .agg(F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
                 F.count_distinct("order_id").alias("orders")))


def payment_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment value and distinct orders per purchase month and payment type."""
    src = Sources(spark, data_dir)
    return payment_month_table(src.order_payments,
                               distinct_orders(src, ("order_purchase_timestamp",)))


def installments_table(payments: DataFrame) -> DataFrame:
    """Payments, distinct orders, total and mean value per payment type and instalment count."""
    return payments.groupBy("payment_type",
                            F.col("payment_installments").alias("installments")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"))


def payment_installments_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, orders and value per payment type and instalment count."""
    return installments_table(Sources(spark, data_dir).order_payments)


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order whose payments differ from the price and freight of its lines, if only by one cent.

    Both sides are summed per order and joined in full, so orders without lines
    or without payments are found too.
    """
    src = Sources(spark, data_dir)
    lines = src.table("order_items", ("order_id",), ("price", "freight_value")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(F.col("price") + F.col("freight_value")).alias("charged"))
    payments = src.table("order_payments", ("order_id",), ("payment_value",)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("payment_value").alias("paid"))
    none = F.lit(0)
    both = lines.join(payments, "order_id", "full").select(
        "order_id", F.coalesce("item_count", none).alias("item_count"),
        F.coalesce("payment_count", none).alias("payment_count"),
        F.coalesce("charged", none).cast("decimal(23,2)").alias("charged"),
        F.coalesce("paid", none).cast("decimal(22,2)").alias("paid"))
    return both.where("charged <> paid") \
        .withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(24,2)"))
