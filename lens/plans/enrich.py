"""Enriched order lines: the fact table every sales report reads.

One row per distinct item line, left-joined to its order, seller, product and
the category translation, with revenue and delivery measures. A report names the
columns it reads, and only the tables behind them are joined.

Plan shape: items and orders are each hash-partitioned on ``order_id`` once
and de-duplicated inside that partitioning; the line ⟕ order join then
reuses both partitionings and sort orders (two exchanges, not three).
Sellers and products grow with the data, so their joins are left to the
optimizer (adaptive execution turns them into broadcast joins when the
measured shuffle side is small and splits the hot-seller partition when it is
skewed). Only the category translation, a fixed lookup of a few dozen rows,
is broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import whole_days, year_month
from lens.sources.sinks import stage, write_parquet
from lens.sources.tables import Sources
from lens.session import work_path

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_delivered_customer_date", "order_estimated_delivery_date")

LINE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "revenue", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "seller_state",
    "product_category_name", "product_category_name_english", "product_weight_g",
    "product_volume_cm3", "delivery_days", "delay_days", "is_delayed", "is_early")


ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price",
                "freight_value")


def distinct_items(src: Sources, columns: tuple[str, ...] = ITEM_COLUMNS) -> DataFrame:
    """Distinct item lines, hash-partitioned on order_id."""
    return src.table("order_items", cluster_on=("order_id",), columns=columns)


def distinct_orders(src: Sources, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Distinct orders, hash-partitioned on order_id (so line ⟕ order needs no more shuffles)."""
    return src.table("shop_orders", cluster_on=("order_id",), columns=columns)


def category_lookup(src: Sources) -> DataFrame:
    """The category translation: a fixed lookup that does not grow with the data."""
    return F.broadcast(src.category_names)


#: Columns of the enriched lines by the table that brings them; the others come with the items.
FROM_ORDERS = frozenset({
    "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "delivery_days", "delay_days", "is_delayed", "is_early"})
FROM_SELLERS = frozenset({"seller_state", "seller_city"})
FROM_PRODUCTS = frozenset({"product_category_name", "product_category_name_english",
                           "product_weight_g", "product_volume_cm3"})


def order_lines(src: Sources, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """The enriched order-line table as a lazy plan (see module docstring).

    ``columns`` may be any of LINE_COLUMNS and ``seller_city``. Only the tables
    that bring them are joined: every join keeps each line once, so leaving
    one out changes no row.
    """
    needed = set(columns)
    lines = distinct_items(src).select(*ITEM_COLUMNS)
    if needed & FROM_ORDERS:
        lines = lines.join(distinct_orders(src).select(*ORDER_COLUMNS), "order_id", "left")
    if needed & FROM_SELLERS:
        lines = lines.join(src.sellers.select("seller_id", *FROM_SELLERS), "seller_id", "left")
    if needed & FROM_PRODUCTS:
        lines = lines.join(src.products.select(
            "product_id", "product_category_name", "product_weight_g",
            (F.col("product_length_cm") * F.col("product_height_cm")
             * F.col("product_width_cm")).alias("product_volume_cm3")), "product_id", "left")
    if "product_category_name_english" in needed:
        lines = lines.join(category_lookup(src), "product_category_name", "left")
    delay = whole_days("order_estimated_delivery_date", "order_delivered_customer_date")
    derived = {
        "revenue": F.col("price") + F.col("freight_value"),
        "delivery_days": whole_days("order_purchase_timestamp",
                                    "order_delivered_customer_date"),
        "delay_days": delay,
        "is_delayed": F.coalesce(delay > 0, F.lit(False)),
        "is_early": F.coalesce(delay < 0, F.lit(False)),
    }
    return lines.select(*[derived.get(c, F.col(c)).alias(c) for c in columns])


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched order-line table, write it, and return the written table."""
    return stage(spark, order_lines(Sources(spark, data_dir)), "enrich_order_lines", data_dir)


WIDE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "revenue", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "seller_city", "seller_state", "order_status", "order_purchase_timestamp",
    "product_category_name_english", "delivery_days", "purchase_month")


def wide_order_lines(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """Order lines with customer and seller-city fields added (the wide order table)."""
    if lines is None:
        lines = order_lines(src, (*LINE_COLUMNS, "seller_city"))
    else:
        lines = lines.join(src.sellers.select("seller_id", "seller_city"), "seller_id", "left")
    customers = src.customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state")
    wide = (lines.join(customers, "customer_id", "left")
            .withColumn("purchase_month", year_month("order_purchase_timestamp")))
    return wide.select(*WIDE_COLUMNS)


def wide_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide order table partitioned by purchase month; return it read back.

    Overwrite mode replaces the whole previous output, so a rewrite never
    leaves duplicates. No shuffle by month: a month holds a large share of the
    rows, so each task sorts its own rows by month and writes one file per
    month it holds. The table is read back with its declared schema so the
    month folders are not type-inferred.
    """
    wide = wide_order_lines(Sources(spark, data_dir))
    path = work_path(spark, "wide_orders", data_dir)
    write_parquet(wide, path, ("purchase_month",))
    return spark.read.schema(wide.schema).parquet(path).select(*WIDE_COLUMNS)
