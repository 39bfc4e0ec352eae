"""Incremental and streaming jobs over arriving batches of source rows.

Batches arrive as Parquet files in a source folder and are read with
Structured Streaming's file source; each run processes everything that has
arrived since the last one (``files_per_batch`` caps the files per micro-batch).
Common design:

* Repeated rows are removed with a streaming ``dropDuplicates`` on the row
  key. Its state lives in the checkpointed state store, partitioned across
  executors, so a row repeated in a later batch is never counted twice and a
  late row is never dropped (there is no watermark by design).
* Each micro-batch is written by ``foreachBatch`` into a folder named after
  its batch id with ``overwrite``. If the query restarts, Spark replays the
  unfinished batch with the same id and the same rows, which rewrites the
  same folder: no loss, no double counting.
* Tables with one row per key (monthly revenue, the order store) are merged in
  place, see ``keyed_store``. Daily review scores are kept as small per-batch
  delta tables and read back as the sum of all deltas.

Outputs and checkpoints are folders under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import whole_days, year_month
from lens.plans.enrich import category_lookup
from lens.session import work_path
from lens.sources.tables import ROW_KEYS, SCHEMAS, Sources, parse_dates
from lens.streaming.keyed_store import KeyedStore, add_up, replace_rows


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None],
                checkpoint: str) -> None:
    """Run ``stream`` to the end of the available input through ``sink``."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batch folders under ``path``; an empty table when no batch was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- monthly revenue -------------------------------------------------------------------

LINE_TOTALS = {"revenue": "decimal(23,2)", "items": "bigint"}
ORDER_TOTALS = {"orders": "bigint"}


def _monthly_store(spark: SparkSession, path: str, totals: dict[str, str]) -> KeyedStore:
    columns = ", ".join(f"{name} {kind}" for name, kind in totals.items())
    return KeyedStore(spark, path, "month", f"month string, {columns}", buckets=1)


def monthly_revenue_stream(spark: SparkSession, source_dir: str, orders: DataFrame,
                           out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep monthly revenue, distinct orders and distinct lines current.

    Two streaming queries share the item source: distinct lines add to the
    revenue and lines of their purchase month; distinct order ids add to its
    orders (an order counts once, in the batch where its first line arrives).
    Both tables hold one row per month, updated in place. ``orders`` is read
    whole and joined to each micro-batch.
    """
    purchase = orders.select("order_id", year_month("order_purchase_timestamp").alias("month"))
    items = read_batches(spark, source_dir, "order_items", files_per_batch)
    lines_store = _monthly_store(spark, f"{out_dir}/lines", LINE_TOTALS)
    orders_store = _monthly_store(spark, f"{out_dir}/orders", ORDER_TOTALS)

    def by_month(batch: DataFrame):
        return batch.join(purchase, "order_id").filter(F.col("month").isNotNull()).groupBy("month")

    def line_sink(batch: DataFrame, batch_id: int) -> None:
        lines_store.merge(by_month(batch).agg(
            F.sum(F.col("price") + F.col("freight_value")).cast("decimal(23,2)").alias("revenue"),
            F.count(F.lit(1)).alias("items")), batch_id, add_up("month", LINE_TOTALS))

    def order_sink(batch: DataFrame, batch_id: int) -> None:
        orders_store.merge(by_month(batch).agg(F.count(F.lit(1)).alias("orders")), batch_id, add_up("month", ORDER_TOTALS))

    run_stream(items.dropDuplicates(list(ROW_KEYS["order_items"])), line_sink,
               f"{checkpoint_dir}/lines")
    run_stream(items.select("order_id").dropDuplicates(["order_id"]), order_sink,
               f"{checkpoint_dir}/orders")
    return monthly_result(spark, out_dir)


def monthly_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of each month."""
    lines = _monthly_store(spark, f"{out_dir}/lines", LINE_TOTALS).read()
    return lines.join(_monthly_store(spark, f"{out_dir}/orders", ORDER_TOTALS).read(), "month") \
        .select("month", "revenue", "orders", "items")


def stream_monthly_revenue(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    """Monthly revenue kept current from item batches arriving in ``source_dir``."""
    src = Sources(spark, data_dir)
    out = work_path(spark, "stream_monthly_revenue", source_dir)
    return monthly_revenue_stream(spark, source_dir, src.shop_orders, f"{out}/months",
                                  f"{out}/months_checkpoint")


# --- daily review scores ---------------------------------------------------------------

REVIEW_DELTA = "review_date date, reviews bigint, score_sum bigint, low_scores bigint"


def review_scores_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily review counts, mean score and low scores, kept current from review batches."""
    reviews = read_batches(spark, source_dir, "order_reviews", files_per_batch)
    distinct = reviews.dropDuplicates(list(ROW_KEYS["order_reviews"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_dates(batch, "order_reviews").filter(
            F.col("review_creation_date").isNotNull())
        delta = parsed.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("review_score").cast("bigint").alias("score_sum"),
            F.count_if(F.col("review_score") <= 2).alias("low_scores"))
        delta.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    run_stream(distinct, sink, checkpoint_dir)
    return daily_scores_result(spark, out_dir)


def daily_scores_result(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = _read_parts(spark, out_dir, REVIEW_DELTA)
    return deltas.groupBy("review_date").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        (F.sum("score_sum") / F.sum("reviews")).alias("mean_score"),
        F.sum("low_scores").cast("bigint").alias("low_scores"))


def stream_review_daily_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_path(spark, "stream_review_daily_scores", source_dir)
    return review_scores_stream(spark, source_dir, f"{out}/result", f"{out}/checkpoint")


# --- enriched lines ----------------------------------------------------------------------

INCREMENTAL_LINE_COLUMNS = (
    "order_id", "order_item_id", "revenue", "customer_id", "order_purchase_timestamp",
    "product_category_name_english", "seller_state", "delivery_days", "delay_days",
    "is_delayed")


def enrich_batch(batch: DataFrame, src: Sources) -> DataFrame:
    """Enrich distinct item lines exactly as the enriched order-line table does."""
    orders = src.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp",
                                    "order_delivered_customer_date",
                                    "order_estimated_delivery_date")
    sellers = src.sellers.select("seller_id", "seller_state")
    products = src.products.select("product_id", "product_category_name")
    lines = (batch.join(orders, "order_id", "left").join(sellers, "seller_id", "left")
             .join(products, "product_id", "left")
             .join(category_lookup(src), "product_category_name", "left"))
    delay = whole_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return lines.select(
        "order_id", "order_item_id", (F.col("price") + F.col("freight_value")).alias("revenue"),
        "customer_id", "order_purchase_timestamp", "product_category_name_english",
        "seller_state",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_days"),
        delay.alias("delay_days"), F.coalesce(delay > 0, F.lit(False)).alias("is_delayed"))


def enrich_lines_stream(spark: SparkSession, source_dir: str, src: Sources, table_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge each batch's new distinct lines into the enriched table, keyed by line.

    Lines are immutable copies, so merging by key means inserting the keys not
    seen before; the streaming de-duplication state knows which those are, and
    the table never has to be rewritten.
    """
    items = read_batches(spark, source_dir, "order_items", files_per_batch)
    distinct = items.dropDuplicates(list(ROW_KEYS["order_items"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(batch, src).write.mode("overwrite").parquet(
            f"{table_dir}/batch_id={batch_id}")

    run_stream(distinct, sink, checkpoint_dir)
    return spark.read.parquet(table_dir).select(*INCREMENTAL_LINE_COLUMNS)


def incremental_enrich_lines(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    out = work_path(spark, "incremental_enrich_lines", source_dir)
    return enrich_lines_stream(spark, source_dir, Sources(spark, data_dir), f"{out}/table",
                               f"{out}/checkpoint")


# --- order store -------------------------------------------------------------------------

ORDER_COLUMNS = tuple(f.name for f in SCHEMAS["shop_orders"].fields)


def order_store(spark: SparkSession, store_dir: str) -> KeyedStore:
    """The store of orders, keyed by order_id, with dates parsed."""
    fields = parse_dates(spark.createDataFrame([], SCHEMAS["shop_orders"]), "shop_orders").schema.fields
    return KeyedStore(spark, store_dir, "order_id", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))


def order_store_stream(spark: SparkSession, source_dir: str, store_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge each batch of order rows into a store keyed by order_id.

    A new id is inserted, a known id replaces its stored row, and the store
    holds one row per id after every batch.
    """
    store = order_store(spark, store_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = parse_dates(batch.dropDuplicates(["order_id"]), "shop_orders")
        store.merge(rows, batch_id, replace_rows("order_id"))

    run_stream(read_batches(spark, source_dir, "shop_orders", files_per_batch), sink, checkpoint_dir)
    return store.read().select(*ORDER_COLUMNS)


def refresh_order_store(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_path(spark, "refresh_order_store", source_dir)
    return order_store_stream(spark, source_dir, f"{out}/store", f"{out}/store_checkpoint")
