"""Marketplace source tables: declared schemas, raw reads and the job view.

The sources arrive as one Parquet file (or folder) per table under a data
folder, with the column spellings of the original exports. Dates arrive as
text; the job view parses them (invalid text becomes null) and removes exact
repeated rows.

The sources guarantee that rows sharing a table's row key are full copies.
So repeated rows are removed by keeping one row per key (after keeping only
the needed columns plus the key), and tables whose key never repeats need no
de-duplication at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lens.functions.columns import parse_datetime

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Declared schemas, in stored column order (spellings as exported).
SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "geolocations": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    "chat_messages": _schema(
        ("conv_id", L), ("turn", I), ("role", S), ("text", S),
        ("sent_at", T.TimestampNTZType())),
}

#: The nine marketplace tables, in the order reports list them.
MARKETPLACE_TABLES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "products",
    "category_names", "sellers", "customers", "geolocations")

#: Text columns holding dates (names ending in _date, _timestamp or _at).
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

#: Row keys: rows equal on these columns are full copies of each other.
#: Tables without an entry (geolocations) are de-duplicated on all columns.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "products": ("product_id",),
    "category_names": ("product_category_name",),
    "sellers": ("seller_id",),
    "customers": ("customer_id",),
    "chat_messages": ("conv_id", "turn"),
}


def table_path(data_dir: str, name: str, ext: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{ext}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own Hadoop file system (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table exactly as stored, read with its declared schema.

    Tables are Parquet (``<name>.parquet``, a file or a folder); exports kept
    as CSV with a header line (``<name>.csv``, a file or a folder, UTF-8 with or
    without a byte-order mark) are read with the same schema, dates as text.
    """
    parquet = table_path(data_dir, name)
    if _exists(spark, parquet):
        return spark.read.schema(SCHEMAS[name]).parquet(parquet)
    csv = table_path(data_dir, name, "csv")
    if _exists(spark, csv):
        return (spark.read.schema(SCHEMAS[name]).option("header", True)
                .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
                .csv(csv))
    raise FileNotFoundError(f"no {name}.parquet or {name}.csv under {data_dir}")


#: Tables whose first column never repeats: they hold no repeated rows at all.
UNIQUE_TABLES = frozenset({"products", "category_names", "sellers", "customers"})


def distinct_rows(df: DataFrame, name: str, cluster_on: tuple[str, ...] = (),
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Remove exact repeated rows of source table ``name``.

    Rows sharing the table's row key are copies, so one row is kept per key
    (``columns`` narrows the rows first, so the scan reads only what is
    needed). Keying on the row key compares two short columns instead of whole
    rows. ``cluster_on`` (a prefix of the row key) hash-partitions the rows on
    those columns first: the de-duplication then runs inside that
    partitioning, and its output, clustered and sorted on ``cluster_on``,
    feeds a following join or aggregate on ``cluster_on`` without another
    shuffle or sort. Tables without a row key are de-duplicated on all columns.
    """
    keys = ROW_KEYS.get(name, ())
    if columns:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    if name in UNIQUE_TABLES:
        return df
    if not keys:
        return df.distinct()
    if cluster_on:
        df = df.repartition(*cluster_on)
    return df.dropDuplicates(list(keys))


def parse_dates(df: DataFrame, name: str) -> DataFrame:
    """Replace the table's date text columns by parsed timestamps (bad text → null)."""
    cols = [c for c in DATE_COLUMNS.get(name, ()) if c in df.columns]
    if not cols:
        return df
    return df.withColumns({c: parse_datetime(c) for c in cols})


def read_table(spark: SparkSession, data_dir: str, name: str,
               cluster_on: tuple[str, ...] = (), columns: tuple[str, ...] = ()) -> DataFrame:
    """The job view of a source: distinct rows, dates parsed."""
    raw = read_raw(spark, data_dir, name)
    return parse_dates(distinct_rows(raw, name, cluster_on, columns), name)


class Sources:
    """Lazy access to the job views of all tables under one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def table(self, name: str, cluster_on: tuple[str, ...] = (),
              columns: tuple[str, ...] = ()) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, cluster_on, columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
