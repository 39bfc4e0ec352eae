"""Checks of the raw tables before other jobs use them: broken references and impossible values.

References are checked on the distinct ids alone: those that the other table
lacks are written first. Whole rows then only look for their ids among these. While
they are few, rows are shuffled once, to remove repeats. All failed checks of a row are
listed with it, and one write puts good rows and quarantined rows into separate
folders. The report counts what was written.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import parse_datetime
from lens.plans.geo import LAT_RANGE, LNG_RANGE
from lens.session import work_path
from lens.sources.sinks import write_parquet
from lens.sources.tables import DATE_COLUMNS, Sources, distinct_rows

#: For each table its checks of references: name, column, and the table whose column of that name must hold the value.
REFERENCES = {
    "shop_orders": (("no_customer", "customer_id", "customers"),),
    "order_items": (("no_order", "order_id", "shop_orders"), ("no_product", "product_id", "products"),
                    ("no_seller", "seller_id", "sellers")),
    "order_payments": (("no_order", "order_id", "shop_orders"),),
    "order_reviews": (("no_order", "order_id", "shop_orders"),),
    "products": (),
    "geolocations": (),
}
GOOD, QUARANTINED = "good", "quarantined"


def value_checks(table: str) -> dict[str, Column]:
    """Conditions under which a row of ``table`` fails a check of its own values; null counts as passed."""
    checks: dict[str, Column] = {}
    dates = DATE_COLUMNS.get(table, ())
    if dates:
        bad = [F.col(c).isNotNull() & parse_datetime(c).isNull() for c in dates]
        checks["bad_date"] = F.array_contains(F.array(*bad), True)
    if table == "shop_orders":
        bought = parse_datetime("order_purchase_timestamp")
        checks["bad_sequence"] = (F.coalesce(bought > parse_datetime("order_delivered_customer_date"), F.lit(False))
                                  | F.coalesce(bought > parse_datetime("order_estimated_delivery_date"), F.lit(False)))
    if table == "products":
        sizes = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
        checks["bad_size"] = F.least(*sizes) <= 0  # least ignores nulls
    if table == "geolocations":
        checks["outside"] = (~F.col("geolocation_lat").between(*LAT_RANGE)
                             | ~F.col("geolocation_lng").between(*LNG_RANGE))
    return checks


def broken_ids(spark: SparkSession, data_dir: str, other: str) -> DataFrame:
    """The distinct ids that other tables refer to and ``other`` does not have (one column, named as there).

    They are written and read back so that Spark knows their size, and broadcasts them only if they are few.
    """
    src = Sources(spark, data_dir)
    used = [src.raw(table).select(column) for table, references in REFERENCES.items()
            for _, column, holder in references if holder == other]
    column = used[0].columns[0]
    ids = reduce(DataFrame.union, used).where(F.col(column).isNotNull()).distinct()
    path = work_path(spark, "validate_extracts", data_dir, f"broken_ids/{other}")
    write_parquet(ids.join(src.raw(other).select(column).distinct(), column, "left_anti"), path)
    return spark.read.schema(ids.schema).parquet(path)


def with_failures(src: Sources, table: str, broken: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct rows of a raw table, each with the names of all checks that it fails (``failed_checks``).

    ``broken`` has the ``broken_ids`` of every table that this one refers to.
    """
    rows, checks = distinct_rows(src.raw(table), table), value_checks(table)
    for name, column, other in REFERENCES[table]:
        rows = rows.join(broken[other].withColumn(f"{name}_fails", F.lit(True)), column, "left")
        checks[name] = F.col(f"{name}_fails").isNotNull()
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()]))
    return rows.select(*src.raw(table).columns, failed.alias("failed_checks"))


def check_table(spark: SparkSession, data_dir: str, table: str, broken: Mapping[str, DataFrame]) -> DataFrame:
    """Split a table into good and quarantined rows below the job's folder, and count the failures."""
    rows = with_failures(Sources(spark, data_dir), table, broken)
    state = F.when(F.size("failed_checks") > 0, QUARANTINED).otherwise(GOOD)
    path = work_path(spark, "validate_extracts", data_dir, table)
    write_parquet(rows.withColumn("state", state), path, ("state",))
    written = spark.read.schema("failed_checks array<string>, state string").parquet(path)
    names = [*(name for name, _, _ in REFERENCES[table]), *value_checks(table)]
    counts = written.agg(F.count(F.lit(1)).alias("rows_checked"), F.array(
        F.struct(F.lit("any").alias("check_name"), F.count_if(F.col("state") == QUARANTINED).alias("bad_rows")),
        *[F.struct(F.lit(name).alias("check_name"), F.count_if(F.array_contains("failed_checks", name)).alias("bad_rows"))
          for name in names]).alias("checks"))
    return counts.select(F.lit(table).alias("table_name"), "rows_checked", F.inline("checks")) \
        .select("table_name", "check_name", "rows_checked", "bad_rows")


def read_checked(spark: SparkSession, data_dir: str, table: str, state: str = GOOD) -> DataFrame:
    """The good or the quarantined rows of a table as the last check wrote them."""
    return spark.read.parquet(work_path(spark, "validate_extracts", data_dir, table)) \
        .where(F.col("state") == state).drop("state")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check six raw tables, separate their bad rows from the good ones, and count failures by check."""
    others = list(dict.fromkeys(other for references in REFERENCES.values() for _, _, other in references))
    with ThreadPoolExecutor(max_workers=3) as pool:
        broken = dict(zip(others, pool.map(lambda other: broken_ids(spark, data_dir, other), others)))
        reports = list(pool.map(lambda table: check_table(spark, data_dir, table, broken), REFERENCES))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
