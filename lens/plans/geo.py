"""Geography reports: zip points, customer and seller states.

Zip prefixes join customers and sellers to many geo points each. The
"fan-out kept" reports weight every line by its zip's number of geo points per
state; they never build the line × point rows. Geo points are first reduced to
one row per (zip, state) holding the point count and coordinate sums, and the
lines join that small table: revenue·n and Σlat/Σn give exactly the fan-out
sums and means at the cost of one row per line and state of its zip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.operators.ranking import with_scalars, top_k
from lens.plans.enrich import order_lines
from lens.sources.tables import Sources

#: The country's bounding box for valid geo points (inclusive).
LAT_RANGE = (-33.75, 5.27)
LNG_RANGE = (-73.98, -34.79)


def zip_points(geo: DataFrame) -> DataFrame:
    """Geo points per (zip, state): point count and coordinate sums (repeats included)."""
    return (geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip"),
                        F.col("geolocation_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.sum("geolocation_lat").alias("sum_lat"),
                 F.sum("geolocation_lng").alias("sum_lng")))


def zip_centroid_table(geo: DataFrame) -> DataFrame:
    """One representative point per zip inside the bounding box.

    The point with the smallest lat, then lng; its state is the smallest state
    among rows at exactly that point. ``min`` of a struct is a partial
    aggregate, so a very common zip is reduced map-side.
    """
    inside = (F.col("geolocation_lat").between(*LAT_RANGE)
              & F.col("geolocation_lng").between(*LNG_RANGE))
    best = F.min(F.struct("geolocation_lat", "geolocation_lng", "geolocation_state"))
    return (geo.filter(inside)
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(best.alias("p"))
            .select("zip_prefix", F.col("p.geolocation_lat").alias("lat"),
                    F.col("p.geolocation_lng").alias("lng"),
                    F.col("p.geolocation_state").alias("state")))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative in-country point per zip prefix."""
    return zip_centroid_table(Sources(spark, data_dir).raw("geolocations"))


#: What the customer reports read of an order line.
ZIP_LINE_COLUMNS = ("order_id", "customer_id", "revenue")


def _line_zips(lines: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"))
    return (lines.select(*ZIP_LINE_COLUMNS)
            .join(cust, "customer_id", "left"))


def _state_fanout(lines: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Line rows joined to the per-(zip, state) point table, null states dropped."""
    joined = _line_zips(lines, customers).join(zip_points(geo), "zip", "left")
    return joined.filter(F.col("state").isNotNull())


def customer_state_table(lines: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Per customer state with the zip fan-out kept (see module docstring)."""
    return (_state_fanout(lines, customers, geo).groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("revenue") * F.col("n_points")).cast("decimal(23,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        (F.sum("sum_lat") / F.sum("n_points")).alias("avg_lat"),
        (F.sum("sum_lng") / F.sum("n_points")).alias("avg_lng")))


def customer_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state through zip points, zip fan-out kept."""
    src = Sources(spark, data_dir)
    return customer_state_table(order_lines(src, ZIP_LINE_COLUMNS), src.customers, src.raw("geolocations"))


def customer_state_dedup_table(lines: DataFrame, customers: DataFrame,
                               geo: DataFrame) -> DataFrame:
    """Per customer state using one point per zip (lines count once)."""
    cent = zip_centroid_table(geo).withColumnRenamed("zip_prefix", "zip")
    joined = _line_zips(lines, customers).join(cent, "zip", "inner")
    return joined.groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lng").alias("avg_lng"))


def customer_state_rollup_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state through one point per zip."""
    src = Sources(spark, data_dir)
    return customer_state_dedup_table(order_lines(src, ZIP_LINE_COLUMNS), src.customers, src.raw("geolocations"))


def customer_state_top(lines: DataFrame, customers: DataFrame, geo: DataFrame,
                       k: int = 15) -> DataFrame:
    per_state = customer_state_table(lines, customers, geo).select(
        "state", "customers", "revenue", "orders")
    return top_k(per_state, k, [F.desc("customers"), F.asc("state")])


def customer_state_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 customer states with the most customers (fan-out kept)."""
    src = Sources(spark, data_dir)
    return customer_state_top(order_lines(src, ZIP_LINE_COLUMNS), src.customers, src.raw("geolocations"))


def seller_state_top(lines: DataFrame, k: int = 15) -> DataFrame:
    per_state = (lines.filter(F.col("seller_state").isNotNull())
                 .groupBy(F.col("seller_state").alias("state"))
                 .agg(F.count_distinct("seller_id").alias("sellers"),
                      F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
                      F.count_distinct("order_id").alias("orders")))
    return top_k(per_state, k, [F.desc("sellers"), F.asc("state")])


def seller_state_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 seller states with the most selling sellers."""
    return seller_state_top(order_lines(Sources(spark, data_dir), (
        "order_id", "seller_id", "seller_state", "revenue")))


def seller_geo_table(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Sellers per geo state with fan-out-weighted mean coordinates."""
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip"))
    joined = s.join(zip_points(geo), "zip", "left").filter(F.col("state").isNotNull())
    return joined.groupBy("state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        (F.sum("sum_lat") / F.sum("n_points")).alias("avg_lat"),
        (F.sum("sum_lng") / F.sum("n_points")).alias("avg_lng"))


def seller_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per state through zip points, with mean coordinates."""
    src = Sources(spark, data_dir)
    return seller_geo_table(src.sellers, src.raw("geolocations"))


def coverage_row(lines: DataFrame, customers: DataFrame, geo: DataFrame,
                 sellers: DataFrame) -> DataFrame:
    """Customer states reached through zip points, and seller states."""
    zips = _line_zips(lines, customers).select("zip").distinct()
    states = geo.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                        F.col("geolocation_state").alias("state")).distinct()
    reached = zips.join(states, "zip").agg(
        F.count_distinct("state").alias("customer_states"))
    seller_states = sellers.agg(F.count_distinct("seller_state").alias("seller_states"))
    return with_scalars(reached, seller_states)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states reached by sold lines and seller states, in one row."""
    src = Sources(spark, data_dir)
    return coverage_row(order_lines(src, ZIP_LINE_COLUMNS), src.customers, src.raw("geolocations"), src.sellers)
