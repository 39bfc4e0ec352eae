"""How many orders wait at each step of fulfilment, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lens.sources.tables import Sources

STAGES = ("awaiting_approval", "at_seller", "in_transit", "overdue")


def backlog(orders: DataFrame) -> DataFrame:
    """Orders in each stage at the end of each day, from the days on which each order reached its stages.

    ``orders`` has the days placed, approved, shipped, delivered and due; all but the
    first may be null. Each order adds one where it enters a stage and takes one
    away where it leaves it, so the sums up to a day are that day's numbers and
    no order is repeated for the days it waits. Only one row per day comes together
    in the running sum.
    """
    def day(name: str) -> Column:
        return F.greatest("placed", name)

    def stay(stage: str, since: Column, *until: str) -> list[Column]:
        end = F.least(*map(F.col, until), F.lit("9999-12-31").cast("date"))
        return [F.when(since < end, F.struct(at.alias("day"), F.lit(stage).alias("stage"), F.lit(change).alias("change")))
                for at, change in ((since, 1), (end, -1))]

    # greatest() and least() pass over nulls, so a stage never reached must not begin.
    moves = [*stay("awaiting_approval", F.col("placed"), "approved", "shipped", "delivered"),
             *stay("at_seller", F.when(F.col("approved").isNotNull(), day("approved")), "shipped", "delivered"),
             *stay("in_transit", F.when(F.col("shipped").isNotNull(), day("shipped")), "delivered"),
             *stay("overdue", F.when(F.col("due").isNotNull(), day("due")), "delivered")]
    changes = orders.select(F.explode(F.array_compact(F.array(*moves))).alias("m")).groupBy("m.day").agg(
        *[F.sum(F.when(F.col("m.stage") == stage, F.col("m.change")).otherwise(0)).alias(stage) for stage in STAGES])
    span = orders.agg(F.min("placed").alias("first_day"), F.max("placed").alias("last_day"))
    days = span.where("first_day is not null").select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(stage).over(so_far), F.lit(0)).alias(stage) for stage in STAGES])


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting for approval, for the seller or for delivery at the end of each day, and those overdue.

    Orders whose end is unknown are left out: cancelled and unavailable ones, and
    delivered ones without a delivery time.
    """
    orders = Sources(spark, data_dir).shop_orders
    status = F.coalesce("order_status", F.lit(""))
    ended = status.isin("canceled", "unavailable") | (
        (status == "delivered") & F.col("order_delivered_customer_date").isNull())
    names = {"placed": "order_purchase_timestamp", "approved": "order_approved_at",
             "shipped": "order_delivered_carrier_date", "delivered": "order_delivered_customer_date",
             "due": "order_estimated_delivery_date"}
    return backlog(orders.where(~ended & F.col("order_purchase_timestamp").isNotNull())
                   .select(*[F.to_date(column).alias(name) for name, column in names.items()]))
