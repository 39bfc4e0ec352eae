"""Ranks in a global order by a distributed radix sort.

The keys are read digit by digit, the least significant first. Each pass is a
stable counting sort: count the rows of every digit in every block, turn the
counts into offsets over all blocks, and give each row its destination, which is
the offset plus its position in the block. Digits that all rows share are
skipped. No task ever holds more than the rows of one block with one digit.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lens.llm.common import Steps

DIGIT_BITS = 10
BLOCK_ROWS = 1 << 16


def _shifts(varying: int) -> Iterator[int]:
    """Where the digits start that cover all bits set in ``varying``."""
    at = 0
    while varying >> at:
        at += ((varying >> at) & -(varying >> at)).bit_length() - 1
        yield at
        at += DIGIT_BITS


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows with the places they take when sorted by ``digit``, equal digits in their old order."""
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each value of a digit, so this window without partitions stays small.
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("digit").agg(F.sum("n").alias("n")) \
        .select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"))
    offsets = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(starts, "digit") \
        .select("digit", "block", (F.col("start") + F.col("earlier")).alias("offset"))
    position = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    place = F.col("offset") + F.col("position")
    return rows.withColumn("position", position).join(offsets, ["digit", "block"]) \
        .select("row", "keys", F.floor(place / BLOCK_ROWS).alias("block"), place.alias("place"))


def with_ranks(rows: DataFrame, keys: list[Column], rank: str = "rank") -> DataFrame:
    """``rows`` with column ``rank``: their places, from 1, in the ascending order of ``keys``.

    Keys are whole numbers without nulls, the first the most significant. Rows
    with equal keys have successive ranks in no certain order. Ranks have no
    gaps: as many as there are rows, and none for an empty table.
    """
    steps = Steps(rows.sparkSession, "radix-sort")
    # With the sign bit turned over, signed numbers sort like their bits.
    bits = F.array(*[key.cast("long").bitwiseXOR(F.lit(-1 << 63)) for key in keys])
    now = steps.next(rows.select(F.struct("*").alias("row"), bits.alias("keys"), F.spark_partition_id().cast("long").alias("block"),
                                 F.monotonically_increasing_id().alias("place")))
    same = now.agg(*[f(F.col("keys")[i]) for i in range(len(keys)) for f in (F.bit_or, F.bit_and)]).first()
    sorted_once = False
    for i in reversed(range(len(keys))):
        varying = ((same[2 * i] or 0) ^ (same[2 * i + 1] or 0)) & ((1 << 64) - 1)
        for shift in _shifts(varying):
            digit = F.shiftrightunsigned(F.col("keys")[i], shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            now, sorted_once = steps.next(_counting_pass(now, digit)), True
    if not sorted_once:  # all keys are equal; one pass still numbers the rows without gaps
        now = steps.next(_counting_pass(now, F.lit(0).cast("long")))
    return now.select("row.*", (F.col("place") + 1).alias(rank))
