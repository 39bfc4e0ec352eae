"""Top-k, global numbering and one-row aggregate helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank",
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``k`` rows by ``order_by`` and number them 1..k.

    ``order_by`` must end in a unique tie-break so the result is deterministic.
    Without ``partition_by`` the limit runs as ``TakeOrderedAndProject`` (each
    task keeps its own k best rows, only k·tasks rows reach the final merge) and
    the rank window then sees at most k rows. With ``partition_by`` the rank is a
    per-group ``row_number`` filtered at k (Spark applies the group limit before
    the shuffle's sort, keeping only k rows per group per task).
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(w))
        return ranked.filter(F.col(rank_col) <= k).select(
            *partition_by, rank_col, *[c for c in df.columns if c not in partition_by])
    top = df.orderBy(*order_by).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select(rank_col, *df.columns)


def in_ranges(df: DataFrame, by: str, part: str = "part") -> DataFrame:
    """Spread rows over tasks by ranges of ``by``, with the number of each row's range.

    Write the result before numbering it, so that every row keeps its range.
    """
    return df.repartitionByRange(by).withColumn(part, F.spark_partition_id())


def numbered(ranged: DataFrame, by: str, number: str, part: str = "part") -> DataFrame:
    """Number all rows from 0 in the order of ``by``, which must be unique, given their ranges.

    Each range is numbered by itself and starts where those before it end, so
    no task sees all rows; only the ranges' sizes come together.
    """
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(part).orderBy(by)) - 1
    return (ranged.withColumn(number, place).join(F.broadcast(starts), part)
            .withColumn(number, F.col("start") + F.col(number)).drop(part, "start"))


def with_scalars(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``left``.

    The row becomes one scalar subquery: Spark evaluates the aggregate once and
    uses the result as a constant, so there is no join, no broadcast of rows and
    no window over all rows.
    """
    row = one_row.select(F.struct(*one_row.columns)).scalar()
    return left.select("*", row.alias("scalar_row")).select("*", "scalar_row.*").drop("scalar_row")
