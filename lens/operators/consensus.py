"""Combining detector flags: overlap regions and value bins."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lens.functions.columns import cut


def overlap_regions(flags: DataFrame, flag_cols: tuple[str, str, str],
                    out_cols: tuple[str, str, str]) -> DataFrame:
    """Sizes of the seven regions of a three-set overlap (all seven always listed).

    One grouped count over the three flags (at most 8 groups, partial
    aggregation), right-joined to the fixed list of the seven combinations.
    """
    spark = flags.sparkSession
    counts = flags.groupBy(*[(F.col(c) == 1).alias(o) for c, o in zip(flag_cols, out_cols)]) \
        .agg(F.count(F.lit(1)).alias("orders"))
    combos = [c for c in product([False, True], repeat=3) if any(c)]
    dims = spark.createDataFrame(combos, ", ".join(f"{o} boolean" for o in out_cols))
    return (F.broadcast(dims).join(counts, list(out_cols), "left")
            .select(*out_cols, F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
                    .alias("orders")))


def binned_totals(df: DataFrame, value_col: str, edges, labels, sum_col: str,
                  bin_no: str = "bin_no", bin_label: str = "bin_label",
                  total_name: str = "total", count_name: str | None = None) -> DataFrame:
    """Sum (and optionally count) of ``sum_col`` per right-closed bin; every bin listed."""
    spark = df.sparkSession
    no, _ = cut(value_col, edges, labels)
    aggs = [F.sum(sum_col).alias(total_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    per_bin = df.withColumn(bin_no, no).filter(F.col(bin_no).isNotNull()) \
        .groupBy(bin_no).agg(*aggs)
    dims = spark.createDataFrame(list(enumerate(labels, start=1)),
                                 f"{bin_no} int, {bin_label} string")
    out = F.broadcast(dims).join(per_bin, bin_no, "left")
    cols = [bin_no, bin_label,
            F.coalesce(F.col(total_name), F.lit(0)).cast("bigint").alias(total_name)]
    if count_name:
        cols.append(F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    return out.select(*cols)
