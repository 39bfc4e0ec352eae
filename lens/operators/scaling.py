"""Standard scaling of feature columns into one z vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lens.operators.ranking import with_scalars


def zscore_vectors(df: DataFrame, id_cols: Sequence[str], features: Sequence[str],
                   out_col: str = "z") -> DataFrame:
    """``(x - mean) / sd`` per feature with the population deviation; sd 0 gives 0.

    The means and deviations are one global aggregate (partial per task) used
    as scalar subqueries; no join and no window over all rows.
    """
    x = df.select(*id_cols, *[F.col(f).cast("double").alias(f) for f in features])
    stats = x.agg(*[F.avg(f).alias(f"mu_{i}") for i, f in enumerate(features)],
                  *[F.stddev_pop(f).alias(f"sd_{i}") for i, f in enumerate(features)])
    joined = with_scalars(x, stats)
    zs = []
    for i, f in enumerate(features):
        sd = F.col(f"sd_{i}")
        zs.append(F.when(sd > 0, (F.col(f) - F.col(f"mu_{i}")) / sd).otherwise(F.lit(0.0)))
    return joined.select(*id_cols, F.array(*zs).alias(out_col))


def threshold_flag(score, threshold: float | None) -> F.Column:
    """1 when ``score`` is strictly above ``threshold``, else 0."""
    if threshold is None:
        return F.lit(0)
    return F.coalesce((score > F.lit(threshold)).cast("int"), F.lit(0))
