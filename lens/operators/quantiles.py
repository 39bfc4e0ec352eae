"""Exact quantiles of whole columns, in memory that does not grow with the rows.

Spark's exact ``percentile`` keeps one counter per distinct value and merges
them in a single task, which does not scale to columns with billions of
distinct doubles. Here a value is found by its rank, in narrowing spans:

1. a ``percentile_approx`` sketch of fixed accuracy gives two values of the
   span that surround the rank (the brackets are placed further away than the
   sketch may err, so they nearly always hold it, and counting shows if not);
2. if few values lie between them, these are counted one by one, and only those
   (value, count) pairs reach the driver. Otherwise the rows on either side
   are counted, and what lies between becomes the next span, which is about
   ACCURACY / 6 times smaller.

Up to some thirty million rows take two passes, and each further factor of
a thousand takes two more. Quantiles between two ranks are interpolated linearly
(the usual definition, the same as ``percentile`` and NumPy's default).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values the driver may receive per bracket.
BRACKET_TARGET = 20000
#: Accuracy of the sketches, which bounds their size: ranks err by at most rows / ACCURACY.
ACCURACY = 10000


class _Span(NamedTuple):
    """Rows of a column strictly between two values (None: no bound) that hold the wanted ranks."""
    column: int
    ranks: tuple[int, ...]
    low: float | None
    high: float | None
    below: int  # rows up to ``low``
    rows: int

    def value(self) -> Column:
        """The column's value in rows of the span, else null."""
        c = F.col(f"c{self.column}")
        inside = c.isNotNull()
        if self.low is not None:
            inside = inside & (c > F.lit(self.low))
        if self.high is not None:
            inside = inside & (c < F.lit(self.high))
        return F.when(inside, c)


def _brackets(x: DataFrame, spans: list[_Span]) -> list[tuple[float, float]]:
    """For each span, two of its values that surround its ranks; spans of the same rows share a sketch."""
    shared = defaultdict(list)
    for k, span in enumerate(spans):
        shared[span._replace(ranks=())].append(k)
    aggs = []
    for rows, members in shared.items():
        shares = []
        for k in members:
            first, last = spans[k].ranks[0] - rows.below, spans[k].ranks[-1] - rows.below
            shares += [max(0.0, first / rows.rows - 2 / ACCURACY), min(1.0, (last + 2) / rows.rows + 2 / ACCURACY)]
        aggs.append(F.percentile_approx(rows.value(), shares, ACCURACY))
    found = x.agg(*[agg.alias(f"s{i}") for i, agg in enumerate(aggs)]).first()
    result = {}
    for values, members in zip(found, shared.values()):
        result.update({k: (values[2 * i], values[2 * i + 1]) for i, k in enumerate(members)})
    return [result[k] for k in range(len(spans))]


def _parts(span: _Span, low: float, high: float, counts: Sequence[int]) -> Iterable[tuple[tuple[int, ...], _Span | float]]:
    """The span's ranks by where they fall: on a bracket (its value) or before, between or after (a smaller span)."""
    start = span.below
    bounds = ((span.low, low), low, (low, high), high, (high, span.high))
    for bound, n in zip(bounds, counts):
        ranks = tuple(r for r in span.ranks if start <= r < start + n)
        if ranks:
            yield ranks, _Span(span.column, ranks, *bound, start, n) if isinstance(bound, tuple) else bound
        start += n


def _split(x: DataFrame, spans: list[_Span], brackets: list[tuple[float, float]]):
    """Count the rows around the brackets of each span, in one pass."""
    aggs = []
    for span, (low, high) in zip(spans, brackets):
        v = span.value()
        on_high = (v == F.lit(high)) if high > low else F.lit(False)
        between = (v > F.lit(low)) & (v < F.lit(high))
        aggs += [F.count_if(test) for test in (v < F.lit(low), v == F.lit(low), between, on_high, v > F.lit(high))]
    counts = x.agg(*[agg.alias(f"n{i}") for i, agg in enumerate(aggs)]).first()
    for k, (span, (low, high)) in enumerate(zip(spans, brackets)):
        yield from ((span.column, *part) for part in _parts(span, low, high, counts[5 * k:5 * k + 5]))


def _read(x: DataFrame, spans: list[_Span], brackets: list[tuple[float, float]]) -> dict[tuple[int, int], float]:
    """Values at the spans' ranks, from the counts of all values within the brackets, in one pass.

    Each row gives (span, value) for every bracket it lies in, and (span, null)
    where it lies below, so the group without a value is the count below.
    """
    hits = []
    for k, (span, (low, high)) in enumerate(zip(spans, brackets)):
        c = F.col(f"c{span.column}")
        hits.append(F.when(c <= F.lit(high), F.struct(F.lit(k).alias("span"), F.when(c >= F.lit(low), c).alias("v"))))
    grouped = (x.select(F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h")).select("h.*")
               .groupBy("span", "v").count().collect())
    counted = defaultdict(list)
    for row in grouped:
        counted[row["span"]].append((row["v"], row["count"]))
    found = {}
    for k, span in enumerate(spans):
        seen = 0
        for v, n in sorted(counted[k], key=lambda vn: (vn[0] is not None, vn[0])):
            found.update({(span.column, r): v for r in span.ranks if seen <= r < seen + n})
            seen += n
    if any(found.get((span.column, r)) is None for span in spans for r in span.ranks):
        raise ValueError("a rank lies outside its bracket; did the rows change between the passes?")
    return found


def values_at_ranks(df: DataFrame, ranks: Mapping[str, Iterable[int] | Iterable[tuple[int, ...]]],
                    counts: Mapping[str, int]) -> dict[str, dict[int, float]]:
    """The values at the given ranks (from 0) of each column's sorted non-null values, as doubles.

    ``counts`` has the number of non-null values of each column. Neighbouring
    ranks can be given as one tuple and are then searched for together.
    """
    cols = list(ranks)
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    spans = [_Span(i, r if isinstance(r, tuple) else (r,), None, None, 0, counts[c])
             for i, c in enumerate(cols) for r in dict.fromkeys(ranks[c])]
    found: dict[tuple[int, int], float] = {}
    while spans:
        brackets = _brackets(x, spans)
        few = [6 * span.rows / ACCURACY <= BRACKET_TARGET for span in spans]
        small, large = ([(s, b) for s, b, is_few in zip(spans, brackets, few) if is_few == wanted] for wanted in (True, False))
        spans = []
        if small:
            found.update(_read(x, *map(list, zip(*small))))
        for column, at, part in _split(x, *map(list, zip(*large))) if large else ():
            if isinstance(part, _Span):
                spans.append(part)
            else:
                found.update({(column, r): part for r in at})
    return {c: {r: v for (i, r), v in found.items() if cols[i] == c} for c in cols}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    counts: dict[str, int] | None = None) -> dict[str, dict[float, float | None]]:
    """Exact linear-interpolation quantiles of each column's non-null values.

    Returns ``{column: {q: value}}``; value is None for a column without values.
    """
    if counts is None:
        row = df.agg(*[F.count(F.col(c).cast("double")).alias(f"n{i}") for i, c in enumerate(columns)]).first()
        counts = {c: int(n) for c, n in zip(columns, row)}
    places = {c: {q: q * (counts[c] - 1) for q in probs} for c in columns if counts[c] > 0}
    found = values_at_ranks(df, {c: [tuple(sorted({math.floor(p), math.ceil(p)})) for p in at.values()]
                                 for c, at in places.items()}, counts) if places else {}
    result: dict[str, dict[float, float | None]] = {c: dict.fromkeys(probs) for c in columns}
    for c, at in places.items():
        for q, p in at.items():
            low, high = found[c][math.floor(p)], found[c][math.ceil(p)]
            result[c][q] = low + (p - math.floor(p)) * (high - low)
    return result


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    return exact_quantiles(df, [column], [q])[column][q]


def grouped_exact_quantile(df: DataFrame, group: str, value: str, q: float) -> DataFrame:
    """Exact linear-interpolation ``q``-quantile of ``value`` per ``group`` (columns group, quantile).

    For values that repeat, such as prices: rows are first counted per group and
    value, and the quantile is taken over those counts. Groups without values
    are left out.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(
        group, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(group).agg(F.percentile("v", q, F.col("n")).alias("quantile"))
