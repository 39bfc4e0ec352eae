"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lens.llm.common import staged


def _merged(batches):
    """Union-find over each batch: the same components, as links from each node to its smallest one."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest node around it."""
    around = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("least")) \
        .select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = around.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("node", "least"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b long), named by its smallest node.

    Tasks first merge what they hold by union-find. Then nodes are linked to the
    smallest node around them, in turn over larger and smaller neighbours, until
    nothing changes. No node's neighbours are gathered in one place, and each
    round is written to shared storage.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = staged(links.select("a", "b").where("a <> b").mapInPandas(_merged, "a long, b long").distinct(),
                 "links")
    seen = state(now)
    while seen[0]:
        now = staged(_star(_star(now, True), False), "links")
        before, seen = seen, state(now)
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
