"""Isolation forest, distributed.

Trees are grown on small samples, so the forest is tiny; the data is only
scanned twice (sampling, scoring):

1. Sampling without an n × trees explode: every row tests each tree with a
   hash of (row id, tree, seed) against a rate of about 3·ψ/n and only the hits
   are exploded; each tree then keeps its ψ hits with the smallest hash (a
   uniform sample without replacement, all rows when n ≤ ψ).
2. ``groupBy(tree).applyInPandas`` grows one tree per group from its ≤ ψ rows
   (random feature among non-constant ones, uniform threshold within the node
   range, depth limit ⌈log2 ψ⌉).
3. The node tables (trees × ≤ 2ψ nodes) are collected and broadcast, and
   ``mapInArrow`` computes path lengths for Arrow batches of rows with NumPy.

Score = 2^(-E[h] / c(ψ)), higher means more anomalous.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lens.operators.blocks import BLOCK_VECTORS, matrix

EULER = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int")


def avg_path_length(n) -> np.ndarray:
    """c(n): average unsuccessful-search path length in a binary search tree of n keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grow(pdf: pd.DataFrame, seed: int, max_depth: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    x = np.array(pdf["z"].tolist(), dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []

    def build(idx, depth):
        node = len(rows)
        rows.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
            return node
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        live = np.flatnonzero(hi > lo)
        if live.size == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
            return node
        f = int(rng.choice(live))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, t, left, right, len(idx))
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left",
                                       "right", "size"])


def fit_forest(df: DataFrame, id_col: str, vec_col: str, n_trees: int = 100,
               sample_size: int = 256, seed: int = 42) -> tuple[pd.DataFrame, int]:
    """Grow the forest; returns the node table (small) and the sample size used."""
    n = df.count()
    psi = min(sample_size, n)
    rate = min(1.0, 3.0 * sample_size / max(n, 1))
    scale = 1 << 62
    cut = int(rate * scale)
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    if rate < 1.0:
        trees = F.filter(trees, lambda t: F.pmod(F.xxhash64(F.col(id_col), t, F.lit(seed)),
                                                 F.lit(scale)) < F.lit(cut))
    exploded = (df.select(id_col, vec_col, F.explode(trees).alias("tree"))
                .withColumn("h", F.xxhash64(F.col(id_col), F.col("tree"), F.lit(seed + 1))))
    w = Window.partitionBy("tree").orderBy("h", id_col)
    sample = (exploded.withColumn("r", F.row_number().over(w))
              .filter(F.col("r") <= psi).select("tree", F.col(vec_col).alias("z")))
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    nodes = (sample.groupBy("tree")
             .applyInPandas(lambda p: _grow(p, seed, max_depth), NODE_SCHEMA)
             .toPandas())
    return nodes, psi


def _forest_arrays(nodes: pd.DataFrame):
    """Per tree: feature, threshold, both children, path length at each leaf, and depth.

    Leaves lead to themselves, so that all rows take the same number of steps.
    """
    nodes = nodes.sort_values(["tree", "node"])
    trees = []
    for _, g in nodes.groupby("tree"):
        feature, threshold, left, right, size = (g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size"))
        leaf, depth = feature < 0, np.zeros(len(g))
        for node in np.flatnonzero(~leaf):  # Parents come before their children.
            depth[[left[node], right[node]]] = depth[node] + 1
        own = np.arange(len(g))
        children = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=1).ravel()
        trees.append((np.where(leaf, 0, feature), threshold, children, depth + avg_path_length(size), int(depth.max())))
    return trees


def score_forest(df: DataFrame, id_col: str, vec_col: str, nodes: pd.DataFrame,
                 psi: int, score_col: str = "iforest_score") -> DataFrame:
    """Anomaly score of every row against the broadcast forest."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(_forest_arrays(nodes))
    c_psi = float(avg_path_length([psi])[0])
    id_type = df.schema[id_col].dataType.simpleString()

    def mean_path(x: np.ndarray) -> np.ndarray:
        total, values, first = np.zeros(len(x)), x.ravel(), np.arange(len(x)) * x.shape[1]
        for feature, threshold, children, length, depth in bc.value:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = children[2 * node + (values[first + feature[node]] < threshold[node])]
            total += length[node]
        return total / max(len(bc.value), 1)

    def score(batches):
        for batch in batches:
            x = matrix(batch.column(1))
            if len(x):
                mean_h = np.concatenate([mean_path(x[s:s + BLOCK_VECTORS]) for s in range(0, len(x), BLOCK_VECTORS)])
                s = np.power(2.0, -mean_h / c_psi) if c_psi > 0 else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s)], names=[id_col, score_col])

    return df.select(id_col, vec_col).mapInArrow(
        score, f"{id_col} {id_type}, {score_col} double")
