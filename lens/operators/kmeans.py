"""K-means with several starts and distance to the assigned centre.

MLlib's k-means|| places the first centres of each start. Lloyd's iterations
then run for all starts together: each pass over the vectors assigns them to
the centres of every start that has not converged, and only sums per centre
come back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lens.operators.blocks import block_sums, vector_blocks


@dataclass
class KMeansFit:
    """Centres of the best start and the sum of squared distances to them."""
    centres: np.ndarray
    cost: float

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)


def _assigned(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each start: sums and numbers of the vectors nearest to each of its centres, and their cost."""
    starts, k, dim = centres.shape
    score = np.square(centres).sum(2)[:, :, None] / 2 - (centres.reshape(-1, dim) @ x.T).reshape(starts, k, -1)
    best, label = score[:, 0].copy(), np.zeros((starts, len(x)), np.int32)
    for j in range(1, k):
        label[score[:, j] < best] = j
        np.minimum(best, score[:, j], out=best)
    own = (label[:, None] == np.arange(k)[:, None]).reshape(-1, len(x)).astype(float)
    return np.concatenate([(own @ x).ravel(), own.sum(axis=1), 2 * best.sum(axis=1) + np.square(x).sum()])


def fit_best_kmeans(df: DataFrame, vec_col: str, k: int = 5, starts: int = 10,
                    seed: int = 42, max_iter: int = 300, tol: float = 1e-9,
                    parallel_starts: int = 4) -> KMeansFit:
    """Fit k-means from ``starts`` starts (k-means|| init, different seeds) over all vectors; keep the lowest cost.

    A tight tolerance and many iterations let Lloyd's iterations converge, so
    every centre is the mean of its rows.
    """
    data = df.select(array_to_vector(F.col(vec_col)).alias("features")).persist()

    def first_centres(s: int) -> list[np.ndarray]:
        return KMeans(k=k, seed=seed + s, maxIter=0, initMode="k-means||", featuresCol="features").fit(data).clusterCenters()

    try:
        with ThreadPoolExecutor(max_workers=min(starts, parallel_starts)) as pool:
            centres = list(pool.map(first_centres, range(starts)))
    finally:
        data.unpersist()
    # Where there are fewer different vectors than centres, a start has fewer; its last one fills the places of the rest.
    given = [len(c) for c in centres]
    centres = np.array([c + [c[-1]] * (k - len(c)) for c in centres])
    costs, active = np.full(starts, np.inf), np.arange(starts)
    blocks = vector_blocks(df, vec_col).persist()
    try:
        for _ in range(max_iter):
            now = centres[active]
            found = block_sums(blocks, lambda x, now=now: _assigned(x, now))
            sums, sizes, costs[active] = np.split(found, np.cumsum([now.size, len(now) * k]))
            sizes = sizes.reshape(len(now), k, 1)
            moved = np.where(sizes > 0, sums.reshape(now.shape) / np.maximum(sizes, 1), now)
            centres[active] = moved
            active = active[np.square(moved - now).sum(axis=2).max(axis=1) > tol * tol]
            if not len(active):
                break
    finally:
        blocks.unpersist()
    best = int(np.argmin(costs))
    return KMeansFit(centres[best][:given[best]], float(costs[best]))


def assign_clusters(df: DataFrame, id_col: str, vec_col: str, centres) -> DataFrame:
    """Nearest centre per row: cluster number, centre and Euclidean distance.

    Centres are a small literal (k × d); all arithmetic is built-in array
    expressions, so there is no Python worker in the scoring path.
    """
    cents = [[float(v) for v in c] for c in centres]
    z = F.col(vec_col)

    def dist2(c):
        return F.aggregate(F.zip_with(z, F.array(*[F.lit(v) for v in c]),
                                      lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)

    d2 = F.array(*[F.struct(dist2(c).alias("d2"), F.lit(i).alias("cluster"))
                   for i, c in enumerate(cents)])
    best = F.array_min(d2)
    centre_map = F.array(*[F.array(*[F.lit(v) for v in c]) for c in cents])
    return (df.select(id_col, best.alias("b"))
            .select(id_col, F.col("b.cluster").alias("cluster"),
                    F.element_at(centre_map, F.col("b.cluster") + 1).alias("centre"),
                    F.sqrt(F.col("b.d2")).alias("kmeans_distance")))
