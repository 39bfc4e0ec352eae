"""Exact top-k search by inner product, with distributed histogram selection.

Vectors are packed into blocks. Every block of queries meets every block of
candidates, and all their scores are computed, several times: each pass counts
scores in finer bins around each query's k-th best one, until a bin is one score
wide. The last pass keeps the scores from there on, and ties go to smaller ids.
No pass returns more than about k bins or rows of a query for each block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lens.llm.common import read_table, staged

BLOCK = 1024
#: Pairs of blocks that one task compares in a pass, at most on average.
PAIRS_PER_CELL = 4096
BINS = 512
_BLOCK_TYPE = "block long, ids array<long>, width int, matrix binary, largest double"


def scaled(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x), in double precision; null for vectors without full, finite values."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, values)


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of at most BLOCK vectors of one length, from rows of (id long, values array<long>)."""

    def pack(batches):
        for batch in batches:
            widths = batch["values"].map(len)
            for width, rows in batch.groupby(widths):
                for at in range(0, len(rows), BLOCK):
                    part = rows.iloc[at:at + BLOCK]
                    matrix = np.stack(part["values"].to_numpy()) if width else np.zeros((len(part), 0), np.int64)
                    norms = np.linalg.norm(matrix.astype(float), axis=1)
                    yield pd.DataFrame({"block": [0], "ids": [part["id"].to_numpy()], "width": [width],
                                        "matrix": [matrix.astype("<i8").tobytes()], "largest": [norms.max()]})

    blocks = vectors.select("id", "values").dropna().mapInPandas(pack, _BLOCK_TYPE)
    return staged(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _scores(row) -> np.ndarray:
    """Inner products of a pair of blocks, exact."""
    queries = np.frombuffer(row.q_matrix, "<i8").reshape(len(row.q_ids), row.width)
    others = np.frombuffer(row.matrix, "<i8").reshape(len(row.ids), row.width)
    if row.q_largest * row.largest < 2 ** 53:  # doubles hold all partial sums
        return (queries.astype(float) @ others.astype(float).T).astype(np.int64)
    return queries @ others.T


def _own(row, scores: np.ndarray) -> np.ndarray:
    """Which scores are of a query with its own row."""
    return np.equal.outer(np.asarray(row.q_ids), np.asarray(row.ids))


def grid(n_queries: int, n_blocks: int, tasks: int) -> tuple[int, int]:
    """Rows and columns of the grid on which blocks meet.

    Query blocks are dealt over the rows and candidate blocks over the columns, and each
    cell compares those of its row and column. So a query block is copied once
    for each column and a candidate block once for each row, which is least when
    rows and columns are as many to one another as the blocks they hold.
    """
    cells = max(tasks, math.ceil(n_queries * n_blocks / PAIRS_PER_CELL))
    rows = min(n_queries, max(1, round(math.sqrt(cells * n_queries / n_blocks))))
    return rows, math.ceil(cells / rows)


def search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has (id long, values array<long>); rows with a null take no
    part, and vectors of different lengths don't meet. Rows that repeat an id
    count once, as the least of their vectors. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id. Queries with
    fewer than k candidates get all of them.
    """
    vectors = vectors.select("id", "values").dropna().groupBy("id").agg(F.min("values").alias("values"))
    candidates = packed(vectors)
    queries = packed(vectors.where(is_query))
    spark = vectors.sparkSession
    out = "query_id long, rank int, vec_id long, score long"
    largest, n_blocks = candidates.agg(F.max("largest"), F.count(F.lit(1))).first()
    n_queries = queries.count()
    if not n_queries:
        return spark.createDataFrame([], out)
    parts, salts = grid(n_queries, n_blocks, 4 * spark.sparkContext.defaultParallelism)
    queries = queries.select(F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"), F.col("block").alias("q_block"),
                             F.col("ids").alias("q_ids"), "width", F.col("matrix").alias("q_matrix"),
                             F.col("largest").alias("q_largest"))
    spread = candidates.withColumn("salt", F.pmod(F.xxhash64("block"), F.lit(salts)).cast("int")).drop("block") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def paired(state: DataFrame | None) -> DataFrame:
        known = queries if state is None else queries.join(state, "q_block")
        copies = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        return spread.join(copies, ["part", "salt", "width"])

    bound = int(largest ** 2) + 1
    size = 1
    while size * BINS < 2 * bound:
        size *= BINS
    state = None
    while size:
        def count(batches, size=size, first=state is None):
            for batch in batches:
                for row in batch.itertuples():
                    scores = _scores(row)
                    low = np.full(len(scores), -bound) if first else np.asarray(row.low)
                    need = np.full(len(scores), k) if first else np.asarray(row.need)
                    bins = (scores - low[:, None]) // size
                    bins[_own(row, scores) | (bins < 0) | (bins >= BINS)] = -1
                    rows, bins = np.nonzero(bins >= 0)[0], bins[bins >= 0]
                    table = np.bincount(rows * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
                    above = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table
                    at, bins = np.nonzero((table > 0) & (above < need[:, None]))
                    yield pd.DataFrame({"q_block": row.q_block, "place": at, "bin": bins, "n": table[at, bins]})

        counted = paired(state).mapInPandas(count, "q_block long, place int, bin int, n long") \
            .groupBy("q_block", "place", "bin").agg(F.sum("n").alias("n"))
        # BINS bounds the bins of a query, and BLOCK the queries of a block.
        by_query = counted.groupBy("q_block", "place").agg(F.collect_list(F.struct("bin", "n")).alias("bins"))
        by_block = by_query.groupBy("q_block").agg(F.collect_list(F.struct("place", "bins")).alias("places"))
        before = queries.select("q_block", F.size("q_ids").alias("size"))
        before = before.join(by_block, "q_block", "left")
        if state is not None:
            before = before.join(state, "q_block")

        def locate(batches, size=size, first=state is None):
            for batch in batches:
                for row in batch.itertuples():
                    low = np.full(row.size, -bound) if first else np.array(row.low)
                    need = np.full(row.size, k) if first else np.array(row.need)
                    for place in row.places if row.places is not None else ():
                        i, left = place["place"], need[place["place"]]
                        for b in sorted(place["bins"], key=lambda b: -b["bin"]):
                            if b["n"] >= left:
                                low[i] += b["bin"] * size
                                need[i] = left
                                break
                            left -= b["n"]
                    yield pd.DataFrame({"q_block": [row.q_block], "low": [low], "need": [need]})

        state = staged(before.mapInPandas(locate, "q_block long, low array<long>, need array<long>"), "kth-scores")
        size //= BINS

    def keep(batches):
        for batch in batches:
            for row in batch.itertuples():
                scores, ids, q_ids = _scores(row), np.asarray(row.ids), np.asarray(row.q_ids)
                allowed = ~_own(row, scores) & (scores >= np.asarray(row.low)[:, None])
                for i in np.flatnonzero(allowed.any(axis=1)):
                    found = np.flatnonzero(allowed[i])
                    best = found[np.lexsort((ids[found], -scores[i, found]))][:k]
                    yield pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[best], "score": scores[i, best]})

    kept = paired(state).mapInPandas(keep, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return kept.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings") \
        .select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("values"))
    return search(vectors, F.col("id") % 20 == 0, 20)
