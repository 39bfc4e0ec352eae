"""Importance resampling: draw the documents most like a target collection.

Runs of one to three words are hashed into buckets. The gain of a bucket is the
log ratio of its share in the target texts to its share in all documents, and a
document weighs the sum of its features' gains, read from an array. Random noise
of the Gumbel distribution turns the highest scores into a draw without
replacement with probabilities by weight. The draw is the head of the global
order by score, found by a distributed radix sort.
"""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import read_table, staged
from lens.llm.radix_sort import with_ranks

BUCKETS = 10_000
SEED = 42
#: Only documents with so many words are drawn, and so many hundredths of them.
LEAST_WORDS, DRAWN_PERCENT = 20, 5

#: What each byte becomes: digits, letters and bytes over 127 make words, A-Z as a-z; all others part them.
_WORD_BYTES = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else
                    b + 32 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))


def features(text: bytes | None) -> tuple[np.ndarray, int]:
    """The bucket of each run of one to three words of a UTF-8 text, and the number of words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    after = [b" " + word for word in words]
    # The checksum of a longer run goes on from that of its start.
    one = list(map(crc32, words))
    two = list(map(crc32, after[1:], one))
    three = map(crc32, after[2:], two)
    return np.fromiter(chain(one, two, three), np.uint32) % BUCKETS, len(words)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (one column) each bucket holds."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(features(text)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total}).query("n > 0")

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col(texts.columns[0]).cast("binary").alias("text")) \
        .mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down, with one feature added to every bucket."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the row's key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` hundredths of ``docs`` (doc_id, text) towards the texts of ``target`` (one column).

    Returns doc_id, n_features, weight, score and rank of every document; rank
    counts from 1 and is null for documents that are not drawn. Ties go to the
    smaller doc_id. Null and empty texts have no features and weight 0. Rows
    without doc_id and texts under LEAST_WORDS words are never drawn and do not
    count for the size of the draw; repeated rows count each. Without any target
    text only the documents' own shares decide.
    """
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target))

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [features(text) for text in texts]
        return pd.DataFrame({"n_features": [len(f) for f, _ in found], "n_words": [n for _, n in found],
                             "weight": [int(gains[f].sum()) for f, _ in found]}, dtype="int64")

    scored = staged(docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select(
        "doc_id", "w.n_features", "w.weight", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("doc_id").isNotNull() & (F.col("w.n_words") >= LEAST_WORDS)).alias("eligible")), "importance-scores")
    drawn = scored.where("eligible").count() * percent // 100
    ranked = with_ranks(scored.where("eligible"), [-F.col("score"), F.col("doc_id")]) \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where("not eligible").withColumn("rank", F.lit(None).cast("long"))).drop("eligible")


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts and their rank in the draw."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark").select("text"))
