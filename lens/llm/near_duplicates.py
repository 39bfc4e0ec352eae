"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its five-word shingles. SuperMinHash gives each shingle
a random permutation of the signature's places, so that its ranks at different
places are correlated and the estimate varies less than with independent hashes;
later ranks are drawn only while they can still lower the signature. Documents
that agree in a band of the signature are candidates. Their links are confirmed
on the full sets, and linked documents form groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import all_columns, read_table, rows_at_once, staged
from lens.llm.components import components

SHINGLE_WORDS = 5
#: Two sets are linked from this many hundredths of their union on, unless a caller says otherwise.
MIN_PERCENT = 85
BAND_ROWS = 5
#: At the least linked similarity all bands may differ once in so many pairs.
PAIRS_PER_MISS = 2_000_000
SLICE_SHINGLES = 1 << 17
#: Documents, and pairs of documents, that a worker takes at a time.
DOCUMENTS_AT_ONCE, PAIRS_AT_ONCE = 1000, 250

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit codes of the distinct shingles of a text, A-Z taken as a-z.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(len(codes), SHINGLE_WORDS)
    if not width:
        return codes
    shingles = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = _mix(shingles * _ODD + codes[k:len(codes) - width + 1 + k])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]  # np.unique takes several times as long


def band_count(min_percent: int) -> int:
    """How many bands find the pairs that are linked from ``min_percent`` on."""
    return math.ceil(-math.log(PAIRS_PER_MISS) / math.log1p(-(min_percent / 100) ** BAND_ROWS))


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``places`` values for each set; sets must not be empty."""
    shingles = np.concatenate(sets)
    steps = np.arange(1, places + 1, dtype=np.uint64) * _ODD  # what tells a shingle's draws for its ranks apart
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = np.full(len(sets) * places, np.iinfo(np.uint64).max, np.uint64)
    order = np.tile(np.arange(places, dtype=np.min_scalar_type(places)), (len(shingles), 1))
    rows = np.arange(len(shingles))
    for rank in range(places):
        drawn = _mix(shingles + steps[rank])
        # One step of a Fisher-Yates shuffle gives the place that the shingle ranks next.
        swap = rank + ((drawn & np.uint64(0xFFFF)) * np.uint64(places - rank) >> np.uint64(16)).astype(np.int64)
        place = order[rows, swap]
        order[rows, swap] = order[rows, rank]
        np.minimum.at(best, owner * places + place, (np.uint64(rank) << np.uint64(48)) | (drawn >> np.uint64(16)))
        # Later ranks are larger than all values of a signature filled by now.
        unfilled = best.reshape(len(sets), places).max(axis=1) >= np.uint64(rank + 1) << np.uint64(48)
        going = unfilled[owner]
        if not going.all():
            shingles, owner, rows = shingles[going], owner[going], rows[going]
        if not len(rows):
            break
    return best.reshape(len(sets), places)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of each signature."""
    grouped = signature.reshape(len(signature), -1, BAND_ROWS)
    keys = np.tile(np.arange(grouped.shape[1], dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_ROWS):
        keys = _mix(keys * _ODD + grouped[:, :, k])
    return keys.view(np.int64)


def _sketches(bands: int) -> Callable:
    """Makes set size, a digest of the set and ``bands`` band buckets of each document."""
    def sketched(batches):
        for batch in batches:
            sets, ids, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                sets.append(shingle_set(text))
                ids.append(doc_id)
                size += len(sets[-1])
                if size >= SLICE_SHINGLES:
                    yield _sketch(ids, sets, bands)
                    sets, ids, size = [], [], 0
            if ids:
                yield _sketch(ids, sets, bands)

    return sketched


def _sketch(ids: list, sets: list[np.ndarray], bands: int) -> pd.DataFrame:
    filled = [s for s in sets if len(s)]
    buckets = iter(_bands(signatures(filled, bands * BAND_ROWS))) if filled else iter(())
    return pd.DataFrame({
        "doc_id": pd.array(ids, dtype="Int64"), "n_shingles": [len(s) for s in sets],
        "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "buckets": [next(buckets) if len(s) else None for s in sets]})


def _compared(min_percent: int) -> Callable:
    """Compares each pivot's full set with another's: whether they are linked, and how they differ.

    ``keys`` starts the list of shingles that only one of the two sets has, those
    new to the pivot first. Two sets with long such lists are only similar if the
    lists are, and then the starts share a shingle; ``n_index`` of the keys are
    enough for the set with the shorter list (the prefix filter of set joins).
    """
    def compared(batches):
        known = lru_cache(maxsize=64)(shingle_set)
        allowed = (100 - min_percent) / (100 + min_percent)  # differing shingles of a linked pair, by the sum of sizes
        for batch in batches:
            rows = []
            for pivot, node, text_a, text_b in batch[["pivot", "node", "text_a", "text_b"]].itertuples(index=False):
                a, b = known(text_a), known(text_b)
                new, gone = np.setdiff1d(b, a, assume_unique=True), np.setdiff1d(a, b, assume_unique=True)
                differing, shared = len(new) + len(gone), len(b) - len(new)
                linked = 100 * shared >= min_percent * (len(a) + len(new))
                # Shingles that may differ between b and a linked set, which is at most 100 / min_percent times as large.
                spare = allowed * len(b) * (1 + 100 / min_percent)
                overlap = differing - spare / 2
                if linked:  # then only sets that are not linked with the pivot are looked for
                    overlap = max(overlap, (differing + allowed * (len(a) - len(b))) / 2)
                keys = np.concatenate((new, gone))[:int(spare) + 2].view(np.int64)
                rows.append((pivot, node, linked, len(b), differing, min(len(keys), int(differing - overlap) + 2), keys))
            yield pd.DataFrame(rows, columns=["pivot", "node", "linked", "size", "differing", "n_index", "keys"])

    return compared


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return pairs.join(texts.select(F.col("doc_id").alias("node"), F.col("text").alias("text_b")), "node") \
        .join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("text_a")), "pivot")


def confirmed_links(docs: DataFrame, nodes: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links (a, b) that connect all similar sets; ``nodes`` has (node, buckets), one per distinct set.

    Every bucket compares its members with one of them, the pivot: the one with
    most company in all its buckets. Two members that are both linked with the
    pivot are connected. Any other two can only be linked if they differ from the
    pivot in the same shingles, so they meet again on those. This finds every
    linked pair that shares a bucket without making all pairs of a large group.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(members.join(sizes, "bucket"), "bucket-members")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    pivots = members.join(company, "node").groupBy("bucket") \
        .agg(F.min_by("node", F.struct(-F.col("company"), "node")).alias("pivot"))
    pairs = members.join(pivots, "bucket").where("node <> pivot").select("pivot", "node").distinct()
    # The ids grow with the data, so they are never broadcast.
    candidates = company.select(F.col("node").alias("doc_id")).hint("merge")
    texts = staged(docs.join(candidates, "doc_id", "left_semi"), "candidate-texts")
    compared = "pivot long, node long, linked boolean, size int, differing int, n_index int, keys array<long>"
    with rows_at_once(docs.sparkSession, PAIRS_AT_ONCE):
        first = staged(_with_texts(pairs, texts).mapInPandas(_compared(min_percent), compared), "pivot-comparisons")

    keys = first.select("pivot", "node", "linked", "size", "differing", "n_index",
                        F.posexplode("keys").alias("place", "key"))
    # Twice the shingles that two linked sets must have in common among those that differ from the pivot,
    # and twice those that are left from the first common one on (the positional filter of set joins).
    needed = (F.col("one.differing") + F.col("other.differing")
              - (100 - min_percent) / (100 + min_percent) * (F.col("one.size") + F.col("other.size")))
    left = 2 * F.least(F.col("one.differing") - F.col("one.place"), F.col("other.differing") - F.col("other.place"))
    one, other = keys.where("place < n_index").alias("one"), keys.alias("other")
    met = one.join(other, ["pivot", "key"]).where(
        "one.node <> other.node and one.differing <= other.differing and not (one.linked and other.linked)") \
        .where(left + 1e-6 >= needed)
    second = met.select(F.least("one.node", "other.node").alias("pivot"),
                        F.greatest("one.node", "other.node").alias("node")).distinct()
    with rows_at_once(docs.sparkSession, PAIRS_AT_ONCE):
        again = staged(_with_texts(second, texts).mapInPandas(_compared(min_percent), compared), "member-comparisons")
    return first.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b")) \
        .union(again.where("linked").select("pivot", "node"))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of each document (doc_id, text): documents connected by links between similar sets.

    Two sets are linked when they share at least ``min_percent`` hundredths of their union.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether the document is that one). Copies count through one of
    them. Null or empty texts have no shingles and stand alone. Ids are expected
    to be unique: a row repeated with its id has the same result twice. A row
    without id is kept unless a document with an id has the same set.
    """
    docs = docs.select("doc_id", "text")
    with rows_at_once(docs.sparkSession, DOCUMENTS_AT_ONCE):
        sketches = staged(docs.mapInPandas(
            _sketches(band_count(min_percent)), "doc_id long, n_shingles long, set_key binary, buckets array<long>"), "sketches")
    nodes = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key") \
        .agg(F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets"))
    found = components(confirmed_links(docs, nodes, min_percent))
    groups = nodes.select("set_key", "node").join(found, "node", "left") \
        .select("set_key", F.coalesce("component", "node").alias("component"))
    return sketches.drop("buckets").join(groups, "set_key", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), MIN_PERCENT)


def keep_one_per_group(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    Rows that repeat an id and a text count as one; rows without id stay.
    """
    kept = near_duplicates(docs, min_percent).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(kept, "doc_id", "left_semi") \
        .dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null")).select(*all_columns(docs))
