"""Importance resampling and the radix sort behind it, against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from lens.llm import importance
from lens.llm.radix_sort import with_ranks
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [crc32(f.encode()) % 10_000 for f in found], len(words)


def brute_force(docs, target):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(runs(text)[0])
    for text in target:
        t.update(runs(text)[0])
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        buckets, n_words = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(buckets), weight, score, n_words))
    order = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(order[:5 * len(order) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_draw_equals_brute_force(spark):
    rnd = random.Random(4)
    words = "river Stone light_paper WIND green old-road 7 café 日本 ÀB x".split()
    docs = [(7 * i - 300, " ".join(rnd.choices(words, k=rnd.randrange(15, 90)))) for i in range(400)]
    docs += [(9001, None), (9002, ""), (9003, "?!"), (9004, "river " * 5000), (2**62, docs[0][1])]
    target = ["river stone light", "café 日本", None, ""]
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                              spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == brute_force(docs, target)


def test_draw_of_odd_tables(spark):
    schema = "doc_id long, text string, rank string, row int"
    none = spark.createDataFrame([], schema)
    assert importance.resample(none, none.select("text")).count() == 0
    text = "one two three " * 9
    rows = spark.createDataFrame([(None, text, "a", 1)] * 3 + [(5, text, "b", 2)] * 40, schema)
    got = importance.resample(rows, none.select("text")).collect()
    assert len(got) == 43 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert all(r.doc_id == 5 for r in got if r.rank)


def test_ranks_equal_a_plain_sort(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice([0, 1, -5, 2**40, -2**63, 2**63 - 1]), rnd.randrange(-3000, 3000), i) for i in range(700)]
    got = with_ranks(spark.createDataFrame(rows, "a long, b long, digit long").repartition(7),
                     [F.col("a"), F.col("b"), F.col("digit")]).orderBy("rank").collect()
    assert [tuple(r)[:3] for r in got] == sorted(rows) and [r.rank for r in got] == list(range(1, 701))
    same = with_ranks(spark.range(50).repartition(3), [F.lit(1)])
    assert sorted(r.rank for r in same.collect()) == list(range(1, 51))
