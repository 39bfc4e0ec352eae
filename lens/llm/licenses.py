"""Licence notices, found by an exact set-similarity join of text blocks with templates.

A notice is a run of words, a little longer than its template at most, that
contains at least MIN_CONTAINED of the template's distinct words. Texts are cut into
overlapping blocks that ignore line ends, so that every run lies whole in a
block, and all blocks are joined with the templates. Words are ordered from rare
to frequent over the whole corpus. A block with a notice then has one of the
template's rarest words (prefix filter), enough words (length filter), and
enough words left after the first common one (positional filter); only such pairs
are searched for runs. Stated phrases are found as well. Everything is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import let, read_table, staged

MIN_CONTAINED = 0.85

#: Phrases that state a licence, as consecutive words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or naming sentences of common licences.
TEMPLATES = (
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("bsd", "under the bsd license"),
    ("isc", "under the isc license"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "spdx license identifier bsd clause"),
    ("cc-by", "spdx license identifier cc by 4 0"),
    ("cc-by-nc", "spdx license identifier cc by nc 4 0"),
    ("cc-by-sa", "spdx license identifier cc by sa 4 0"),
    ("gpl-2", "spdx license identifier gpl 2 0"),
    ("gpl-3", "spdx license identifier gpl 3 0"),
    ("isc", "spdx license identifier isc"),
    ("lgpl-3", "spdx license identifier lgpl 3 0"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("unlicense", "spdx license identifier unlicense"),
)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters between words: all ASCII characters but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _strings(values) -> Column:
    return F.array(*map(F.lit, values))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(text, BETWEEN, " "), " "), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """The word numbers where a phrase starts."""
    parts = phrase.split()

    def here(start: Column) -> Column:
        same = F.get(words, start) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & (F.get(words, start + k) == part)
        return same

    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    return F.when(F.size(words) >= len(parts), F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def _needed(text: str, contained: float) -> int:
    """How many distinct words of a template a notice must have."""
    return math.ceil(contained * len(set(text.split())) - 1e-9)


def _longest(text: str) -> int:
    """How many words a notice may take: half as many again as its template."""
    n = len(text.split())
    return n + max(2, n // 2)


def blocks(words: Column, templates, contained: float) -> Column:
    """Overlapping blocks of a text, with words that no template has left empty.

    With ``step`` as the length of the longest notice, the block of each step has
    the words of the step, and a step before and after. So it holds every notice
    that starts within the step, and all others that overlap those. Blocks with
    too few template words for any notice are left out.
    """
    step = max(_longest(text) for _, text in templates)
    known = sorted({w for _, text in templates for w in text.split()})
    least = min(_needed(text, contained) for _, text in templates)

    def block(at: Column) -> Column:
        before = F.least(at, F.lit(step))
        return F.struct(before.alias("before"), F.slice(words, at - before + 1, before + 2 * step).alias("words"))

    def enough(part: Column) -> Column:
        return F.size(F.array_intersect(_strings(known), part)) >= least

    cut = F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(step)), block), lambda b: enough(b["words"]))
    marked = F.transform(cut, lambda b: F.struct(b["before"].alias("before"), F.transform(
        b["words"], lambda w: F.when(w.isin(known), w).otherwise("")).alias("words")))
    return F.coalesce(F.when((F.size(words) > 0) & enough(words), marked),
                      F.array().cast("array<struct<before:int,words:array<string>>>"))


def read_texts(docs: DataFrame, phrases: dict[str, str], templates=TEMPLATES, contained: float = MIN_CONTAINED) -> DataFrame:
    """For each row: its number of words, the places of each phrase, and its blocks."""
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, UPPER.lower())

    def found(words: Column) -> Column:
        every = F.array(*[
            F.when(F.arrays_overlap(words, F.array(F.lit(rare))), _places(words, phrase))
            .otherwise(F.array().cast("array<int>"))
            for phrase in phrases for rare in [max(phrase.split(), key=len)]])
        return F.struct(F.size(words).cast("long").alias("n_words"), every.alias("places"),
                        blocks(words, templates, contained).alias("blocks"))

    return docs.select("doc_id", F.xxhash64("text").alias("content"), let(_words(text), found).alias("w")) \
        .select("doc_id", "content", "w.*")


def _runs(words: Column, template: Column) -> Column:
    """The notices of a template in a block: where each starts and ends, its label and its share of the template."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda k: F.array_contains(template["words"], F.get(words, k)))

    def run(k: Column) -> Column:
        here = F.slice(words, k + 1, template["longest"])
        return let(F.array_intersect(template["words"], here), lambda shared: F.struct(
            k.alias("start"), (k + F.array_max(F.transform(shared, lambda w: F.array_position(here, w)))).alias("end"),
            F.size(shared).alias("shared"), (F.size(shared) / F.size(template["words"])).alias("score"),
            template["label"].alias("label")))

    return F.filter(F.transform(starts, run), lambda r: r["shared"] >= template["need"])


def matching_templates(read: DataFrame, templates=TEMPLATES, contained: float = MIN_CONTAINED) -> DataFrame:
    """(doc_id, content, label, score, is_best) for every notice in the blocks of ``read_texts``.

    Similar licences share most words, so one text can meet several templates. A
    notice is not the best if another one that covers more than half of it contains
    a larger share of its own template.
    """
    cut = read.select("doc_id", "content", F.posexplode("blocks").alias("number", "b")) \
        .select("doc_id", "content", "number", "b.before", "b.words")
    # One row for each word of the templates, whatever the size of the corpus.
    counts = {r["word"]: r["count"] for r in cut.select(F.explode(F.array_distinct("words")).alias("word"))
              .groupBy("word").count().collect()}

    def by_rarity(words) -> list[str]:
        return sorted(set(words), key=lambda w: (counts.get(w, 0), w))

    order = by_rarity(w for _, text in templates for w in text.split())
    rarest, index = set(), []
    for label, text in templates:
        words, need = by_rarity(text.split()), _needed(text, contained)
        template = F.struct(F.lit(label).alias("label"), _strings(words).alias("words"), F.lit(need).alias("need"),
                            F.lit(_longest(text)).alias("longest"))
        for place, word in enumerate(words[:len(words) - need + 1]):
            rarest.add(word)
            index.append(F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), template.alias("template")))
    prefixes = read.sparkSession.range(1).select(F.inline(F.array(*index)))

    need, size = F.col("template.need"), F.size("template.words")
    left = F.least(F.size("ordered") - F.array_position("ordered", F.col("word")) + 1, size - F.col("place"))
    shared = F.array_intersect("template.words", "ordered")
    pairs = cut.withColumn("ordered", F.array_intersect(_strings(order), "words")) \
        .withColumn("word", F.explode(F.array_intersect(_strings(by_rarity(rarest)), "ordered"))) \
        .join(F.broadcast(prefixes), "word") \
        .where((F.size("ordered") >= need) & (left >= need)) \
        .where((F.size(shared) >= need) & (F.get(shared, F.lit(0)) == F.col("word")))
    # A block has at most one notice for each of its words and each template.
    found = pairs.withColumn("runs", _runs(F.col("words"), F.col("template"))).where(F.size("runs") > 0) \
        .groupBy("doc_id", "content", "number", "before").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    step = max(_longest(text) for _, text in templates)

    def beaten(r: Column) -> Column:
        return F.exists("runs", lambda o: (o["score"] > r["score"]) & (
            2 * (F.least(o["end"], r["end"]) - F.greatest(o["start"], r["start"])) > r["end"] - r["start"]))

    own = F.filter("runs", lambda r: (r["start"] >= F.col("before")) & (r["start"] < F.col("before") + step))
    return found.select("doc_id", "content", F.inline(F.transform(own, lambda r: F.struct(
        r["label"].alias("label"), r["score"].alias("score"), (~beaten(r)).alias("is_best")))))


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, templates=TEMPLATES,
                  contained: float = MIN_CONTAINED) -> DataFrame:
    """The licences that each row of ``docs`` (doc_id, text) states.

    Returns the number of words and of phrases, the first and last word where a
    phrase starts (null without one), the phrases' labels, all labels, the
    best share of a template or phrase that was found, and the labels of all templates
    that some notice meets, even if it fits a similar licence better. A null text
    counts as empty. Rows that repeat an id and a text get the same result each.
    """
    phrases = PHRASES if phrases is None else phrases
    read = staged(read_texts(docs, phrases, templates, contained), "licence-words")
    matched = matching_templates(read, templates, contained).groupBy("doc_id", "content") \
        .agg(F.collect_set(F.when(F.col("is_best"), F.col("label"))).alias("matched"), F.collect_set("label").alias("similar"),
             F.max("score").alias("best")) \
        .select(F.col("doc_id").alias("id"), F.col("content").alias("of"), "matched", "similar", "best")
    starts = F.flatten("places")
    stated = F.array_compact(F.array(*[F.when(F.size(F.col("places")[k]) > 0, label)
                                       for k, label in enumerate(phrases.values())]))
    none = F.array().cast("array<string>")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("content").eqNullSafe(F.col("of"))
    return read.drop("blocks").join(matched, same, "left") \
        .select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
                F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                joined(stated).alias("base_labels"), joined(F.concat(stated, F.coalesce("matched", none))).alias("labels"),
                F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
                joined(F.coalesce("similar", none)).alias("similar_labels"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it states."""
    return scan_licences(read_table(spark, data_dir, "documents"))
