"""Quality rules, with boilerplate found by how many documents of a host share a line.

Lines are compared by the hash of their normalised text. A line that more
distinct documents of one host contain than the limit is boilerplate and removed;
documents that keep too little without such lines are rejected. Plain rules on words,
symbols and repetition apply as well. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import WORD_GAP, let, read_table, staged

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: A line in more distinct documents of a host than this is boilerplate there.
MAX_DOCUMENTS_PER_LINE = 50
#: A document is rejected when boilerplate leaves less than this share of its characters.
MIN_LEFT_PERCENT = 50


def split_words(text: Column) -> Column:
    """The words of a text, an empty array if it has none."""
    spaced = F.regexp_replace(text, WORD_GAP, " ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more."""
    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(codes) - (WINDOW - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(sorted_: Column) -> Column:
            # Equal neighbours in hash order are the repeated windows.
            same = F.filter(sorted_, lambda w, k: (w["h"] == F.get(sorted_, k - 1)["h"])
                            | F.coalesce(w["h"] == F.get(sorted_, k + 1)["h"], F.lit(False)))
            return let(F.array_sort(F.transform(same, lambda w: w["i"])), lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0), lambda a, b: a + b))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, repeats))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(codes, windows), covered))


def has_word(line: Column) -> Column:
    """Whether a line has anything but white space."""
    return line.rlike(r"[^\x20\x09-\x0D]")


def without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at ``places``, counted from 0."""
    def joined(lines: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), F.array_sort(places), F.array(F.size(lines)))
        return let(edges, lambda ends: F.array_join(F.flatten(F.transform(ends, lambda end, k: F.slice(
            lines, end + 2, F.coalesce(F.get(ends, k + 1) - end - 1, F.lit(0))))), "\n"))

    return let(F.split(text, "\n"), joined)


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition measures of each row, and its lines as (hash, characters).

    A null text counts as empty. Lines without a word have no hash; spaces and
    case don't tell lines apart in their hashes, but do in ``n_dup_lines``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", F.col("source").alias("host"), let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, WORD_GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.xxhash64(text).alias("content"),
        let(F.split(text, "\n"), lambda lines: F.struct(
            let(F.filter(lines, has_word), lambda full: F.size(full) - F.size(F.array_distinct(full)))
            .cast("long").alias("n_dup_lines"),
            F.transform(lines, lambda line: F.struct(
                F.when(has_word(line), F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WORD_GAP, " "))))).alias("line"),
                F.length(line).alias("chars"))).alias("lines"))).alias("l"))
    return words.select("doc_id", "host", "content", "w.n_words", "word_chars", "n_symbols",
                        "l.n_dup_lines", "w.n_repeat_words", "l.lines")


def judge_quality(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, source).

    Returns the measures, ``base_failed`` (too few words or too much repetition),
    ``left_percent`` (characters outside boilerplate lines), ``kept``, and
    ``clean_text``, the text without its boilerplate lines. Copies
    of a text count as one document of their host, so copying a document doesn't
    make its lines boilerplate. Rows without source share one host. Rows that
    repeat an id are judged alike if their texts are the same.
    """
    measured = staged(text_measures(docs), "text-measures")
    lines = measured.select("host", "content", F.posexplode("lines").alias("place", "l")) \
        .select("host", "content", "place", "l.line", "l.chars").where("line is not null")
    common = lines.select("host", "line", "content").distinct().groupBy("host", "line") \
        .agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents) \
        .select(F.col("host").alias("at"), F.col("line").alias("common"))
    common = staged(common, "boilerplate-lines")
    removed = lines.join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("common"))) \
        .groupBy("host", "content").agg(F.collect_set(F.struct("place", "chars")).alias("removed")) \
        .select(F.col("host").alias("at"), F.col("content").alias("of"), "removed")
    total = F.aggregate("lines", F.lit(0), lambda n, line: n + F.when(line["line"].isNull(), 0).otherwise(line["chars"]))
    judged = measured.withColumn("total", total).drop("doc_id", "lines").dropDuplicates(["host", "content"]) \
        .join(removed, F.col("host").eqNullSafe(F.col("at")) & (F.col("content") == F.col("of")), "left")
    gone = F.aggregate("removed", F.lit(0), lambda n, line: n + line["chars"])
    left = F.when(F.col("total") == 0, 100.0).otherwise(100.0 - 100.0 * F.coalesce(gone, F.lit(0)) / F.col("total"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    clean = F.when(F.col("removed").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("removed.place")))
    # Texts are read again here, so that they are not written along with their measures.
    return docs.select("doc_id", "text", "source") \
        .join(judged, F.col("source").eqNullSafe(F.col("host"))
              & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("content"))) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), left.alias("left_percent"), clean.alias("clean_text")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("left_percent") >= MIN_LEFT_PERCENT)) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "left_percent", "kept", "clean_text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return judge_quality(read_table(spark, data_dir, "documents"))
