"""Phrases whose words stand together far more often than their parts alone explain.

Every task counts the word runs of its texts in weighted automata. These are cut
into ranges of phrases, the same for all tasks, and each range is united by
summing weights, so no phrase, however frequent, brings more than one weight
from each automaton. Frequent phrases then ask the ranges that hold their parts
for the parts' counts; questions and answers are automata too, and are composed
with those of the ranges.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lens.llm.common import read_table, staged
from lens.llm.count_automaton import CountAutomaton, Path, united

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has at least so many hundredths of its count.
ABSORBED_PERCENT = 80
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
#: Words that a task puts into one automaton.
SLICE_WORDS = 1 << 19
#: About so many nodes meet in one range. Where ranges start is taken from about so many sampled texts.
RANGE_NODES, RANGE_TEXTS = 3_000_000, 4000

#: Signs and line ends that part phrases become full stops, tabs spaces.
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")
_BREAK = b"."


class _Numbers(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def tokens(text: str) -> list[bytes]:
    """The words of a text, A-Z as a-z, with a full stop wherever a phrase ends."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_PIECES).replace(b".", b" . ").split() + [_BREAK]


class Runs:
    """Texts kept as numbered words until their runs are counted."""

    def __init__(self):
        self.numbers = _Numbers({_BREAK: 0})
        self.labels: list[np.ndarray] = []
        self.langs: list[int] = []
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        words = tokens(text)
        self.labels.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.langs.append(self.numbers[lang.encode()])
        self.size += len(words)

    def count(self, longest: int = LONGEST) -> CountAutomaton:
        """The counts of all runs of up to ``longest`` words, by language."""
        first = np.repeat(self.langs, [len(part) for part in self.labels])
        words = sorted(self.numbers)
        order = np.empty(len(words), np.int64)
        order[[self.numbers[word] for word in words]] = np.arange(len(words))
        labels = np.concatenate(self.labels)
        places = np.arange(len(labels))
        ends = np.minimum.accumulate(np.where(labels == 0, places, len(labels))[::-1])[::-1]
        return CountAutomaton.of_runs(words, order[first], order[labels], ends - places, longest)


def _slices(batches):
    """The texts of all batches, with a bounded number of words at a time."""
    held = Runs()
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if text:
                held.add(lang, text)
                if held.size >= SLICE_WORDS:
                    yield held
                    held = Runs()
    if held.size:
        yield held


def range_bounds(docs: DataFrame, range_nodes: int = RANGE_NODES) -> list[Path]:
    """Phrases that part all phrases of ``docs`` (lang, text) into ranges of about ``range_nodes`` nodes."""
    share = min(1.0, RANGE_TEXTS / max(1, docs.count()))

    def pick(batches):
        for texts in _slices(batches):
            found = texts.count()
            for depth, (nodes, _, _) in enumerate(found.levels):
                some = np.arange(0, len(nodes), 499)
                if len(some):
                    yield pd.DataFrame({"path": [list(path) for path in found.paths(depth, some)], "nodes": len(nodes) / len(some)})

    picked = docs.sample(share, seed=1).mapInPandas(pick, "path array<binary>, nodes double").toPandas()
    parts = math.ceil(picked["nodes"].sum() / share / range_nodes)
    paths = sorted(tuple(map(bytes, path)) for path in picked["path"])
    return sorted({paths[len(paths) * i // parts] for i in range(1, parts)})


def _parts(path: Path) -> list[Path]:
    """The language of a phrase, and all shorter phrases in it."""
    lang, words = path[:1], path[1:]
    return [lang] + [lang + words[i:i + n] for n in range(1, len(words)) for i in range(len(words) - n + 1)]


def _ask(bounds: list[Path], least: int):
    """For each range, the parts of its candidates, sent to the ranges that hold them; they weigh the longer phrase's count."""
    def ask(batches):
        for batch in batches:
            for number, data in zip(batch["range"], batch["counts"]):
                longer: dict[Path, int] = {}
                for path, count in CountAutomaton.unpack(data).counts(least).items():
                    if len(path) > 2:
                        for part in _parts(path):
                            longer[part] = max(count, longer.get(part, 0))
                if longer:
                    yield pd.DataFrame([(there, number, part.pack()) for there, part in
                                        CountAutomaton.of_counts(longer).cut(bounds)], columns=["range", "asker", "asked"])

    return ask


def _answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The counts of the asked parts, and for the range itself the count of the most frequent longer phrase of each phrase."""
    if not len(held) or not len(asked):
        return pd.DataFrame({"range": [], "counts": [], "longer": []})
    own = CountAutomaton.unpack(held["counts"].iloc[0])
    longer = [np.zeros(len(weights), np.int64) for _, _, weights in own.levels]
    rows = []
    for asker, data in zip(asked["asker"], asked["asked"]):
        part = CountAutomaton.unpack(data)
        levels = []
        for depth, (at, (parents, labels, weights)) in enumerate(zip(own.find(part), part.levels)):
            hit, found = at >= 0, np.zeros_like(at)
            if hit.any():
                np.maximum.at(longer[depth], at[hit], weights[hit])
                found[hit] = own.levels[depth][2][at[hit]]
            levels.append((parents, labels, found))
        rows.append((asker, CountAutomaton(part.words, levels).pack(), False))
    levels = [(parents, labels, most) for (parents, labels, _), most in zip(own.levels, longer)]
    rows.append((held["range"].iloc[0], CountAutomaton(own.words, levels).pack(), True))
    return pd.DataFrame(rows, columns=["range", "counts", "longer"])


def _score(least: int, absorbed: int):
    def score(answers: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["lang", "phrase", "a", "l", "r", "n", "score"]
        rows = []
        if len(answers) and len(held):
            count = united(answers["counts"][~answers["longer"]]).counts() if (~answers["longer"]).any() else {}
            longer = united(answers["counts"][answers["longer"]]).counts() if answers["longer"].any() else {}
            for path, a in CountAutomaton.unpack(held["counts"].iloc[0]).counts(least).items():
                if len(path) < 3 or 100 * longer.get(path, 0) >= absorbed * a:
                    continue
                lang, words = path[:1], path[1:]
                cuts = [(count[lang + words[:k]], count[lang + words[k:]]) for k in range(1, len(words))]
                value, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
                rows.append((lang[0].decode(), b" ".join(words).decode("utf-8", "replace"), a, left, right, count[lang], value))
        return pd.DataFrame(rows, columns=columns)

    return score


def collocations(docs: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE,
                 range_nodes: int = RANGE_NODES) -> DataFrame:
    """The strongest phrases of two to four words in each language of ``docs`` (lang, text).

    Phrases never cross punctuation or line ends. ``a`` is a phrase's count, of
    at least ``least``; ``l`` and ``r`` are the counts of its two parts at the cut
    that explains it best, ``n`` all words of the language, and the score is
    a million for parts that only stand together. Phrases that mostly occur in a
    longer one are left out. Rank goes by score, then count, then phrase. Null
    languages count as ``und``; null and empty texts have no phrases; repeated
    rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    bounds = range_bounds(docs, range_nodes)

    def shards(batches):
        for texts in _slices(batches):
            for number, part in texts.count().cut(bounds):
                yield pd.DataFrame({"range": [number], "counts": [part.pack()]})

    def unite(held: pd.DataFrame) -> pd.DataFrame:
        frequent = united(held["counts"]).counts(least)
        return pd.DataFrame({"range": held["range"].iloc[:1], "counts": [CountAutomaton.of_counts(frequent).pack()]})

    held = staged(docs.mapInPandas(shards, "range int, counts binary").groupBy("range")
                  .applyInPandas(unite, "range int, counts binary"), "phrase-counts")
    asked = held.mapInPandas(_ask(bounds, least), "range int, asker int, asked binary")
    answers = asked.groupBy("range").cogroup(held.groupBy("range")) \
        .applyInPandas(_answer, "range int, counts binary, longer boolean")
    scored = answers.groupBy("range").cogroup(held.groupBy("range")).applyInPandas(
        _score(least, ABSORBED_PERCENT), "lang string, phrase string, a long, l long, r long, n long, score long")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_language) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
