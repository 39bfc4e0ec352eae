"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter pairs and triples, scaled to unit
length. Each language has a few centroids, found by spherical k-means over a
bounded sample of its labelled texts. A text takes the language of the centroid
with the highest cosine; texts far from every centroid are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import free_name, read_table, staged

UNKNOWN = "und"
DIMENSIONS = 1 << 12
CENTROIDS = 4
#: About so many labelled texts of each language are used for fitting.
SAMPLE_PER_LANGUAGE = 1000
#: A text is rejected when its cosine is below half of what 19 in 20 labelled texts of its length reach.
REACHED_BY, REJECT_SHARE = 0.95, 0.5
SLICE_CHARS, SLICE_TEXTS = 1 << 20, 256


@dataclass
class LanguageModel:
    languages: list[str]        # of each centroid
    centroids: np.ndarray       # centroids x DIMENSIONS, unit length
    idf: np.ndarray
    reached: np.ndarray         # cosine that most labelled texts reach, by bits of the number of letters


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter pair and triple counts of each text, and its number of letters."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _letters()[codes]
    # Other characters count as one space between words.
    keep = letter | np.concatenate(([True], letter[:-1]))
    codes, owner, letter = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep], letter[keep]
    pair = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triple = pair[:-1] + codes[2:] * np.uint64(0x165667B19E3779F9)
    counts = np.zeros(len(texts) * DIMENSIONS)
    for grams in (pair, triple):
        width = len(codes) - len(grams)
        inside = owner[:len(grams)] == owner[width:]
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        bucket = (mixed >> np.uint64(52)).astype(np.int64)
        counts += np.bincount((owner[:len(grams)] * DIMENSIONS + bucket)[inside], minlength=len(counts))
    return (counts.reshape(len(texts), DIMENSIONS),
            np.bincount(owner, weights=letter, minlength=len(texts)).astype(np.int64))


def _slices(texts: list[str]):
    """Runs of texts of bounded total size; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > SLICE_CHARS or i - start == SLICE_TEXTS):
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _bits(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(letters, 1)).astype(np.int64), 31)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = [_unit(vectors.mean(axis=0))]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        filled = np.bincount(nearest, minlength=len(centres)) > 0
        centres = _unit(np.where(filled[:, None], sums, centres))
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids from rows with a text and a language.

    A hash of the text picks about ``per_language`` rows of each language, and
    copies of a picked text count once, which bounds what one task and the
    driver hold. Rows without text or language are
    ignored. Without any labelled row the model knows no language.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = known.groupBy("lang").count().withColumnRenamed("count", "n")
    chosen = staged(known.join(F.broadcast(sizes), "lang")
                    .where(F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
                           * F.col("n") < per_language)
                    .select("lang", "text").distinct(), "language-sample")

    def seen(batches):
        total, rows = np.zeros(DIMENSIONS), 0
        for batch in batches:
            texts = list(batch["text"])
            for a, b in _slices(texts):
                total += (_counts(texts[a:b])[0] > 0).sum(axis=0)
                rows += b - a
        yield pd.DataFrame({"place": np.arange(DIMENSIONS + 1), "n": np.append(total, rows)})

    per_place = chosen.select("text").mapInPandas(seen, "place int, n double") \
        .groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(DIMENSIONS + 1)
    found[per_place["place"]] = per_place["n"]
    idf = np.log((found[-1] + 1) / (found[:-1] + 1)) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = list(rows["text"])
        parts = [_counts(texts[a:b]) for a, b in _slices(texts)]
        vectors = np.concatenate([_unit(np.log1p(c) * idf).astype(np.float32) for c, _ in parts])
        letters = np.concatenate([n for _, n in parts])
        some = letters > 0
        if not some.any():
            return pd.DataFrame({"lang": [], "centroids": [], "bits": [], "cosines": []}, dtype=object)
        vectors = vectors[some]
        centres = _cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]],
                             "centroids": [centres.astype(np.float64).ravel()],
                             "bits": [_bits(letters[some])],
                             "cosines": [(vectors @ centres.T).max(axis=1).astype(np.float64)]})

    fitted = chosen.groupBy("lang").applyInPandas(
        fit, "lang string, centroids array<double>, bits array<long>, cosines array<double>") \
        .toPandas().sort_values("lang")
    blocks = [np.reshape(c, (-1, DIMENSIONS)) for c in fitted["centroids"]]
    reached = np.full(32, np.nan)
    if blocks:
        bits, cosines = np.concatenate(list(fitted["bits"])), np.concatenate(list(fitted["cosines"]))
        for b in np.unique(bits):
            reached[b] = np.quantile(cosines[bits == b], 1 - REACHED_BY)
    # Lengths without labelled texts take the figure of the next shorter ones.
    reached = pd.Series(reached).ffill().fillna(0.0).to_numpy()
    return LanguageModel([l for l, b in zip(fitted["lang"], blocks) for _ in b],
                         np.concatenate(blocks) if blocks else np.zeros((0, DIMENSIONS)), idf, reached)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of the text's language, its cosine (0 to 1) and whether the text is rejected.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.
    Any other text has a learned language, also when it is rejected; a model
    that knows no language says ``und`` and rejects nothing else.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts = ["" if t is None else t for t in texts]
        lang, score, rejected = [], [], []
        for a, b in _slices(texts):
            counts, letters = _counts(texts[a:b])
            some = letters > 0
            if not model.languages:
                lang += [UNKNOWN] * (b - a)
                score += [0.0] * (b - a)
                rejected += list(~some)
                continue
            cosine = _unit(np.log1p(counts) * model.idf) @ model.centroids.T
            best = np.argmax(cosine, axis=1)
            value = np.clip(cosine[np.arange(b - a), best], 0.0, 1.0) * some
            lang += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, some)]
            score += list(value)
            rejected += list(~some | (value < REJECT_SHARE * model.reached[_bits(letters)]))
        return pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})

    return judge(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from fitting: one in four, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """Fit on the labelled documents that are not held out."""
    return fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the documents held out from fitting marked."""
    docs = read_table(spark, data_dir, "documents")
    judged = docs.select("doc_id", language_of(fit_on_documents(docs), F.col("text")).alias("found"))
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with their columns unchanged.

    Null texts and texts without a letter are in no language, so they go too.
    """
    found = free_name(docs, "found")
    return docs.withColumn(found, language_of(fit_on_documents(docs), F.col("text"))) \
        .where(~F.col(found)["rejected"]).drop(found)
