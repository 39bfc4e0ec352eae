"""Mixing documents to target weights of domains, with soft membership.

A classifier fitted on a labelled table gives each document its probability of
belonging to each domain. Documents then get nonnegative rates, fitted so that
the tokens expected from each domain match the targets. The fit is projected
gradient descent on the squared gap between expected and target totals: Spark
sums each domain's tokens over all documents, and a step needs only those sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import WORD_GAP, all_columns, free_name, read_table, staged

#: Shares of the mix's tokens by domain; domains left out get none.
TARGETS = {"good": 0.85, "poor": 0.15, "toxic": 0.0}
WORD_BUCKETS = 1 << 14
#: About so many labelled documents are used for fitting the classifier.
SAMPLE = 20_000
#: The fit ends after so many steps, or when so many in a row did not bring the totals nearer to the targets.
STEPS, IDLE_STEPS = 30, 3


@dataclass
class Mix:
    """A document's rate as a function of its domain probabilities."""
    domains: list[str]
    pull: list[float]  # how much each domain's share moves the rate away from 1
    gap: float = float("inf")

    def rate(self, shares: Column) -> Column:
        """The rate for an array of domain probabilities: 0 or at least 1, so a document is dropped or stays whole."""
        pulled = F.aggregate(F.zip_with(shares, F.array(*map(F.lit, self.pull)), lambda p, w: p * w), F.lit(1.0), lambda a, b: a + b)
        return F.when(pulled < 0.5, 0.0).otherwise(F.greatest(F.lit(1.0), pulled))


def words(text: Column) -> Column:
    """The distinct lower-case words of a text; none for null."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP))


def fit_domains(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Logistic regression on hashed words, from rows with ``text`` and ``domain``.

    A hash of the text picks about ``sample`` rows. Rows with a null are ignored.
    Returns None if fewer than two domains are left.
    """
    known = labelled.select("text", "domain").dropna()
    share = sample / max(sample, known.count())
    chosen = staged(known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / F.lit(float(1 << 52)) < share)
                    .select(words(F.col("text")).alias("words"), "domain"), "domain-sample")
    if chosen.select("domain").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", binary=True, numFeatures=WORD_BUCKETS),
        LogisticRegression(maxIter=40, regParam=1e-3, standardization=False),
    ]).fit(chosen)


def domain_shares(docs: DataFrame, model: PipelineModel | None) -> tuple[DataFrame, list[str]]:
    """(doc_id, n_tokens, shares) of each document, and the domains that ``shares`` follows."""
    counted = docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
                          .cast("long").alias("n_tokens"), words(F.col("text")).alias("words"))
    if model is None:
        return counted.select("doc_id", "n_tokens", F.array(F.lit(1.0)).alias("shares")), ["all"]
    judged = PipelineModel(model.stages[1:]).transform(counted)
    return (judged.select("doc_id", "n_tokens", vector_to_array("probability").alias("shares")),
            model.stages[0].labelsArray[0])


def fit_mix(shares: DataFrame, domains: list[str], targets: dict[str, float]) -> Mix:
    """Fit rates to ``targets``, the wanted share of tokens by domain.

    The mix is as large as it must be for no wanted domain to shrink, so wanted
    documents are repeated rather than dropped. Rates are projected onto 0 and
    the numbers from 1 on, and each step follows the gap that the projected
    rates leave. Steps are scaled by the domains' common second moments, so few
    are needed. The best of all steps is returned.
    """
    mix, n = Mix(domains, [0.0] * len(domains)), len(domains)
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    tokens = F.col("n_tokens").cast("double")

    def totals(weight: Column) -> list[Column]:
        return [F.coalesce(F.sum(weight * tokens * F.col("shares")[i]), F.lit(0.0)) for i in range(n)]

    start = shares.agg(*totals(F.lit(1.0)), *[
        F.coalesce(F.sum(tokens * F.col("shares")[i] * F.col("shares")[j]), F.lit(0.0))
        for i in range(n) for j in range(n)]).first()
    now, moments = np.array(start[:n]), np.reshape(start[n:], (n, n))
    if not now.sum() or not wanted.sum():
        return mix
    wanted /= wanted.sum()
    goal = wanted * max(now[wanted > 0] / wanted[wanted > 0])
    scale = np.linalg.pinv(moments + np.eye(n) * 1e-9 * np.trace(moments))
    pull, idle = np.zeros(n), 0
    for _ in range(STEPS):
        gap = float(np.abs(goal - now).sum() / goal.sum())
        idle = 0 if gap < 0.99 * mix.gap else idle + 1
        if gap < mix.gap:
            mix = Mix(domains, pull.tolist(), gap)
        if idle == IDLE_STEPS:
            break
        pull = pull + scale @ (goal - now)
        now = np.array(shares.agg(*totals(Mix(domains, pull.tolist()).rate(F.col("shares")))).first())
    return mix


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain) of the labelled documents: toxic, or else good or poor by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    known = labels.select(F.col("doc_id").alias("labelled"), domain.alias("domain")).dropna()
    return docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled")).select("text", "domain")


def mix_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The rate of each document (doc_id, text) in the mix.

    Returns doc_id, n_tokens, a map of domain probabilities, rate, and copies:
    how often the document is taken, which is the rate rounded up or down by a
    hash of its id so that totals hold on average. Null and empty texts have no tokens. Without
    labels of two domains every rate is 1.
    """
    model = fit_domains(labelled_domains(docs, labels))
    shares, domains = domain_shares(docs, model)
    shares = staged(shares, "domain-shares")
    mix = fit_mix(shares, domains, targets or TARGETS)
    luck = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return shares.withColumn("rate", mix.rate(F.col("shares"))) \
        .select("doc_id", "n_tokens",
                F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("domains"), "rate",
                F.floor(F.col("rate") + luck).cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, with domains learned from the table of quality and toxicity labels."""
    return mix_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns unchanged.

    Rows without id stay once.
    """
    mixed, copies = free_name(docs, "mixed"), free_name(docs, "copies")
    taken = mix_rates(docs, labels).groupBy(F.col("doc_id").alias(mixed)).agg(F.max("copies").alias(copies))
    times = F.coalesce(F.col(copies), F.lit(1))
    return docs.join(taken, F.col("doc_id") == F.col(mixed), "left") \
        .withColumn(copies, F.explode(F.array_repeat(F.lit(1), times))).select(*all_columns(docs))
