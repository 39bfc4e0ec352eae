"""URL filters: stated rules for hosts and paths, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character triples of host and
path, fitted on a small table of labelled URLs. Everything is DataFrame
expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import read_table

#: (host, path, verdict): holds for the host and its subdomains, and for paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Made-up URLs of kinds to block: gambling, adult, pills, loans, fakes, stolen software and trackers.
BLOCKED = """
casino-royal.example/slots best-casino.example/bonus online-casino.example/en/12 win-casino.example/play
bets-today.example/today sport-bets.example/odds bet-now.example/live poker-win.example/tables
lucky-slots.example/spin jackpot-win.example/en/77 big-win.example/claim bingo-free.example/join
adult-chat.example/live xxx-videos.example/new hot-singles.example/near sex-cams.example/en/5
sleeping-pills.example/order buy-pills.example/online diet-pills.example/offer viagra-shop.example/buy
fast-loans.example/apply payday-loans.example/now free-credit.example/en/9 easy-cash.example/win
replica-watches.example/shop fake-bags.example/sale free-download.example/crack keygen-files.example/serial
torrent-free.example/movies free-prizes.example/claim click-win.example/now spam-offers.example/deal
adserver.example/pixel web-tracker.example/en/31 tracking-ads.example/count popup-ads.example/fr/8
banner-ads.example/show clicktrack.example/go m.ads-network.example/en/60 www.mail-tracker.example/open
"""
#: Made-up URLs of kinds to keep.
ALLOWED = """
news.example/world/2021 blog.example/posts/12 docs.example/guide/start www.example/about
library.example/books/77 museum.example/en/visit school.example/courses/math university.example/research
weather.example/today city.example/council/notes recipes.example/bread/9 garden.example/plants/roses
m.journal.example/en/551 science.example/articles/4 history.example/page/3 travel.example/de/berlin
blog.thomas.example/en/900 www.northern.example/fr/10 static.theory.example/es/31 forum.example/thread/18
radio.example/program health.example/topics/sleep law.example/cases/1999 art.example/gallery/2
open.example/source/readme wiki.example/en/water notes.example/en/4021.html maps.example/region/5
m.station.example/en/14 theatre.example/plays/8 music.example/scores/6 letters.example/en/63
velmora.example/en/12 www.tarquin.example/en/7 blog.ostrava.example/en/88 m.lindqvist.example/fr/3
harrowby.example/de/41 www.menton.example/en/15 blog.sorrel.example/en/230 pendragon.example/en/9.html
anderson.example/en/71 www.whitehorn.example/es/6 m.thornhill.example/en/52 blog.northrop.example/en/18
"""

FEATURES = 1 << 12


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def triples(host: Column, path: Column) -> Column:
    """Character triples of host and path, each marked with where it is from."""
    def of(text: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.length(framed) - 2), lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(3)))))

    return F.concat(of(host, "h"), of(path, "p"))


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier from rows with ``host``, ``path`` and ``label`` (1 to block, 0 to keep)."""
    return Pipeline(stages=[
        HashingTF(inputCol="triples", outputCol="features", binary=True, numFeatures=FEATURES),
        LogisticRegression(maxIter=50, regParam=0.01, standardization=False),
    ]).fit(labelled.select(triples(F.col("host"), F.col("path")).alias("triples"), F.col("label").cast("double")))


def seed_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs above, as host, path and label."""
    rows = F.array(*[F.struct(F.lit(f"http://{url}").alias("url"), F.lit(label).alias("label"))
                     for urls, label in ((BLOCKED, 1), (ALLOWED, 0)) for url in urls.split()])
    return spark.range(1).select(F.inline(rows)) \
        .select(F.regexp_replace(host_of(F.col("url")), r"\.example$", "").alias("host"), path_of(F.col("url")).alias("path"), "label")


def judge_urls(pages: DataFrame, model: PipelineModel, rules=RULES) -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url): that of the longest rule that fits, or the model's.

    Returns page_id, host, path, rule (null if none fits), verdict and the
    model's probability of a URL to block. Null URLs and those without ``://``
    have empty host and path, fit no rule and are allowed.
    """
    fits = rule = verdict = None
    for host, path, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path) if rule is None else rule.when(fits, host + path)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(split.withColumn("triples", triples(F.col("host"), F.col("path")))) \
        .withColumn("score", vector_to_array("probability")[1])
    learned = F.when((F.col("score") > 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", (rule if rules else F.lit(None).cast("string")).alias("rule"),
                         (F.coalesce(verdict, learned) if rules else learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), fit_urls(seed_urls(spark)))
