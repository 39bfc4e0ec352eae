"""Secret scans over a ledger of content-addressed texts.

Every text version is addressed by the hash of its content. A ledger in shared
storage holds the findings of each content under each version of the rules.
A run scans only contents that the ledger lacks for the current rules, however
many paths hold them, and then joins the findings back to every path.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import all_columns, free_name, lasting_path, read_table

#: A private key up to its end mark; without one, the header lines and long base64 lines that follow the start.
PRIVATE_KEY = (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
               r"(?:(?:[^-]|-(?!----))*-----END (?:[A-Z]+ )*PRIVATE KEY-----"
               r"|(?:\s+(?:Proc-Type|DEK-Info):[^\n]*)*(?:\s+[A-Za-z0-9+/]{20,}={0,2}(?!\S))*)")

#: Kind of secret, its pattern, the group whose length counts, the least length.
RULES = (
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", PRIVATE_KEY, 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
)
KINDS = [rule[0] for rule in RULES]
#: Changes with the rules, so that contents are scanned again under new ones.
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

SPANS = "array<struct<start:int,kind_no:int,end:int>>"
MASK = "[secret]"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each secret, in code points and in that order."""
    lowered = text.lower()
    hint = any(word in lowered for word in ("passw", "secret", "token", "api"))
    found = []
    for kind, (name, pattern, group, least) in enumerate(RULES):
        if name != "assign" or hint:
            found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found)


def content_address(text: Column) -> Column:
    """The address of a text's content; a null text has that of the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The findings under the current rules, one row per content; empty before the first run.

    Runs at the same time may each have added a content.
    """
    schema = f"blob binary, rules string, spans {SPANS}"
    try:
        rows = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"]).select("blob", "spans")


def scan_unseen(versions: DataFrame, ledger: str, key: str, text: str = "text") -> DataFrame:
    """Scan the contents of ``versions`` that ``ledger`` lacks, add them to it, and return it.

    ``key`` tells the rows apart; the row with the smallest key stands for all
    copies of a content, so a text is moved and scanned once. Repeated rows and
    null keys or texts are allowed.
    """
    spark = versions.sparkSession
    held = versions.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .withColumn("blob", content_address(F.col("text")))
    unseen = held.groupBy("blob").agg(F.min("key").alias("first")) \
        .join(read_ledger(spark, ledger).select("blob"), "blob", "left_anti") \
        .withColumnRenamed("blob", "new")
    chosen = held.join(unseen, (F.col("blob") == F.col("new")) & F.col("key").eqNullSafe(F.col("first")))

    def scan(batches):
        for batch in batches:
            yield pd.DataFrame({"blob": batch["blob"], "rules": RULES_VERSION, "spans": [
                [{"start": a, "kind_no": k, "end": b} for a, k, b in find_secrets(t or "")]
                for t in batch["text"]]})

    chosen.select("blob", "text").mapInPandas(scan, f"blob binary, rules string, spans {SPANS}") \
        .dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of secrets by kind and where they are.

    A null text counts as empty. ``spans`` lists kind:start:end in code points,
    end exclusive; ``base_sha256`` is the hash of that list for the first three
    kinds alone.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = scan_unseen(docs, lasting_path(spark, "secret-ledger", data_dir), "doc_id")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind_no"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind_no"] == kind)).cast("long")

    return docs.select("doc_id", content_address(F.col("text")).alias("blob")).join(ledger, "blob") \
        .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                F.sha2(listed(F.filter("spans", lambda s: s["kind_no"] < 3)), 256).alias("base_sha256"),
                listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mask and ``n_chars`` set to the new length.

    Rows without secrets stay as they are; no row is dropped.
    """
    blob, spans = free_name(docs, "blob"), free_name(docs, "spans")
    found = scan_unseen(docs, ledger, "doc_id").where(F.size("spans") > 0) \
        .select(F.col("blob").alias(blob), F.col("spans").alias(spans))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([mask(t, [(s["start"], s["end"]) for s in spans]) for t, spans in zip(texts, found)])

    hit = F.col(spans).isNotNull()
    joined = docs.withColumn(blob, content_address(F.col("text"))).join(found, blob, "left")
    # Only texts with secrets go through the Python function.
    safe = joined.where(~hit).select(*all_columns(docs))
    cleaned = joined.where(hit).withColumn("text", masked("text", spans)) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return safe.unionByName(cleaned.select(*all_columns(docs)))


def mask(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with each run of overlapping spans replaced by one mask."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]
