"""From raw documents to token ids: language, near duplicates, secrets, mixing, tokens.

Each stage is a function of (spark, docs, data_dir). It gets what the stage
before kept, written as Parquet and read again, and returns documents with
unchanged columns; the last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lens.llm import language, mixing, near_duplicates, secrets, sentence_pieces
from lens.llm.common import lasting_path, read_table, staged

#: Documents whose word sequences agree to this many hundredths count as copies in training text.
COPY_PERCENT = 80


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognised language."""
    return language.keep_known_languages(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs, COPY_PERCENT)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.mask_secrets(docs, lasting_path(spark, "pipeline-secret-ledger", data_dir))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that quality domains have their target shares of tokens."""
    return mixing.mixed_documents(docs, read_table(spark, data_dir, "labels"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.read_model())


STAGES = [
    ("known_languages", known_languages),
    ("one_per_group", one_per_group),
    ("without_secrets", without_secrets),
    ("mixed_to_targets", mixed_to_targets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
