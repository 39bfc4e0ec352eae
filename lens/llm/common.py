"""Small helpers shared by the training-text operators."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.session import checkpoint_root

#: White space that separates words: space, tab, newline, vertical tab, form feed, return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Every call has its own folder, so runs never overwrite each other's tables,
    and a lost executor recomputes from the written copy.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/lens/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, queries that run hand Python workers at most ``rows`` rows at a time.

    This bounds a worker's memory where rows hold long texts.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def lasting_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The shared folder where a job keeps what it knows about ``data_dir`` between runs."""
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/lens/llm/{name}/{tag}"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def all_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df``, whatever signs their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Steps:
    """The successive states of an iterative job, written to shared storage; only the latest is kept.

    The folder is new for each job, and nothing outside it is ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/lens/llm/{name}-{uuid.uuid4().hex}"
        self.number = 0

    def next(self, df: DataFrame) -> DataFrame:
        """Write the next state, which may be made from the one before, and read it back."""
        self.number += 1
        df.write.parquet(f"{self.folder}/{self.number}")
        old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.number - 1}")
        old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.number}")
