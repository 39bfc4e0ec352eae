"""A table kept current by merging batches into it by key.

Rows lie in buckets by a hash of their key. A batch rewrites only the buckets
that hold its keys, as new files beside the old ones. One small list then says
which version of each bucket is current, so readers see the whole batch or
nothing of it. The list also remembers the last merged batch: a batch that is
replayed after a stop changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Makes the new rows of the touched buckets from their old rows and the batch.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedStore:
    """The store in folder ``path`` with one row per ``key``; ``schema`` names its columns.

    The number of buckets is fixed when the store is first written. Choose it so
    that one bucket is a few hundred MB at the size the table will reach.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = 16):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets
        self.written: set[str] = set()  # folders that this run wrote

    def _current(self) -> dict:
        """The last merged batch, the number of buckets, and the folder of each filled bucket."""
        try:
            lists = self.spark.read.text(f"{self.path}/lists").orderBy(F.desc("batch")).limit(1).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            lists = []
        return json.loads(lists[0].value) if lists else {"batch": -1, "buckets": self.buckets, "folders": {}}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """The current rows."""
        return self._read(list(self._current()["folders"].values()))

    def merge(self, batch: DataFrame, batch_id: int, merge: Merge) -> None:
        """Merge a batch into the buckets that hold its keys; batches already merged are skipped."""
        now = self._current()
        if batch_id <= now["batch"]:
            return
        batch = batch.persist()  # the batch is read for its buckets, its keys and its rows
        try:
            self._rewrite(now, batch, batch_id, merge)
        finally:
            batch.unpersist()

    def _rewrite(self, now: dict, batch: DataFrame, batch_id: int, merge: Merge) -> None:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(now["buckets"])).cast("int")
        touched = [str(row[0]) for row in batch.select(bucket).distinct().collect()]
        old = [now["folders"][b] for b in touched if b in now["folders"]]
        version = f"rows/batch={batch_id}"
        merged = merge(self._read(old), batch).withColumn("bucket", bucket)
        # All rows of a bucket go to one task, which writes them as one file.
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{version}")
        folders = now["folders"] | {b: f"{version}/bucket={b}" for b in touched}
        entry = json.dumps({"batch": batch_id, "buckets": now["buckets"], "folders": folders})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.path}/lists/batch={batch_id}")
        self._drop([folder for folder in old if folder in self.written])
        self.written.update(folders[b] for b in touched)

    def _drop(self, folders: list[str]) -> None:
        """Remove replaced buckets that this run itself wrote."""
        for folder in folders:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
            self.written.discard(folder)


def replace_rows(key: str) -> Merge:
    """Rows of the batch take the place of stored rows with the same key."""
    return lambda old, batch: old.join(batch.select(key), key, "left_anti").unionByName(batch)


def add_up(key: str, totals: dict[str, str]) -> Merge:
    """The batch's ``totals`` (column and type) are added to those stored under the same key."""
    return lambda old, batch: old.unionByName(batch).groupBy(key).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in totals.items()])
