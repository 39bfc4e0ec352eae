"""Writing job outputs.

Outputs are Parquet (or JSON for logs) written with ``overwrite`` into a folder
owned by the job, so a rerun replaces the previous result. Staged tables are
written and read back: the read-back frame has a short lineage and every
downstream consumer shares the one written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lens.session import work_path


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(spark: SparkSession, df: DataFrame, job: str, data_dir: str, part: str = "",
          partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the job's folder under the shared checkpoint folder and read it back.

    A small staged table reads back as very few file splits; it is then spread
    over the cluster's default parallelism so that model fitting and Python
    scoring on it use every core. Large tables already have more splits.
    """
    path = work_path(spark, job, data_dir, part)
    write_parquet(df, path, partition_by)
    return spread(spark.read.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism when ``df`` has fewer partitions."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
