"""Incremental jobs: batches in any split, restarts and replays."""

import os

from pyspark.sql import functions as F

from compare import diff_rows
from lens.plans.enrich import order_lines
from lens.sources.tables import Sources, read_raw
from lens.streaming import incremental


def _arrive(spark, data_dir, table, folder, files, part=None):
    df = read_raw(spark, data_dir, table).repartition(files, F.rand(seed=5))
    if part is not None:
        df = df.filter(F.spark_partition_id() == part)
    df.write.mode("append").parquet(folder)


def test_order_store_upserts_and_replays_change_nothing(spark, tiny, tmp_path):
    src_dir = str(tmp_path / "orders")
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    _arrive(spark, tiny, "shop_orders", src_dir, 3)
    first = incremental.order_store_stream(spark, src_dir, store, ck)
    n = first.count()
    _arrive(spark, tiny, "shop_orders", src_dir, 2)   # the same rows arrive again
    second = incremental.order_store_stream(spark, src_dir, store, ck)
    assert second.count() == n == Sources(spark, tiny).shop_orders.count()
    assert second.select("order_id").distinct().count() == n
    assert os.path.isdir(store)


def test_enriched_lines_stream_equals_the_batch_table(spark, tiny, tmp_path):
    src_dir = str(tmp_path / "items")
    _arrive(spark, tiny, "order_items", src_dir, 3)
    _arrive(spark, tiny, "order_items", src_dir, 2)
    got = incremental.enrich_lines_stream(spark, src_dir, Sources(spark, tiny),
                                          str(tmp_path / "t"), str(tmp_path / "ck"))
    want = order_lines(Sources(spark, tiny)).select(*incremental.INCREMENTAL_LINE_COLUMNS)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_review_scores_stream_counts_each_review_once(spark, tiny, tmp_path):
    src_dir = str(tmp_path / "reviews")
    _arrive(spark, tiny, "order_reviews", src_dir, 3)
    _arrive(spark, tiny, "order_reviews", src_dir, 2)
    got = incremental.review_scores_stream(spark, src_dir, str(tmp_path / "o"),
                                           str(tmp_path / "ck"))
    reviews = Sources(spark, tiny).order_reviews.filter(F.col("review_creation_date").isNotNull())
    assert got.agg(F.sum("reviews")).first()[0] == reviews.count()
