"""A table merged by key: inserts, replacements, sums and replayed batches."""

import glob

from lens.streaming.keyed_store import KeyedStore, add_up, replace_rows


def test_batches_replace_rows_and_replays_change_nothing(spark, tmp_path):
    path, schema = str(tmp_path / "store"), "id string, value long"
    def batch(*rows):
        return spark.createDataFrame(rows, schema)

    assert KeyedStore(spark, path, "id", schema).read().count() == 0
    store = KeyedStore(spark, path, "id", schema, buckets=4)
    store.merge(batch(*[(f"k{i}", i) for i in range(50)]), 0, replace_rows("id"))
    store.merge(batch(("k7", 700), ("new", 1)), 1, replace_rows("id"))
    store.merge(batch(), 2, replace_rows("id"))
    want = {f"k{i}": i for i in range(50)} | {"k7": 700, "new": 1}
    assert sorted(map(tuple, store.read().collect())) == sorted(want.items())
    # One stored row per key: buckets that this run replaced are gone.
    stored = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{path}/rows")
    assert stored.count() == len(want)

    # After a restart the last batch comes again, also when it was not fully written before.
    again = KeyedStore(spark, path, "id", schema, buckets=9)
    again.merge(batch(("k7", 1), ("other", 1)), 1, replace_rows("id"))
    assert sorted(map(tuple, again.read().collect())) == sorted(want.items())
    again.merge(batch(("k1", -1)), 3, replace_rows("id"))
    assert dict(map(tuple, again.read().collect())) == want | {"k1": -1}
    assert len(glob.glob(f"{path}/lists/batch=*")) >= 3


def test_sums_are_added_once(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "sums"), "month", "month string, n bigint", buckets=1)
    for batch_id in (0, 0, 1):
        delta = spark.createDataFrame([("a", 2), (f"m{batch_id}", 5)], "month string, n bigint")
        store.merge(delta, batch_id, add_up("month", {"n": "bigint"}))
    assert sorted(map(tuple, store.read().collect())) == [("a", 4), ("m0", 5), ("m1", 5)]
