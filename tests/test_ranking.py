"""Global numbering by ranges, consensus values and the delivery k-means job."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lens.operators.consensus import binned_totals, overlap_regions
from lens.operators.ranking import in_ranges, numbered


def test_rows_are_numbered_in_order_without_gaps(spark, tmp_path):
    rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name")).repartition(6)
    in_ranges(rows, "name").write.parquet(str(tmp_path / "ranges"))
    ranged = spark.read.parquet(str(tmp_path / "ranges"))
    got = numbered(ranged, "name", "n").collect()
    assert [r.n for r in sorted(got)] == list(range(5000))
    assert numbered(ranged.limit(0), "name", "n").count() == 0


def test_overlap_and_bins_of_fixed_flags(spark):
    flags = [(1, 0, 0), (1, 0, 0), (1, 1, 0), (1, 1, 1), (0, 0, 0), (0, 0, 1)]
    table = spark.createDataFrame([(*f, sum(f), 10.0 * i) for i, f in enumerate(flags)], "a int, b int, c int, total int, value double")
    regions = {tuple(r)[:3]: r.orders for r in overlap_regions(table, ("a", "b", "c"), ("in_a", "in_b", "in_c")).collect()}
    assert len(regions) == 7 and {k: n for k, n in regions.items() if n} == {
        (True, False, False): 2, (True, True, False): 1, (True, True, True): 1, (False, False, True): 1}
    bins = binned_totals(table, "value", (0, 10, 30, float("inf")), ("low", "mid", "high"), "total").collect()
    assert {r.bin_label: r.total for r in bins} == {"low": 1, "mid": 5, "high": 1}
