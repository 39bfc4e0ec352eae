"""Empty tables, constant columns, odd dates, and runs that follow each other. All rows are made up."""

import os

from lens.functions.columns import parse_datetime
from lens.session import work_path


def test_dates_with_second_60_or_a_newline_are_null(spark):
    df = spark.createDataFrame([("2017-01-05 10:00:60",), ("2017-01-05 10:00:00\n",)], "s string")
    assert [r[0] for r in df.select(parse_datetime("s")).collect()] == [None, None]


def test_work_folder_does_not_depend_on_the_current_folder(spark, tmp_path):
    here, path = os.getcwd(), "file:///data/shop"
    before = work_path(spark, "job", path)
    os.chdir(tmp_path)
    try:
        assert work_path(spark, "job", path) == before
    finally:
        os.chdir(here)
