import datetime as dt

from lens.functions.columns import (cut, fractional_days, has_text, haversine_km, parse_datetime,
                                    strip_accents, token_count, whole_days)


def test_parse_datetime_accepts_only_real_exact_datetimes(spark):
    texts = ["2017-01-05 10:11:12", "2017-02-30 10:11:12", "2017-1-5 10:11:12",
             " 2017-01-05 10:11:12", "2017-01-05 10:11:12 ", "abc", "", None,
             "0000-00-00 00:00:00", "2016-02-29 23:59:59", "2017-01-05T10:11:12"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_datetime("s")).collect()]
    assert got == [dt.datetime(2017, 1, 5, 10, 11, 12), None, None, None, None, None, None,
                   None, None, dt.datetime(2016, 2, 29, 23, 59, 59), None]


def test_whole_days_rounds_down_and_fractional_days_are_exact(spark):
    rows = [("2017-01-01 10:00:00", "2017-01-01 09:00:00"),   # minus one hour
            ("2017-01-01 00:00:00", "2017-01-02 00:00:00"),   # exactly one day
            ("2017-01-01 00:00:00", "2017-01-02 23:59:59"),
            ("2017-01-03 00:00:00", "2017-01-01 00:00:00"),
            (None, "2017-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        parse_datetime("a").alias("a"), parse_datetime("b").alias("b"))
    got = df.select(whole_days("a", "b"), fractional_days("a", "b")).collect()
    assert [r[0] for r in got] == [-1, 1, 1, -2, None]
    assert abs(got[0][1] + 1 / 24) < 1e-12 and got[4][1] is None


def test_cut_is_right_closed_and_excludes_the_lowest_edge(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.5, 2.0, 2.01, 50.0, 1e9, -1.0, None]],
                               "x double")
    no, label = cut("x", (0, 2, 50, float("inf")), ("a", "b", "c"))
    got = [tuple(r) for r in df.select(no, label).collect()]
    assert got == [(None, None), (1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c"),
                   (None, None), (None, None)]


def test_text_helpers(spark):
    # Made-up comment texts for the test: blank, white space, CR/LF, accents.
    texts = ["", "   ", "\r\n", "ótimo produto", "  a  b\tc\n", None, "ÇÃO ß æ"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(has_text("t"), token_count("t"), strip_accents("t")).collect()
    assert [r[0] for r in got] == [False, False, False, True, True, False, True]
    assert [r[1] for r in got] == [0, 0, 0, 2, 3, 0, 3]
    assert got[3][2] == "otimo produto" and got[6][2] == "CAO ss ae"


def test_haversine_matches_a_known_distance(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert 355 < km < 362
    same = df.select(haversine_km("a", "b", "a", "b")).first()[0]
    assert same == 0.0
