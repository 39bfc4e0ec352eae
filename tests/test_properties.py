"""Property checks of the date rules against plain Python on random inputs."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lens.functions.columns import parse_datetime, whole_days

EXACT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def python_parse(text):
    if text is None or not EXACT.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
texts = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)),
    st.builds(lambda a, b, c: f"{a}-{b}-{c} 10:00:00", digits, digits, digits),
    st.text(max_size=25))


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_parse_matches_strict_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_datetime("s")).collect()]
    assert got == [python_parse(v) for v in values]


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=200))
def test_whole_days_is_the_floor_of_exact_days(spark, pairs):
    pairs = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    assert got == [math.floor((b - a).total_seconds() / 86400) for a, b in pairs]
