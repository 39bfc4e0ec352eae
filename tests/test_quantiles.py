import numpy as np
import pytest

import lens.operators.quantiles as Q
from lens.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark, monkeypatch, accuracy):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(1500, 2.5), rng.integers(0, 4, 1500)])
    rows = [(float(v),) for v in vals] + [(None,)] * 50
    df = spark.createDataFrame(rows, "x double")
    monkeypatch.setattr(Q, "BRACKET_TARGET", 20)  # with coarse sketches, spans are split several times
    monkeypatch.setattr(Q, "ACCURACY", accuracy)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.93, 0.95, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    for q in probs:
        assert abs(got[q] - np.quantile(vals, q)) < 1e-12


@pytest.mark.parametrize("n", [1, 2, 3, 10, 130])
def test_exact_quantiles_of_few_values(spark, n):
    df = spark.range(n).selectExpr("cast(id * id as double) x")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.93, 0.99, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert [got[q] for q in probs] == pytest.approx(np.quantile(np.arange(n) ** 2.0, probs))


def test_exact_quantiles_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5]) == {"x": {0.5: None}}


def test_grouped_exact_quantile_matches_numpy(spark):
    from lens.operators.quantiles import grouped_exact_quantile
    rng = np.random.default_rng(5)
    rows = []
    for g, n in (("a", 3000), ("b", 1), ("c", 2), ("d", 700)):
        vals = np.round(rng.gamma(2.0, 50.0, size=n), 2)
        if g == "a":
            vals[:1200] = 19.99          # a hot tied value in a large group
        rows += [(g, float(v)) for v in vals]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, x double")
    for q in (0.5, 0.25, 0.95):
        got = {r["g"]: r["quantile"] for r in grouped_exact_quantile(df, "g", "x", q).collect()}
        for g in "abcd":
            vals = [v for k, v in rows if k == g and v is not None]
            assert abs(got[g] - np.quantile(vals, q)) < 1e-9, (g, q)
