"""Detectors checked against brute force and their defining properties.

All vectors here are made up for the test: a Gaussian bulk with a few planted
far-away rows and a block of exact duplicates.
"""

import re

import numpy as np
import pytest
from test_plans import plan_text

from lens.operators import lof
from lens.operators.blocks import BLOCK_VECTORS, block_sums, vector_blocks
from lens.operators.iforest import avg_path_length, fit_forest, score_forest
from lens.operators.kmeans import assign_clusters, fit_best_kmeans
from lens.operators.lof import lof_factors


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    bulk = rng.normal(size=(600, 4))
    dup = np.tile(bulk[:1], (30, 1))          # 30 identical rows
    planted = np.full((3, 4), 10.0) + np.arange(3)[:, None]
    x = np.vstack([bulk, dup, planted])
    return x


@pytest.fixture(scope="module")
def frame(spark, points):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(points)],
                                 "id long, z array<double>")


def brute_lof(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    idx = np.argsort(d, axis=1, kind="stable")[:, :k]
    kd = d[np.arange(len(x)), idx[:, -1]]
    reach = np.maximum(kd[idx], d[np.arange(len(x))[:, None], idx])
    lrd = 1 / (reach.mean(1) + 1e-10)
    return lrd[idx].mean(1) / lrd


@pytest.mark.parametrize("cell_size", [40, 5000])
def test_lof_equals_brute_force(spark, frame, points, tmp_path, cell_size):
    got = lof_factors(frame, "id", "z", str(tmp_path / f"lof{cell_size}"), k=20,
                      cell_size=cell_size).toPandas().sort_values("id")
    ref = brute_lof(points, 20)
    assert len(got) == len(points)
    assert np.allclose(got["lof_factor"].to_numpy(), ref, rtol=1e-9, atol=1e-9)


def test_lof_stages_little_more_than_the_neighbours(spark, tmp_path):
    x = np.random.default_rng(4).normal(size=(12000, 7))
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, z array<double>")
    assert lof_factors(rows, "id", "z", str(tmp_path), k=20).count() == len(x)
    staged = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert staged < 800 * len(x)


def test_lof_keeps_no_distances_within_a_region(spark, tmp_path):
    x = np.random.default_rng(6).normal(size=(3000, 3))
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, z array<double>")
    got = lof_factors(rows, "id", "z", str(tmp_path), k=20, cell_size=700).toPandas().sort_values("id")
    assert np.allclose(got["lof_factor"], brute_lof(x, 20), rtol=1e-9)
    lists = spark.read.parquet(str(tmp_path / "neighbours"))
    assert lists.where("at = region and size(dist) > 0").count() == 0 < lists.where("size(dist) > 0").count()


def test_lof_reads_members_and_neighbours_no_more_often_than_needed(spark, frame, tmp_path, monkeypatch):
    scans, write = {}, lof.write_parquet

    def noted(df, path):
        text = plan_text(df)
        scans[path.rsplit("/", 1)[1]] = len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)), "ReusedExchange" in text
        write(df, path)

    monkeypatch.setattr(lof, "write_parquet", noted)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else plans show reuse only after they have run
    try:
        factors = lof_factors(frame, "id", "z", str(tmp_path), cell_size=100)
        text = plan_text(factors)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert scans["neighbours"] == (2, True)  # travelling vectors, and one read for both visits and merge
    assert scans["density"][0] == 2  # neighbours elsewhere, and what each region knows
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 3  # members, neighbours, densities


def test_lof_of_copies_and_rows_without_finite_vector(spark, tmp_path):
    def factors(name, rows):
        found = lof_factors(spark.createDataFrame(rows, "id long, z array<double>"), "id", "z", str(tmp_path / name), k=2)
        return sorted(((r["id"], round(r["lof_factor"], 6)) for r in found.collect()), key=str)

    assert factors("copies", [(1, [0.0, 1.0])] * 2) == [(1, 1.0)] * 2
    assert factors("odd", [(1, None), (None, [0.0]), (2, [None]), (3, [float("inf")]), (4, [1.0])]) == [
        (1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0), (None, 1.0)]


def test_isolation_forest_scores_and_planted_rows(spark, frame, points):
    nodes, psi = fit_forest(frame, "id", "z", n_trees=100, sample_size=256)
    assert psi == 256 and nodes["tree"].nunique() == 100
    s = score_forest(frame, "id", "z", nodes, psi).toPandas().set_index("id")["iforest_score"]
    assert ((s > 0) & (s < 1)).all()
    cut = np.quantile(s.to_numpy(), 0.95)
    assert (s.loc[[630, 631, 632]] > cut).all()


def test_kmeans_assigns_nearest_converged_centres(spark, frame, points):
    model = fit_best_kmeans(frame, "z", k=5, starts=3)
    centres = np.array(model.clusterCenters())
    got = assign_clusters(frame, "id", "z", model.clusterCenters()).toPandas().sort_values("id")
    d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    assert (got["cluster"].to_numpy() == d.argmin(1)).all()
    assert np.allclose(got["kmeans_distance"].to_numpy(), d.min(1))
    for c in range(len(centres)):
        members = points[got["cluster"].to_numpy() == c]
        if len(members):
            assert np.allclose(members.mean(0), centres[c], atol=1e-6)


def test_kmeans_moves_the_centres_of_all_starts_in_the_same_passes(spark):
    x = np.random.default_rng(5).normal(size=(4000, 3))
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "z array<double>").repartition(4)

    def last_job():
        spark.sparkContext.setJobGroup("counting", "")
        spark.range(1).rdd.count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup("counting"))

    before = last_job()
    fit_best_kmeans(rows, "z", k=5, starts=6)
    assert last_job() - before < 250  # One pass per start and iteration took 378.


def test_kmeans_with_fewer_different_vectors_than_centres(spark):
    rows = spark.createDataFrame([([float(i % 2), 1.0],) for i in range(50)], "z array<double>")
    fit = fit_best_kmeans(rows, "z", k=5, starts=2)
    assert {tuple(c) for c in fit.clusterCenters()} == {(0.0, 1.0), (1.0, 1.0)} and fit.cost == pytest.approx(0.0, abs=1e-9)


def test_block_sums_cover_every_vector(spark):
    n = BLOCK_VECTORS + 100
    rows = spark.range(n).selectExpr("array(cast(id as double), 1D) as z").repartition(3)
    assert block_sums(vector_blocks(rows, "z"), lambda x: x.sum(axis=0)).tolist() == [n * (n - 1) / 2, n]
    assert len(block_sums(vector_blocks(rows.where("false"), "z"), lambda x: x.sum(axis=0))) == 0


def test_forest_scores_follow_the_paths_through_the_trees(spark, frame, points):
    nodes, psi = fit_forest(frame, "id", "z", n_trees=5, sample_size=64)
    got = score_forest(frame, "id", "z", nodes, psi).toPandas().set_index("id")["iforest_score"]
    trees = [tree.set_index("node") for _, tree in nodes.groupby("tree")]
    for i in (0, 17, 632):
        length = 0.0
        for tree in trees:
            node, depth = tree.loc[0], 0
            while node["feature"] >= 0:
                left = points[i][int(node["feature"])] < node["threshold"]
                node, depth = tree.loc[int(node["left"] if left else node["right"])], depth + 1
            length += depth + float(avg_path_length([node["size"]])[0])
        assert got[i] == pytest.approx(2 ** (-length / 5 / float(avg_path_length([psi])[0])), rel=1e-12)


def test_lof_of_clusters_with_very_different_scales(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(400, 3)), 1e6 + 1e-2 * rng.normal(size=(400, 3)), 1e25 * (50 + rng.normal(size=(60, 3)))])
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, z array<double>")
    got = lof_factors(rows, "id", "z", str(tmp_path), k=20, cell_size=300).toPandas().sort_values("id")
    assert np.allclose(got["lof_factor"], brute_lof(x, 20), rtol=1e-6)


def test_lof_names_neighbours_by_their_place_in_a_region(spark, tmp_path):
    x = np.random.default_rng(6).normal(size=(3000, 3))
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, z array<double>")
    assert lof_factors(rows, "id", "z", str(tmp_path), k=20, cell_size=700).count() == len(x)
    places = spark.read.parquet(str(tmp_path / "neighbours")).selectExpr("explode(nb) as place")
    largest = spark.read.parquet(str(tmp_path / "members")).groupBy("region").count().selectExpr("max(count)").first()[0]
    assert places.selectExpr("max(place)").first()[0] < largest < len(x)
