"""Pairs, spikes, retention and table checks on small made-up rows."""

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from test_plans import plan_text

from lens.plans import baskets, sales_spikes, validation
from lens.sources.tables import SCHEMAS


def test_pairs_of_baskets_of_any_size(spark):
    rows = [(f"o{i}", f"p{j}") for i in range(6) for j in range(i, i * i + 1)] + [("one", "p1")]
    want = Counter(pair for order in {o for o, _ in rows} for pair in combinations(sorted(p for o, p in rows if o == order), 2))
    table = spark.createDataFrame(rows, "order_id string, product_id string")
    for size in (1, 4, 200):
        got = Counter(map(tuple, baskets.basket_pairs(table, size).collect()))
        assert got == want


def test_spike_needs_a_full_and_varying_history(spark):
    day = dt.date(2020, 1, 1)
    sales = [("a", day + dt.timedelta(i), 10 + i % 2) for i in range(28)] + [("a", day + dt.timedelta(28), 500)]
    sales += [("b", day, 5), ("b", day + dt.timedelta(29), 5)]
    daily = spark.createDataFrame(sales, "category string, day date, revenue int")
    got = {(r.category, (r.day - day).days): r for r in sales_spikes.spikes(daily).collect()}
    assert len(got) == 60 and [k for k, r in got.items() if r.is_spike] == [("a", 28)]
    assert got["a", 27].expected is None and got["a", 28].expected == 10.5
    assert got["b", 29].spread == 0 and got["b", 29].score is None and got["b", 28].revenue == 0


def test_bad_rows_are_quarantined_with_their_checks(spark, odd):
    report = {(r.table_name, r.check_name): r for r in validation.validate_extracts(spark, odd).collect()}
    for table in validation.REFERENCES:
        good = validation.read_checked(spark, odd, table)
        bad = validation.read_checked(spark, odd, table, validation.QUARANTINED)
        found = report[table, "any"]
        assert (good.count() + bad.count(), bad.count()) == (found.rows_checked, found.bad_rows)
        assert good.where(F.size("failed_checks") > 0).count() == 0
        names = {r[0] for r in bad.select(F.explode("failed_checks")).distinct().collect()}
        assert names == {check for (t, check), r in report.items() if t == table and r.bad_rows and check != "any"}


def test_rows_find_broken_references_with_one_shuffle(spark, tmp_path, monkeypatch):
    rows = {
        "customers": [{"customer_id": "c1"}],
        "products": [{"product_id": "p1"}, {"product_id": None}],
        "sellers": [{"seller_id": "s1"}],
        "shop_orders": [{"order_id": "o1", "customer_id": "c1"}] * 2 + [{"order_id": "o2", "customer_id": "c2"}, {"order_id": "o3"}],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1"},
                        {"order_id": "o1", "order_item_id": 2, "product_id": "p2"}]
                       + [{"order_id": "o4", "order_item_id": 1, "product_id": "p2", "seller_id": "s2"}] * 2 + [{"order_id": None}],
        "order_payments": [{"order_id": "o4", "payment_sequential": 1}, {"order_id": "o4"}, {"order_id": "o2"}],
        "order_reviews": [{"review_id": "r1", "order_id": "o5"}, {"review_id": "r2"}],
        "geolocations": [],
    }
    for table, given in rows.items():
        full = [tuple(row.get(c) for c in SCHEMAS[table].names) for row in given]
        spark.createDataFrame(full, SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    shuffles, write = {}, validation.write_parquet

    def noted(df, path, partition_by=()):
        shuffles[path.rsplit("/", 1)[1], bool(partition_by)] = plan_text(df).count("Arguments: hashpartitioning")
        write(df, path, partition_by)

    monkeypatch.setattr(validation, "write_parquet", noted)
    report = validation.validate_extracts(spark, str(tmp_path)).collect()
    assert {(r.table_name, r.check_name): (r.bad_rows, r.rows_checked) for r in report if r.check_name.startswith("no_")} == {
        ("shop_orders", "no_customer"): (1, 3), ("order_items", "no_order"): (1, 4), ("order_items", "no_product"): (2, 4),
        ("order_items", "no_seller"): (1, 4), ("order_payments", "no_order"): (2, 3), ("order_reviews", "no_order"): (1, 2)}
    assert [shuffles[table, True] for table in ("shop_orders", "order_items", "order_payments", "order_reviews")] == [1] * 4
