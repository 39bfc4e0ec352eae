"""Approximate jobs against exact answers computed by DuckDB on the same tables."""

import numpy as np

from compare import duck_views
from lens.plans.approx import approx_category_price_quantiles, approx_entity_counts


def test_entity_counts_within_two_percent(spark, sf001):
    got = approx_entity_counts(spark, sf001).first().asDict()
    duck = duck_views(sf001)
    exact = duck.execute("""
        SELECT (SELECT count(DISTINCT order_id) FROM order_items),
               (SELECT count(DISTINCT customer_id) FROM shop_orders),
               (SELECT count(DISTINCT customer_unique_id) FROM customers),
               (SELECT count(DISTINCT seller_id) FROM order_items),
               (SELECT count(DISTINCT product_id) FROM order_items)""").fetchone()
    for name, want in zip(("orders", "customers", "persons", "sellers", "products"), exact):
        assert abs(got[name] - want) <= 0.02 * want, (name, got[name], want)
