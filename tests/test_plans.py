"""Physical plans of the report jobs: no pair enumeration, no Python in the hot path."""

import contextlib
import io
import os
import re

import pytest

from lens.plans import orders, sellers
from lens.plans.enrich import order_lines
from lens.sources.tables import Sources


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enriched_lines_read_only_needed_columns(spark, tiny):
    text = plan_text(order_lines(Sources(spark, tiny)).select("order_id", "revenue"))
    items_schema = [line for line in text.splitlines()
                    if "ReadSchema" in line and "order_item_id" in line]
    assert items_schema and all("shipping_limit_date" not in line for line in items_schema)


ITEMS, ORDERS, PRODUCTS = {"order_items"}, {"shop_orders"}, {"products", "category_names"}
