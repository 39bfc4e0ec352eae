"""Cleaning rules on small made-up tables written to a scratch data folder."""

import datetime as dt

import pytest
from lens.plans.cleaning_actions import table_actions
from lens.sources.tables import SCHEMAS, Sources


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("made_up")
    # Made-up products (ids never repeat, as the source promises): p3 has zero
    # weight, p4 lacks its weight, photos are missing on 3 of 5 rows (filled with 0).
    products = [
        ("p1", "cat", 10, 100, None, 500.0, 10.0, 10.0, 10.0),
        ("p2", None, 20, 200, 2, 700.0, 20.0, 5.0, 5.0),
        ("p3", "cat", 30, 300, 1, 0.0, 30.0, 3.0, 3.0),
        ("p4", "cat", None, 400, None, None, 40.0, 4.0, 4.0),
        ("p5", "cat", 50, 500, None, 900.0, 50.0, 6.0, 6.0),
    ]
    spark.createDataFrame(products, SCHEMAS["products"]).write.parquet(str(root / "products.parquet"))
    # Made-up orders: o2's missing delivery date is filled with the most frequent
    # one (two dates tie; the earlier wins), which lies before o2's purchase.
    orders = [
        ("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, "2017-01-05 00:00:00", "2017-01-20 00:00:00"),
        ("o2", "c2", "shipped", "2017-03-01 10:00:00", None, None, None, "2017-03-20 00:00:00"),
        ("o3", "c3", "delivered", "2017-01-02 10:00:00", None, None, "2017-01-07 00:00:00", "2017-01-20 00:00:00"),
        ("o4", "c4", "delivered", "2017-01-03 10:00:00", None, None, "2017-01-05 00:00:00", "2017-01-20 00:00:00"),
        ("o5", "c5", "delivered", "2017-01-01 11:00:00", None, None, "2017-01-07 00:00:00", "2017-01-20 00:00:00"),
        ("o6", "c6", "delivered", "2017-01-09 10:00:00", None, None, "2017-02-30 00:00:00", "2017-01-20 00:00:00"),
    ]
    spark.createDataFrame(orders, SCHEMAS["shop_orders"]).write.parquet(str(root / "shop_orders.parquet"))
    # Made-up reviews with 'nan' text, blanks and CR/LF.
    reviews = [
        ("r1", "o1", 5, None, " NaN ", "2017-01-06 00:00:00", "2017-01-07 10:00:00"),
        ("r2", "o3", 1, None, "muito ruim\r\n", "2017-01-08 00:00:00", "2017-01-09 10:00:00"),
        ("r3", "o4", 4, None, "   ", "2017-01-06 00:00:00", "2017-01-07 10:00:00"),
        ("r4", "o5", 3, None, None, "2017-01-08 00:00:00", "2017-01-09 10:00:00"),
        ("r5", "o6", 2, None, "nan but more", "2017-01-08 00:00:00", "2017-01-09 10:00:00"),
    ]
    spark.createDataFrame(reviews, SCHEMAS["order_reviews"]).write.parquet(str(root / "order_reviews.parquet"))
    return str(root)


def test_actions_say_what_was_done_and_with_which_value(spark, folder):
    src = Sources(spark, folder)
    assert table_actions(src, "products") == [
        "Filled missing values in 'product_name_lenght' with median (25.00)",
        "Filled missing values in 'product_photos_qty' with 0",
        "Filled missing values in 'product_weight_g' with median (600.00)",
        "Fixed column name: 'product_name_lenght' → 'product_name_length'",
        "Fixed column name: 'product_description_lenght' → 'product_description_length'",
        "Removed 1 products with invalid dimensions"]
    assert table_actions(src, "shop_orders") == [
        "Dropped column 'order_approved_at' (100.0% missing)",
        "Dropped column 'order_delivered_carrier_date' (100.0% missing)",
        "Filled missing values in 'order_delivered_customer_date' with mode ('2017-01-05 00:00:00')",
        "Removed 2 orders with invalid dates"]
    assert table_actions(src, "order_reviews") == [
        "Dropped column 'review_comment_title' (100.0% missing)",
        "Added review length analysis using 'review_comment_message'"]
