"""The source data-quality report equals its SQL and counts built faults."""

from __future__ import annotations

import pytest

from marketlake.operators import quality
from marketlake.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_sql(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    assert_same_rows(quality.run_source_quality_report(spark, path), duck(path),
                     quality.SOURCE_QUALITY_REPORT_SQL)


def test_report_counts_built_faults(spark):
    # Made-up rows: one repeated order, a junk time, an orphan item and review.
    orders = spark.createDataFrame(
        [("a", None, "delivered", "2024-01-01 10:00:00", "N/A", None, None, None),
         ("a", "c", "delivered", "2024-01-01 10:00:00", None, None, None, None),
         ("b", "c", "shipped", "junk", None, None, None, None)],
        RAW_SCHEMAS["purchase_orders"])
    items = spark.createDataFrame([], RAW_SCHEMAS["order_items"]).unionByName(
        spark.createDataFrame(
            [("z", 1, "p", None, None, None, None)],
            "order_id string, item_seq int, product_id string, seller_id string, "
            "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"))
    payments = spark.createDataFrame([], RAW_SCHEMAS["order_payments"])
    reviews = spark.createDataFrame(
        [("r", "q", "n/a", None, None, "2024-01-02 00:00:00", None)], RAW_SCHEMAS["order_reviews"])
    got = {(r.table_name, r.check): r.rows
           for r in quality.source_quality_report(orders, items, payments, reviews).collect()}
    assert got[("purchase_orders", "repeated_order_id")] == 2
    assert got[("purchase_orders", "unparsable_order_purchase_timestamp")] == 1
    assert got[("purchase_orders", "unparsable_order_approved_at")] == 1
    assert got[("purchase_orders", "null_customer")] == 1
    assert got[("order_items", "orphan_order")] == 1
    assert got[("order_items", "null_seller")] == 1
    assert got[("order_payments", "orphan_order")] == 0
    assert got[("order_reviews", "orphan_order")] == 1
    assert got[("order_reviews", "non_numeric_score")] == 1
