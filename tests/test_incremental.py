"""Snapshot tables brought up to date from arrivals equal a full refresh."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from marketlake.plans import incremental
from marketlake.plans.jobs import SNAPSHOT_TABLES, snapshot_frames
from marketlake.plans.model import Model

ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
          "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
          "order_estimated_delivery_date string")
REVIEWS = ("review_id string, order_id string, review_score string, review_comment_title string, "
           "review_comment_message string, review_creation_date string, review_answer_timestamp string")


def order(key, buyer, day, delivered=None, status="delivered"):
    at = lambda d: d and f"2023-{d} 10:00:00"
    return key, buyer, status, at(day), None, None, at(delivered), at("03-01")


def review(key, score, day):
    return key, "o1", score, None, None, day and f"2023-{day} 00:00:00", None


@pytest.fixture
def parts(spark):
    """Rows stored before, and rows that arrive: one makes an old day a repeat purchase, one has no day."""
    items = spark.createDataFrame([("o1", 1, 5), ("o9", 1, 7)], "order_id string, item_seq int, price int")
    payments = spark.createDataFrame([("o1", Decimal(5)), ("o9", Decimal(7))], "order_id string, payment_value decimal(18,2)")

    def model(orders, reviews):
        return Model({"purchase_orders": spark.createDataFrame(orders, ORDERS),
                      "order_reviews": spark.createDataFrame(reviews, REVIEWS),
                      "order_items": items, "order_payments": payments})

    stored = model([order("o1", "a", "02-10", "02-20"), order("o2", "b", "02-10"), order("o3", "b", "02-12"),
                    order("o4", None, None, status="canceled")],
                   [review("r1", "5", "02-21"), review("r2", "n/a", "02-22")])
    arrived = model([order("o9", "a", "02-08", "02-20"), order("o2", "b", "02-12", status="created"),
                     order("o8", "c", None)],
                    [review("r3", "2", "02-21"), review("r4", "x", "02-25"), review("r5", "4", None)])
    return stored, arrived


def stored_rows(spark, folder, table, m):
    return sorted(incremental.read_snapshot(spark, folder, table, m).collect(), key=str)


def test_arrivals_rewrite_only_their_days(spark, parts, tmp_path):
    stored, arrived = parts
    folder = str(tmp_path)
    incremental.write_snapshots(stored, folder)
    files = lambda day: sorted(os.listdir(os.path.join(folder, "daily_customer", f"date={day}")))
    before = files("2023-02-12")
    report = incremental.apply_arrivals(spark, folder, stored, arrived, "one").collect()
    assert {(r.table_name, str(r.date), r.change) for r in report} == {
        ("daily_sales", "2023-02-08", "added"), ("daily_sales", "None", "added"),
        ("daily_customer", "2023-02-08", "added"), ("daily_customer", "2023-02-10", "changed"),
        ("daily_customer", "None", "added"),
        ("delivery_kpis", "2023-02-20", "changed"),
        ("review_kpis", "2023-02-21", "changed"), ("review_kpis", "None", "added")}
    assert files("2023-02-12") == before
    both = incremental.joined(stored, arrived)
    for table in SNAPSHOT_TABLES:
        assert stored_rows(spark, folder, table, both) == sorted(snapshot_frames(both)[table].collect(), key=str)


def test_a_repeated_batch_changes_nothing(spark, parts, tmp_path):
    stored, arrived = parts
    folder = str(tmp_path)
    incremental.write_snapshots(stored, folder)
    first = incremental.apply_arrivals(spark, folder, stored, arrived, "one").collect()
    tables = [stored_rows(spark, folder, t, stored) for t in SNAPSHOT_TABLES]
    again = incremental.apply_arrivals(spark, folder, stored, arrived, "one").collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert tables == [stored_rows(spark, folder, t, stored) for t in SNAPSHOT_TABLES]


def test_no_arrivals(spark, parts, tmp_path):
    stored, _ = parts
    nothing = Model({"purchase_orders": spark.createDataFrame([], ORDERS),
                     "order_reviews": spark.createDataFrame([], REVIEWS)})
    incremental.write_snapshots(stored, str(tmp_path))
    assert incremental.apply_arrivals(spark, str(tmp_path), stored, nothing, "none").count() == 0
