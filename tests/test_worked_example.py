"""Six orders on which the lake, serving and snapshot families disagree.

Expected values were worked out by hand from the metric definitions. All
ids, times and amounts are made up for the test. Dates are in 2024.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.operators import lake, serving, snapshot
from marketlake.plans.model import Model
from marketlake.schemas import RAW_SCHEMAS


def d(md: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{md}")


def ts(md_hm: str | None) -> str | None:
    return None if md_hm is None else f"2024-{md_hm}:00"


@pytest.fixture(scope="module")
def model(spark):
    orders = [
        ("o1", "c1", "delivered", "01-01 09:00", "01-05 14:00", "01-05 00:00"),
        ("o2", "c1", "delivered", "01-01 18:00", "01-04 10:00", "01-06 00:00"),
        ("o3", "c2", "canceled", "01-01 12:00", None, "01-07 00:00"),
        ("o4", "c2", "delivered", "01-02 08:00", "01-09 09:00", "01-06 00:00"),
        ("o5", "c1", "shipped", "01-02 10:00", None, "01-08 00:00"),
        ("o6", "c3", "delivered", "01-03 11:00", "01-05 08:00", None),
    ]
    order_rows = [
        (o, c, s, ts(p), None, None, ts(dl), ts(e)) for o, c, s, p, dl, e in orders
    ]
    items = [
        ("o1", 1, "p1", "s1", "01-03", "10.00", "1.00"),
        ("o1", 2, "p1", "s1", "01-03", "10.00", "1.00"),
        ("o1", 3, "p2", "s2", "01-03", "30.00", "3.00"),
        ("o2", 1, "p1", "s1", "01-04", "20.00", "2.00"),
        ("o4", 1, "p2", "s2", "01-04", "40.00", "4.00"),
        ("o5", 1, "p1", "s1", "01-05", "15.00", "1.50"),
        ("o6", 1, "p2", "s2", "01-06", "25.00", "2.50"),
    ]
    item_rows = [
        (o, q, p, s, dt.datetime.fromisoformat(f"2024-{day} 00:00:00"), Decimal(pr), Decimal(fr))
        for o, q, p, s, day, pr, fr in items
    ]
    pays = [("o1", "50.00"), ("o1", "5.00"), ("o2", "22.00"), ("o3", "13.00"),
            ("o4", "44.00"), ("o5", "16.50")]
    pay_rows = [(o, i + 1, "credit_card", 1, Decimal(v)) for i, (o, v) in enumerate(pays)]
    reviews = [
        ("r1", "o1", "5", "01-02 00:00", "01-03 00:00"),
        ("r2", "o2", "2", "01-02 00:00", "01-03 00:00"),
        ("r3", "o4", "n/a", "01-02 00:00", "01-04 00:00"),
        ("r4", "o5", "5.0", "01-03 00:00", "01-04 00:00"),
        ("r5", "o6", "4", None, "01-10 00:00"),
        ("r6", "o3", None, "01-03 00:00", "01-04 00:00"),
    ]
    review_rows = [(r, o, s, None, None, ts(c), ts(a)) for r, o, s, c, a in reviews]
    raw = {
        "purchase_orders": spark.createDataFrame(order_rows, RAW_SCHEMAS["purchase_orders"]),
        "order_items": spark.createDataFrame(item_rows, RAW_SCHEMAS["order_items"]),
        "order_payments": spark.createDataFrame(pay_rows, RAW_SCHEMAS["order_payments"]),
        "order_reviews": spark.createDataFrame(review_rows, RAW_SCHEMAS["order_reviews"]),
    }
    return Model(raw)


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def approx(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(float(a) - float(b)) < 1e-9)


def check(got: dict, expected: dict):
    assert set(got) == set(expected), (sorted(got), sorted(expected))
    for k, exp in expected.items():
        for col, val in exp.items():
            assert approx(got[k][col], val), (k, col, got[k][col], val)


def test_lake_daily_table(model):
    got = rows(lake.daily_marketplace_metrics(model.fact_orders, model.reviews), "purchase_date")
    check(got, {
        d("01-01"): dict(orders=3, gmv=90, active_customers=2, on_time_pct=1 / 3, aov=30,
                         avg_review=0, repeat_customers=1, repeat_purchase_pct=0.5),
        d("01-02"): dict(orders=2, gmv=60.5, active_customers=2, on_time_pct=0, aov=30.25,
                         avg_review=3.5, repeat_customers=2, repeat_purchase_pct=1),
        d("01-03"): dict(orders=1, gmv=None, active_customers=1, on_time_pct=0, aov=None,
                         avg_review=5, repeat_customers=0, repeat_purchase_pct=0),
    })


@pytest.fixture(scope="module")
def days(spark):
    return serving.days_frame(spark, [d("01-01"), d("01-02"), d("01-03"), d("01-04")])


def test_serving_daily_sales(model, days):
    got = rows(serving.serving_daily_sales(model.fact_orders, model.fact_items, days), "date_key")
    check(got, {
        d("01-01"): dict(orders=3, items=4, gmv=70, freight=7, aov=70 / 3),
        d("01-02"): dict(orders=2, items=2, gmv=55, freight=5.5, aov=27.5),
        d("01-03"): dict(orders=1, items=1, gmv=25, freight=2.5, aov=25),
    })


def test_serving_delivery_kpis(model, days):
    got = rows(serving.serving_delivery_kpis(model.fact_orders, days), "date_key")
    check(got, {
        d("01-01"): dict(on_time_rate=1 / 3, avg_delivery_lag_days=0, late_orders=0),
        d("01-02"): dict(on_time_rate=0, avg_delivery_lag_days=1.5, late_orders=1),
        d("01-03"): dict(on_time_rate=0, avg_delivery_lag_days=0, late_orders=0),
        d("01-04"): dict(on_time_rate=0, avg_delivery_lag_days=None, late_orders=None),
    })


def test_serving_review_kpis(model, days):
    got = rows(serving.serving_review_kpis(model.reviews, days), "date_key")
    check(got, {
        d("01-01"): dict(avg_review_score=0, n_reviews=0, pct_5_star=0),
        d("01-02"): dict(avg_review_score=3.5, n_reviews=3, pct_5_star=1 / 3),
        d("01-03"): dict(avg_review_score=5, n_reviews=2, pct_5_star=0),
        d("01-04"): dict(avg_review_score=0, n_reviews=0, pct_5_star=0),
    })


def test_serving_daily_customer(model, days):
    got = rows(serving.serving_daily_customer(model.fact_orders, days), "date_key")
    check(got, {
        d("01-01"): dict(new_customers=2, repeat_customers=0, repeat_rate=0),
        d("01-02"): dict(new_customers=0, repeat_customers=2, repeat_rate=1),
        d("01-03"): dict(new_customers=1, repeat_customers=0, repeat_rate=0),
        d("01-04"): dict(new_customers=None, repeat_customers=None, repeat_rate=0),
    })


def test_serving_seller_kpis(model, days):
    df = serving.serving_seller_kpis(model.fact_orders, model.fact_items, model.reviews, days)
    got = {(r.date_key, r.seller_id): r.asDict() for r in df.collect()}
    check(got, {
        (d("01-01"), "s1"): dict(orders=2, gmv=40, aov=20, avg_review_score=4),
        (d("01-01"), "s2"): dict(orders=1, gmv=30, aov=30, avg_review_score=5),
        (d("01-02"), "s1"): dict(orders=1, gmv=15, aov=15, avg_review_score=5),
        (d("01-02"), "s2"): dict(orders=1, gmv=40, aov=40, avg_review_score=0),
        (d("01-03"), "s2"): dict(orders=1, gmv=25, aov=25, avg_review_score=4),
    })


def test_serving_seller_kpis_without_reviews_scores_zero(model, days):
    df = serving.serving_seller_kpis(model.fact_orders, model.fact_items, None, days)
    assert {r.avg_review_score for r in df.collect()} == {0.0}


def test_snapshot_daily_sales(model):
    got = rows(snapshot.snapshot_daily_sales(model.orders, model.items, model.payments), "date")
    check(got, {
        d("01-01"): dict(orders_cnt=2, items_qty=4, gmv=Decimal("77.00"), aov=Decimal("38.50")),
        d("01-02"): dict(orders_cnt=2, items_qty=2, gmv=Decimal("60.50"), aov=Decimal("30.25")),
        d("01-03"): dict(orders_cnt=1, items_qty=1, gmv=Decimal("0.00"), aov=Decimal("0.00")),
    })


def test_snapshot_daily_customer(model):
    got = rows(snapshot.snapshot_daily_customer(model.orders), "date")
    check(got, {
        d("01-01"): dict(new_customers=1, repeat_customers=0, repeat_rate=0),
        d("01-02"): dict(new_customers=1, repeat_customers=1, repeat_rate=0.5),
        d("01-03"): dict(new_customers=1, repeat_customers=0, repeat_rate=0),
    })


def test_snapshot_delivery_kpis(model):
    got = rows(snapshot.snapshot_delivery_kpis(model.orders), "date")
    check(got, {
        d("01-04"): dict(on_time_rate=1, avg_delivery_lag_days=0, delivered_orders=1),
        d("01-05"): dict(on_time_rate=0.5, avg_delivery_lag_days=0, delivered_orders=2),
        d("01-09"): dict(on_time_rate=0, avg_delivery_lag_days=3, delivered_orders=1),
    })


def test_snapshot_review_kpis(model):
    got = rows(snapshot.snapshot_review_kpis(model.reviews), "date")
    check(got, {
        d("01-02"): dict(avg_review_score=Decimal("3.500"), n_reviews=2),
        d("01-03"): dict(avg_review_score=Decimal("5.000"), n_reviews=1),
        d("01-10"): dict(avg_review_score=Decimal("4.000"), n_reviews=1),
    })


def test_snapshot_outputs_are_sorted_by_date_nulls_last(model):
    dates = [r.date for r in snapshot.snapshot_review_kpis(model.reviews).collect()]
    assert dates == sorted(dates)


def test_cent_rounding_is_half_up(spark):
    # Made-up orders: 2.01 paid over two booked orders gives an AOV of 1.005.
    orders = spark.createDataFrame(
        [("a", "x", "delivered", ts("01-01 10:00"), None, None, None, None),
         ("b", "y", "delivered", ts("01-01 11:00"), None, None, None, None)],
        RAW_SCHEMAS["purchase_orders"],
    )
    pays = spark.createDataFrame(
        [("a", 1, "voucher", 1, Decimal("1.00")), ("b", 1, "voucher", 1, Decimal("1.01"))],
        RAW_SCHEMAS["order_payments"],
    )
    items = spark.createDataFrame([], RAW_SCHEMAS["order_items"])
    m = Model({"purchase_orders": orders, "order_payments": pays, "order_items": items})
    (row,) = snapshot.snapshot_daily_sales(m.orders, m.items, m.payments).collect()
    assert row.aov == Decimal("1.01")


def test_day_restricted_ranks_equal_full_ranks(spark, sf001):
    from pyspark.sql import functions as F

    m = Model.from_folder(spark, sf001)
    all_days = serving.purchase_days(m.fact_orders)
    some = all_days.orderBy(F.rand(3)).limit(40)
    full = serving.serving_daily_customer(m.fact_orders).join(some, "date_key", "left_semi")
    part = serving.serving_daily_customer(m.fact_orders, some)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, part.collect()))
    fullp = serving.person_daily_customer(m.fact_orders, m.customers).join(some, "date_key", "left_semi")
    partp = serving.person_daily_customer(m.fact_orders, m.customers, some)
    assert sorted(map(tuple, fullp.collect())) == sorted(map(tuple, partp.collect()))
