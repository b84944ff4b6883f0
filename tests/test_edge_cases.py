"""Dirty values, odd rows and helper operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions.expressions import geokey, lenient_score, parse_time, strict_score
from marketlake.operators import lake, serving, silver, snapshot, star
from marketlake.plans.model import Model
from marketlake.schemas import RAW_SCHEMAS
from marketlake.sources.csv import csv_scan, csv_write, text_schema
from marketlake.sources.raw import apply_declared_types


def test_time_parsing_keeps_rows_and_nulls_bad_text(spark):
    texts = ["2023-05-06 07:08:09", "  2023-05-06 07:08:09 ", "", "N/A",
             "0000-00-00 00:00:00", "2023-02-30 10:00:00", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_time("t").alias("ts")).collect()]
    want = dt.datetime(2023, 5, 6, 7, 8, 9)
    assert got == [want, want, None, None, None, None, None, None]


def test_silver_orders_keeps_ids_status_and_extra_columns(spark):
    raw = spark.createDataFrame(
        [(" o1", "C1", " Delivered", "2023-01-01 00:00:00", None, None, None, None, "x")],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, extra string",
    )
    (row,) = silver.silver_orders(raw).collect()
    assert (row.order_id, row.customer_id, row.order_status, row.extra) == (
        " o1", "C1", " Delivered", "x")
    assert row.order_purchase_timestamp == dt.datetime(2023, 1, 1)


def test_score_readings(spark):
    texts = ["5", "5.0", " 4", "n/a", "", None, "1.2.3", ".", "-1", "5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(lenient_score("s").alias("l"), strict_score("s").alias("x")).collect()
    lenient = [None if r.l is None else float(r.l) for r in got]
    strict = [None if r.x is None else float(r.x) for r in got]
    assert lenient == [5, 5, 4, None, None, None, None, None, -1, 5]
    assert strict == [5, 5, None, None, None, None, None, None, None, None]


def test_integer_score_column_is_accepted(spark):
    df = spark.createDataFrame([(4,), (None,)], "s int")
    got = [r.v for r in df.select(strict_score("s").alias("v")).collect()]
    assert [None if v is None else float(v) for v in got] == [4.0, None]


def test_snake_case_names():
    messy = ["Order ID", "customerId", "ORDER_STATUS", "order-purchase-timestamp",
             " Order Approved At ", "orderDeliveredCarrierDate",
             "Order_Delivered_Customer_Date", "order estimated  delivery date", "already_snake"]
    assert [silver.snake_case(n) for n in messy] == [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "already_snake",
    ]


def test_standardize_columns_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, order_id int")
    with pytest.raises(ValueError):
        silver.standardize_columns(df)


def test_geokey_is_injective_and_null_aware(spark):
    triples = [("01037", "São Paulo", "SP"), ("01037", "são paulo", "SP"),
               ("01037", "São Paulo ", "SP"), ("01037", None, "SP"), ("01037", "", "SP"),
               ("0103", "7São Paulo", "SP"), ("01037", "São Paulo", "SP")]
    df = spark.createDataFrame(triples, "zip_prefix string, city string, state string")
    keys = [r.k for r in df.select(geokey("zip_prefix", "city", "state").alias("k")).collect()]
    assert all(len(k) == 32 and k == k.lower() for k in keys)
    assert len(set(keys[:6])) == 6
    assert keys[0] == keys[6]


def test_dim_geography_matches_attached_keys(spark):
    geo = spark.createDataFrame(
        [("01037", -23.5, -46.6, "x", "SP"), ("01037", -23.6, -46.7, "x", "SP"),
         ("01037", 0.0, 0.0, "X", "SP")], RAW_SCHEMAS["geolocation"])
    dim = star.dim_geography(geo)
    assert dim.count() == 2
    cust = spark.createDataFrame([("c", "p", "01037", "x", "SP")], RAW_SCHEMAS["customers"])
    key = star.with_geokey(cust).first().geokey
    assert key in {r.geokey for r in dim.collect()}


def test_key_violations(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), ("c", None)], "order_id string, item_seq int")
    got = {(r.order_id, r.item_seq): r.rows for r in star.key_violations(df, ["order_id", "item_seq"]).collect()}
    assert got == {("a", 1): 2, (None, 1): 1, ("c", None): 1}


def test_declared_types_cast_by_name_and_keep_extras(spark):
    df = spark.createDataFrame([("7", "x", "1.5")], "item_seq string, extra string, price string")
    out = apply_declared_types(df, RAW_SCHEMAS["order_items"])
    assert out.columns[:3] == ["item_seq", "extra", "price"]
    row = out.first()
    assert row.item_seq == 7 and row.extra == "x" and row.price == Decimal("1.50")
    assert "order_id" in out.columns and row.order_id is None


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up review texts with every character class that breaks naive CSV.
    values = [None, "", " ", "  padded  ", 'say "hi", ok; x', "a\nb\r\nc\rd",
              "ção ü 😀", '""', "\\\"", "trailing\n", "x,y;z"]
    rows = [(f"r{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    csv_write(df.repartition(3), path)
    back = csv_scan(spark, path, text_schema(["k", "v"]))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_scan_without_schema_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("01037", "a")], "zip_prefix string, city string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    csv_write(df, path)
    assert csv_scan(spark, path).first().zip_prefix == "01037"


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, "delivered", p, None, None, None, None) for o, c, p in rows],
        RAW_SCHEMAS["purchase_orders"],
    )


def test_null_customer_and_null_date_in_lake_and_serving(spark):
    # Made-up orders: a NULL customer twice on one day, and an unparsable time.
    orders = _orders(spark, [
        ("a", None, "2024-01-01 10:00:00"),
        ("b", None, "2024-01-01 11:00:00"),
        ("c", "x", "junk"),
        ("d", "x", "2024-01-02 10:00:00"),
    ])
    empty_items = spark.createDataFrame([], RAW_SCHEMAS["order_items"])
    empty_pays = spark.createDataFrame([], RAW_SCHEMAS["order_payments"])
    m = Model({"purchase_orders": orders, "order_items": empty_items,
               "order_payments": empty_pays})
    rep = {r.purchase_date: r.repeat_customers
           for r in lake.lake_repeat_customers(m.fact_orders).collect()}
    # The NULL customer's two rows make it a repeat on its first day; the
    # NULL date sorts first, so customer x is a repeat on 01-02.
    assert rep == {dt.date(2024, 1, 1): 1, None: 0, dt.date(2024, 1, 2): 1}
    days = serving.purchase_days(m.fact_orders)
    cust = {r.date_key: r for r in serving.serving_daily_customer(m.fact_orders, days).collect()}
    assert set(cust) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    assert cust[dt.date(2024, 1, 1)].new_customers == 1
    assert cust[dt.date(2024, 1, 1)].repeat_rate == 0.0
    metrics = {r.purchase_date: r for r in lake.daily_marketplace_metrics(
        m.fact_orders, spark.createDataFrame([], RAW_SCHEMAS["order_reviews"])).collect()}
    assert metrics[dt.date(2024, 1, 1)].active_customers == 0
    assert metrics[dt.date(2024, 1, 1)].repeat_purchase_pct == 0.0
    assert metrics[None].repeat_customers == 0


def test_fact_orders_keeps_repeated_rows_and_counts(spark, odd):
    m = Model.from_folder(spark, odd)
    assert m.fact_orders.count() == m.raw["purchase_orders"].count()
    assert m.fact_orders.where(F.col("delivered_on_time").isNull()).count() == 0


def test_path_existence_by_listing(spark, sf0001):
    from marketlake.sources.raw import _listable, source_exists

    present = os.path.join(sf0001, "purchase_orders.parquet")
    missing = os.path.join(tempfile.mkdtemp(prefix="run-"), "absent")
    assert source_exists(spark, present) and _listable(spark, present)
    assert not source_exists(spark, missing) and not _listable(spark, missing)


def test_long_scores_count_in_full(spark):
    """Scores are neither dropped for their size nor rounded."""
    schema = "review_id string, order_id string, review_score string, review_creation_date timestamp, review_answer_timestamp timestamp"
    day = dt.datetime(2023, 1, 1)
    table = lambda *scores: spark.createDataFrame([("r", "o", s, day, None) for s in scores], schema)
    long = table("1234567890123456", "0.1234567891", "\t3\n", "n/a", "NaN", "1d", None)
    mean = (1234567890123456 + 0.1234567891 + 3) / 3
    assert lake.lake_daily_reviews(long).first().avg_review == pytest.approx(mean, rel=1e-15)
    kept = snapshot.snapshot_review_kpis(table("1234567.0004", "1234567.0005", "1e1", "+.5", "x")).first()
    assert (str(kept.avg_review_score), kept.n_reviews) == ("617286.125", 4)
    for score in ("1234567890123456789", "0.1234567890123"):
        with pytest.raises(Exception, match="doesn't fit"):
            snapshot.snapshot_review_kpis(table(score)).collect()
