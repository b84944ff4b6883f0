"""Approximate aggregates against exact counts; models on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import approx, lake
from marketlake.plans.model import Model


@pytest.fixture(scope="module")
def model(spark, sf001):
    return Model.from_folder(spark, sf001)


def test_approx_active_customers_within_five_percent(model):
    exact = {r.purchase_date: r.active_customers
             for r in lake.lake_daily_orders(model.fact_orders).collect()
             if r.purchase_date is not None}
    est = {r.purchase_date: r.approx_active_customers
           for r in approx.approx_daily_active_customers(model.fact_orders).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


def test_approx_distinct_is_accurate_on_a_large_group(spark):
    # Made-up ids: one group holding most rows, repeated values included.
    df = spark.range(0, 200_000).select(
        (F.col("id") % 3 == 0).cast("int").alias("g"), (F.col("id") % 50_000).alias("v"))
    for r in df.groupBy("g").agg(approx.approx_distinct("v").alias("e"),
                                 F.count_distinct("v").alias("x")).collect():
        assert abs(r.e - r.x) <= 0.05 * r.x


def test_approx_median_rank_within_one_percent(model):
    got = approx.approx_daily_median_payment(model.fact_orders).collect()
    values = {}
    for r in model.fact_orders.where(F.col("purchase_date").isNotNull()
                                     & F.col("payment_total").isNotNull()).select(
            "purchase_date", "payment_total").collect():
        values.setdefault(r.purchase_date, []).append(r.payment_total)
    assert {r.purchase_date for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.purchase_date])
        assert r.n_values == len(vals)
        target = math.ceil(len(vals) / 2)
        slack = max(1, 0.01 * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_top_sellers_threshold_and_counts(spark):
    # Made-up item rows: seller a has 30%, b 1.2%, c 0.5%, the rest 0.1% each.
    rows = [("a",)] * 3000 + [("b",)] * 120 + [("c",)] * 50 + [(None,)] * 300
    rows += [(f"s{i}",) for i in range(6530) for _ in range(1)]
    df = spark.createDataFrame(rows, "seller_id string")
    got = {r.seller_id: r.approx_items for r in approx.top_sellers(df).collect()}
    assert got == {"a": 3000.0, "b": 120.0}


def test_approx_buyers_by_state(model):
    fo = model.fact_orders.join(
        model.customers.select("customer_id", "customer_unique_id", "state"), "customer_id", "left")
    exact = {r.state: r.n for r in fo.groupBy("state").agg(
        F.count_distinct("customer_unique_id").alias("n")).collect()}
    est = {r.state: r.approx_persons
           for r in approx.approx_buyers_by_state(model.fact_orders, model.customers).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n
