"""Relations that must hold between the families and tables on real samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators import lake, serving
from marketlake.plans.model import Model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def model(request, spark):
    return Model.from_folder(spark, request.getfixturevalue(request.param))


def test_fact_has_one_row_per_order_row(model):
    assert model.fact_orders.count() == model.raw["purchase_orders"].count()


def test_new_plus_repeat_equals_buyers_without_null_customers(model):
    fact = model.fact_orders.where(F.col("customer_id").isNotNull())
    cust = serving.serving_daily_customer(fact)
    daily = lake.lake_daily_orders(fact).where(F.col("purchase_date").isNotNull())
    active = {r.purchase_date: r.active_customers for r in daily.collect()}
    for r in cust.collect():
        assert r.new_customers + r.repeat_customers == active[r.date_key]


def test_lake_repeats_at_least_serving_repeats(model):
    lake_rep = {r.purchase_date: r.repeat_customers
                for r in lake.lake_repeat_customers(model.fact_orders).collect()}
    for r in serving.serving_daily_customer(model.fact_orders).collect():
        assert lake_rep[r.date_key] >= r.repeat_customers


def test_seller_gmv_sums_to_daily_gmv(model):
    sellers = (
        serving.serving_seller_kpis(model.fact_orders, model.fact_items, model.reviews)
        .groupBy("date_key").agg(F.sum("gmv").alias("gmv"))
    )
    daily = {r.date_key: r.gmv for r in serving.serving_daily_sales(
        model.fact_orders, model.fact_items).collect()}
    got = {r.date_key: r.gmv for r in sellers.collect()}
    for day, gmv in daily.items():
        assert got.get(day, 0) == gmv
