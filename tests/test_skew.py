"""Hot keys: one buyer, one seller, one order and the NULL buyer hold large shares.

The tables are built here from the sample exports by pointing a third of the
orders at one account, a third at no account, a third of the items at one
seller and many rows at one repeated order. Every metric must still equal its
reference SQL on the skewed copy.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.operators.reference_sql import QUERY_SQL
from marketlake.plans import reports
from marketlake.sources.raw import read_source
from tests.compare import assert_same_rows, duck

SKEWED = [
    "fact_orders", "lake_daily_orders", "lake_repeat_customers", "daily_marketplace_metrics",
    "serving_daily_sales", "serving_daily_customer", "serving_seller_kpis",
    "person_daily_customer", "customer_state_daily_orders", "category_daily_sales",
    "seller_scorecard", "snapshot_daily_sales", "snapshot_daily_customer",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-skew-")
    bucket = F.abs(F.hash("order_id")) % 3
    orders = read_source(spark, sf001, "purchase_orders")
    first_id = orders.agg(F.min("order_id")).first()[0]
    hot_customer = orders.agg(F.min("customer_id")).first()[0]
    orders = orders.withColumn(
        "customer_id",
        F.when(bucket == 0, F.lit(hot_customer))
        .when(bucket == 1, F.lit(None).cast("string"))
        .otherwise(F.col("customer_id")),
    )
    # One order id sent 300 extra times.
    extra = (
        orders.where(F.col("order_id") == first_id).limit(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("copy")
    )
    orders = orders.unionByName(extra)
    items = read_source(spark, sf001, "order_items")
    hot_seller = items.agg(F.min("seller_id")).first()[0]
    items = items.withColumn(
        "seller_id",
        F.when(F.abs(F.hash("order_id", "item_seq")) % 3 == 0, F.lit(hot_seller))
        .otherwise(F.col("seller_id")),
    )
    tables = {"purchase_orders": orders, "order_items": items}
    for t in ("order_payments", "order_reviews", "customers", "sellers", "products",
              "geolocation"):
        tables[t] = read_source(spark, sf001, t)
    for t, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


@pytest.mark.parametrize("name", SKEWED)
def test_metric_on_skewed_keys(spark, skewed_dir, name):
    df = getattr(reports, name)(spark, skewed_dir)
    ordered = name.startswith("snapshot_")
    assert_same_rows(df, duck_dir(skewed_dir), QUERY_SQL[name], ordered=ordered)


def duck_dir(folder):
    con = duck(folder)
    for t in os.listdir(folder):
        name = t.removesuffix(".parquet")
        con.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{t}/*.parquet')")
    return con


def test_hot_order_join_is_split_by_adaptive_execution(spark, sf001):
    """One order id sent 20,000 times: the order fact's join is split, and exact."""
    from marketlake.plans.model import Model

    orders = read_source(spark, sf001, "purchase_orders")
    hot = orders.agg(F.min("order_id")).first()[0]
    copies = (
        orders.where(F.col("order_id") == hot).limit(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20000)))).drop("copy")
    )
    raw = {t: read_source(spark, sf001, t) for t in ("order_items", "order_payments")}
    raw["purchase_orders"] = orders.unionByName(copies)
    # Thresholds scaled down to this sample (identical copies compress to
    # very small shuffle blocks); large inputs reach the defaults.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = Model(raw).fact_orders
        got = fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan
    assert len(got) == orders.count() + 20000
    hot_rows = [r for r in got if r.order_id == hot]
    assert len({(r.total_items, r.payment_total) for r in hot_rows}) == 1
