"""Which tables each metric reads, and how the time texts are parsed."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.functions.expressions import parse_time
from marketlake.operators import approx
from marketlake.plans import reports

SCANS = {
    reports.serving_delivery_kpis: ["purchase_orders"],
    reports.on_time_among_delivered: ["purchase_orders"],
    reports.lake_repeat_customers: ["purchase_orders"],
    approx.run_approx_daily_active_customers: ["purchase_orders"],
    reports.lake_daily_orders: ["order_payments", "purchase_orders"],
    approx.run_approx_daily_median_payment: ["order_payments", "purchase_orders"],
    reports.serving_daily_sales: ["order_items", "purchase_orders"],
    reports.daily_marketplace_metrics: ["order_payments", "order_reviews", "purchase_orders", "purchase_orders"],
    reports.person_daily_customer: ["customers", "purchase_orders"],
    reports.customer_state_daily_orders: ["customers", "order_payments", "purchase_orders"],
    reports.delivery_by_buyer_state: ["customers", "purchase_orders"],
    approx.run_approx_buyers_by_state: ["customers", "purchase_orders"],
    reports.seller_state_daily_sales: ["order_items", "purchase_orders", "sellers"],
}


@pytest.mark.parametrize("report", SCANS, ids=lambda f: f.__name__)
def test_reads_only_the_tables_it_needs(spark, odd, report):
    plan = report(spark, odd)._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    files = [leaves.apply(i).relation().location().rootPaths().head().getName() for i in range(leaves.size())]
    assert sorted(name.removesuffix(".parquet") for name in files) == SCANS[report]


def test_time_texts_need_the_exact_layout_but_for_white_space(spark):
    texts = ["\t2021-03-14 02:30:00\n", "+12023-05-06 07:08:09", "2021-3-14 02:30:00", "2021-02-30 00:00:00", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.at for r in rows.select("i", parse_time("t").alias("at")).orderBy("i").collect()]
    assert got == [dt.datetime(2021, 3, 14, 2, 30), None, None, None, None, None]
