"""Every metric query equals its independently written reference SQL."""

from __future__ import annotations

import pytest

from marketlake.operators.reference_sql import QUERY_SQL
from marketlake.plans import reports
from tests.compare import assert_same_rows, duck

ORDERED = {"snapshot_daily_sales", "snapshot_daily_customer", "snapshot_delivery_kpis",
           "snapshot_review_kpis"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    from tests.conftest import data_root
    import os

    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(reports, name)(spark, path)
    assert_same_rows(df, con, QUERY_SQL[name], ordered=name in ORDERED)


@pytest.fixture
def sort_merge_only(spark):
    """Run as large inputs would: no broadcasts, no run-time re-planning."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_sql_with_sort_merge_joins(spark, odd, sort_merge_only, name):
    df = getattr(reports, name)(spark, odd)
    assert_same_rows(df, duck(odd), QUERY_SQL[name], ordered=name in ORDERED)
