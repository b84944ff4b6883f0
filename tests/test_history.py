"""Measures over time against SQL and small worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from marketlake.plans import keyed, reports
from tests.compare import assert_same_rows, duck

SQL = {
    "delivery_time_curve": keyed.DELIVERY_TIME_CURVE_SQL,
}
ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
          "order_delivered_customer_date timestamp")


def at(day, hour=0):
    return day and dt.datetime(2023, 1, 1, hour) + dt.timedelta(days=day - 1)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_sql(spark, request, name, sample):
    folder = request.getfixturevalue(sample)
    assert_same_rows(getattr(reports, name)(spark, folder), duck(folder), SQL[name])
