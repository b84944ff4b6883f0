"""Replacing days of stored tables: stops in between, and months with many rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from marketlake.schemas import SERVING_SCHEMAS
from marketlake.sources.tables import TableStore

SCHEMA = SERVING_SCHEMAS["seller_kpis"]


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-store-"), f"s_{uuid.uuid4().hex[:10]}")


def made_up(spark, first, days, sellers):
    """Made-up rows: each seller on each day, with the day's number as orders."""
    rows = spark.range(days * sellers)
    values = {"date_key": F.date_add(F.lit(first), (F.col("id") / sellers).cast("int")),
              "seller_id": F.sha2((F.col("id") % sellers).cast("string"), 256),
              "orders": (F.col("id") / sellers).cast("int") + 1}
    return rows.select(*[values.get(f.name, F.rand(3)).cast(f.dataType).alias(f.name) for f in SCHEMA.fields])


def orders_by_day(store):
    return {r[0]: (r[1], r[2]) for r in store.read("seller_kpis", SCHEMA).groupBy("date_key").agg(
        F.sum("orders"), F.count("*")).collect()}


def test_replacement_stopped_after_the_old_files_went_loses_no_day(spark, store, monkeypatch):
    first = dt.date(2024, 1, 1)
    store.replace_all("seller_kpis", made_up(spark, first, 40, 3), SCHEMA)
    before = orders_by_day(store)
    new = made_up(spark, first, 1, 5)

    def stops(self, df, path, mode):
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in SCHEMA.fields)
        spark.sql(f"INSERT OVERWRITE {self.name('seller_kpis')} PARTITION (month_key = DATE '2024-01-01') "
                  f"SELECT {nulls} WHERE 1 = 0")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_write_months", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace_days("seller_kpis", new, SCHEMA, [first])
    assert len(orders_by_day(store)) < 40
    february = dt.date(2024, 2, 1)
    store.replace_days("seller_kpis", made_up(spark, february, 1, 2), SCHEMA, [february])
    assert orders_by_day(store) == before | {first: (5, 5), february: (2, 2)}


def test_full_replacement_forgets_a_stopped_one(spark, store, monkeypatch):
    first = dt.date(2024, 1, 1)
    store.replace_all("seller_kpis", made_up(spark, first, 3, 3), SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_finish_replacement", lambda *_: set())
        store.replace_days("seller_kpis", made_up(spark, first, 1, 5), SCHEMA, [first])
    store.replace_all("seller_kpis", made_up(spark, first, 3, 4), SCHEMA)
    last = dt.date(2024, 1, 3)
    store.replace_days("seller_kpis", made_up(spark, last, 1, 1), SCHEMA, [last])
    assert orders_by_day(store) == {first: (4, 4), dt.date(2024, 1, 2): (8, 4), last: (1, 1)}


def test_large_month_is_written_by_several_tasks(spark, store):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        store.replace_all("seller_kpis", made_up(spark, dt.date(2024, 1, 1), 20, 1000), SCHEMA)
        month = os.path.join(store.location("seller_kpis"), "month_key=2024-01-01")
        assert sum(f.endswith(".parquet") for f in os.listdir(month)) > 2
        day = dt.date(2024, 1, 5)
        store.replace_days("seller_kpis", made_up(spark, day, 1, 1000), SCHEMA, [day])
        assert sum(f.endswith(".parquet") for f in os.listdir(month)) > 2
    finally:
        spark.conf.set(size, usual)
