"""Table-writing jobs: replacement semantics, reruns and missing inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from marketlake.operators import serving
from marketlake.plans import jobs, runs
from marketlake.plans.model import Model
from marketlake.schemas import DAILY_METRICS_SCHEMA, SERVING_SCHEMAS
from marketlake.sources.tables import TableStore, partitioned_scan, partitioned_write
from marketlake.operators import lake


def fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{label}-")


def store(spark, folder):
    return TableStore(spark, os.path.join(folder, "serving"), f"s_{uuid.uuid4().hex[:10]}")


def snapshot_of(st, table):
    return sorted((tuple(r) for r in st.read(table, SERVING_SCHEMAS[table]).collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    folder = fresh("staged")
    gold, silver = runs.stage_facts(spark, sf0001, folder)
    return folder, gold, silver


def test_full_refresh_is_repeatable(spark, staged):
    folder, gold, silver = staged
    st = store(spark, fresh("full"))
    first = sorted(tuple(r) for r in jobs.serving_refresh_job(spark, gold, silver, st).collect())
    tables = {t: snapshot_of(st, t) for t in jobs.SERVING_TABLES}
    second = sorted(tuple(r) for r in jobs.serving_refresh_job(spark, gold, silver, st).collect())
    assert first == second
    assert tables == {t: snapshot_of(st, t) for t in jobs.SERVING_TABLES}
    fact = spark.read.parquet(os.path.join(gold, "fact_orders"))
    n_days = serving.purchase_days(fact).count()
    assert dict(first)["daily_sales"] == n_days


def test_full_refresh_equals_one_day_refreshes(spark, staged):
    _, gold, silver = staged
    full = store(spark, fresh("full"))
    jobs.serving_refresh_job(spark, gold, silver, full)
    fact = spark.read.parquet(os.path.join(gold, "fact_orders"))
    some_days = sorted(r.date_key for r in serving.purchase_days(fact).collect())[:3]
    daily = store(spark, fresh("daily"))
    for d in some_days:
        jobs.serving_refresh_job(spark, gold, silver, daily, [d])
    for t in jobs.SERVING_TABLES:
        want = [r for r in snapshot_of(full, t) if r[-1] in set(some_days)]
        assert snapshot_of(daily, t) == want, t


def test_emptied_day_disappears_and_other_days_stay(spark, sf0001):
    folder = fresh("emptied")
    gold, silver = runs.stage_facts(spark, sf0001, folder)
    st = store(spark, folder)
    jobs.serving_refresh_job(spark, gold, silver, st)
    before = {t: snapshot_of(st, t) for t in jobs.SERVING_TABLES}
    fact = spark.read.parquet(os.path.join(gold, "fact_orders"))
    day = sorted(r.date_key for r in serving.purchase_days(fact).collect())[10]

    m = Model.from_folder(spark, sf0001)
    raw = {t: m.raw[t] for t in ("order_items", "order_payments", "order_reviews")}
    raw["purchase_orders"] = m.raw["purchase_orders"].where(
        ~F.to_date(F.try_to_timestamp(F.trim("order_purchase_timestamp"))).eqNullSafe(F.lit(day))
    )
    gold2, _ = runs.stage_model_facts(Model(raw), os.path.join(folder, "second"), False)
    for _ in range(2):  # a rerun changes nothing
        jobs.serving_refresh_job(spark, gold2, silver, st, [day])
        after = {t: snapshot_of(st, t) for t in jobs.SERVING_TABLES}
        for t in jobs.SERVING_TABLES:
            assert [r for r in after[t] if r[-1] != day] == [r for r in before[t] if r[-1] != day]
        assert [r for r in after["daily_sales"] if r[-1] == day] == []
        assert [r for r in after["seller_kpis"] if r[-1] == day] == []
        (delivery,) = [r for r in after["delivery_kpis"] if r[-1] == day]
        assert delivery[:3] == (0.0, None, None)
        (customer,) = [r for r in after["daily_customer"] if r[-1] == day]
        assert customer[:3] == (None, None, 0.0)


def test_refresh_of_day_without_orders_writes_zero_rows(spark, staged):
    _, gold, silver = staged
    st = store(spark, fresh("future"))
    future = dt.date(2031, 1, 1)
    report = dict(tuple(r) for r in jobs.serving_refresh_job(spark, gold, silver, st, [future]).collect())
    assert report == {"daily_sales": 0, "delivery_kpis": 1, "review_kpis": 1,
                      "daily_customer": 1, "seller_kpis": 0}
    (row,) = st.read("review_kpis", SERVING_SCHEMAS["review_kpis"]).collect()
    assert (row.avg_review_score, row.n_reviews, row.pct_5_star) == (0.0, 0, 0.0)


def test_refresh_without_reviews_skips_review_tables(spark, sf0001):
    folder = fresh("noreviews")
    gold, silver = runs.stage_facts(spark, sf0001, folder, with_reviews=False)
    st = store(spark, folder)
    report = jobs.serving_refresh_job(spark, gold, silver, st)
    assert sorted(r.table_name for r in report.collect()) == [
        "daily_customer", "daily_sales", "delivery_kpis"]
    assert not st.exists("review_kpis") and not st.exists("seller_kpis")


def test_tables_survive_a_new_catalog_entry(spark, staged):
    _, gold, silver = staged
    folder = fresh("reopen")
    st = store(spark, folder)
    jobs.serving_refresh_job(spark, gold, silver, st)
    reopened = TableStore(spark, st.root, f"s_{uuid.uuid4().hex[:10]}")
    reopened.ensure("daily_sales", SERVING_SCHEMAS["daily_sales"], True)
    assert spark.table(reopened.name("daily_sales")).count() == spark.table(
        st.name("daily_sales")).count()


def test_partitioned_daily_table_round_trip(spark, odd):
    m = Model.from_folder(spark, odd)
    daily = lake.daily_marketplace_metrics(m.fact_orders, m.reviews)
    path = os.path.join(fresh("daily"), "t")
    partitioned_write(daily, path, "purchase_date")
    folders = [p for p in os.listdir(path) if p.startswith("purchase_date=")]
    assert len(folders) == daily.count()
    back = partitioned_scan(spark, path, DAILY_METRICS_SCHEMA)
    assert back.schema == DAILY_METRICS_SCHEMA or [f.dataType for f in back.schema] == [
        f.dataType for f in DAILY_METRICS_SCHEMA]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, daily.collect()), key=str)
    assert back.where(F.col("purchase_date").isNull()).count() == 1


def test_nightly_refresh_rerun_gives_same_tables(spark, sf0001):
    folder = fresh("nightly")
    silver, gold = os.path.join(folder, "silver"), os.path.join(folder, "gold")
    first = sorted(tuple(r) for r in jobs.nightly_refresh(spark, sf0001, silver, gold).collect())
    facts = sorted(map(tuple, spark.read.parquet(os.path.join(gold, "fact_orders")).collect()), key=str)
    second = sorted(tuple(r) for r in jobs.nightly_refresh(spark, sf0001, silver, gold).collect())
    assert first == second and len(first) == 15
    assert facts == sorted(map(tuple, spark.read.parquet(os.path.join(gold, "fact_orders")).collect()), key=str)


def test_warehouse_publish_lower_cases_and_skips_absent(spark, sf0001):
    folder = fresh("publish")
    silver, gold = os.path.join(folder, "silver"), os.path.join(folder, "gold")
    jobs.nightly_refresh(spark, sf0001, silver, gold)
    wh = TableStore(spark, os.path.join(folder, "wh"), f"w_{uuid.uuid4().hex[:10]}")
    report = dict(tuple(r) for r in jobs.warehouse_publish(spark, gold, os.path.join(folder, "none"), wh).collect())
    assert "order_reviews" not in report and len(report) == 7
    daily = spark.table(f"{wh.database}.daily_marketplace_metrics")
    assert "purchase_date" in daily.columns and all(c == c.lower() for c in daily.columns)
    from marketlake.sources.tables import warehouse_scan

    scanned = warehouse_scan(spark, f"{wh.database}.fact_orders")
    assert scanned.count() == report["fact_orders"]


def test_back_dated_order_changes_later_days_only_on_full_refresh(spark):
    from marketlake.schemas import RAW_SCHEMAS

    # Made-up orders: buyer c first buys on 01-05; a later export adds a
    # back-dated order of c on 01-02, which makes 01-05 a repeat purchase.
    def order(o, t):
        return (o, "c", "delivered", f"2024-01-{t} 10:00:00", None, None, None, None)

    empty = {t: spark.createDataFrame([], RAW_SCHEMAS[t])
             for t in ("order_items", "order_payments", "order_reviews")}
    before = dict(empty, purchase_orders=spark.createDataFrame(
        [order("a", "05")], RAW_SCHEMAS["purchase_orders"]))
    after = dict(empty, purchase_orders=spark.createDataFrame(
        [order("a", "05"), order("b", "02")], RAW_SCHEMAS["purchase_orders"]))
    folder = fresh("backdated")
    st = store(spark, folder)
    g1, s1 = runs.stage_model_facts(Model(before), os.path.join(folder, "v1"))
    jobs.serving_refresh_job(spark, g1, s1, st)
    g2, s2 = runs.stage_model_facts(Model(after), os.path.join(folder, "v2"))

    def customer_rows():
        return {r.date_key.day: (r.new_customers, r.repeat_customers)
                for r in st.read("daily_customer", SERVING_SCHEMAS["daily_customer"]).collect()}

    assert customer_rows() == {5: (1, 0)}
    jobs.serving_refresh_job(spark, g2, s2, st, [dt.date(2024, 1, 2)])
    assert customer_rows() == {2: (1, 0), 5: (1, 0)}  # 01-05 is stale by design
    jobs.serving_refresh_job(spark, g2, s2, st)
    assert customer_rows() == {2: (1, 0), 5: (0, 1)}


def test_jdbc_publish_logic_with_a_stand_in_connection(spark, sf0001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

    # Stand-in for a database: each "table" is a Parquet folder.
    db = fresh("jdbc-stand-in")
    seen = []

    def fake_write(self, url, table, mode=None, properties=None):
        seen.append((url, table, mode))
        self.mode(mode).parquet(os.path.join(db, table))

    def fake_read(self, url, table, **kwargs):
        return spark.read.parquet(os.path.join(db, table))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    folder = fresh("jdbc")
    silver, gold = os.path.join(folder, "silver"), os.path.join(folder, "gold")
    jobs.nightly_refresh(spark, sf0001, silver, gold)
    report = dict(tuple(r) for r in jobs.jdbc_publish(
        spark, gold, silver, "jdbc:example://warehouse", schema="bi").collect())
    assert len(report) == 8 and {m for _, _, m in seen} == {"overwrite"}
    assert all(t.startswith("bi.") for _, t, _ in seen)
    daily = spark.read.parquet(os.path.join(db, "bi.daily_marketplace_metrics"))
    assert "purchase_date" in daily.columns
    assert report["fact_orders"] == spark.read.parquet(os.path.join(gold, "fact_orders")).count()
