"""Table-writing jobs run end to end from a folder of raw exports.

Each ``run_*`` function takes ``(spark, source_dir)``, stages what the job
reads (silver and gold tables) in a fresh folder under the session's
checkpoint directory, runs the job and returns its report. They are what a
scheduler calls for a full run over one set of exports.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import star
from marketlake.plans import jobs
from marketlake.plans.model import Model
from marketlake.schemas import SERVING_KEYS, SERVING_SCHEMAS
from marketlake.session import run_database, run_folder
from marketlake.sources.tables import TableStore, parquet_overwrite

# Day and range refreshed by the one-day and backfill runs unless told otherwise.
DEFAULT_REFRESH_DAY = "2023-11-26"
DEFAULT_BACKFILL = ("2023-12-15", "2024-01-15")


def stage_facts(
    spark: SparkSession, source_dir: str, folder: str, with_reviews: bool = True
) -> tuple[str, str]:
    """Write the gold facts (and silver reviews) the serving jobs read.

    Returns ``(gold_dir, silver_dir)`` inside ``folder``.
    """
    return stage_model_facts(Model.from_folder(spark, source_dir), folder, with_reviews)


def stage_model_facts(m: Model, folder: str, with_reviews: bool = True) -> tuple[str, str]:
    """As :func:`stage_facts`, for any :class:`Model`."""
    gold_dir, silver_dir = os.path.join(folder, "gold"), os.path.join(folder, "silver")
    jobs.fact_overwrite(m.fact_orders, os.path.join(gold_dir, "fact_orders"))
    parquet_overwrite(m.fact_items, os.path.join(gold_dir, "fact_order_items"))
    if with_reviews:
        parquet_overwrite(m.reviews, os.path.join(silver_dir, "order_reviews"))
    return gold_dir, silver_dir


def serving_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, os.path.join(folder, "serving"), run_database("serving"))


def run_silver_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw exports -> eight silver tables; reports their row counts."""
    folder = run_folder(spark, "silver-ingest")
    return jobs.silver_ingest(spark, source_dir, os.path.join(folder, "silver"))


def run_gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ingest, then the gold build from the silver tables."""
    folder = run_folder(spark, "gold-build")
    silver_dir = os.path.join(folder, "silver")
    jobs.silver_ingest(spark, source_dir, silver_dir)
    return jobs.gold_build(spark, silver_dir, os.path.join(folder, "gold"))


def run_nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled raw -> silver -> gold chain; reports fifteen tables."""
    folder = run_folder(spark, "nightly")
    return jobs.nightly_refresh(
        spark, source_dir, os.path.join(folder, "silver"), os.path.join(folder, "gold")
    )


def run_serving_refresh_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five serving tables for every purchase day."""
    folder = run_folder(spark, "serving-full")
    gold_dir, silver_dir = stage_facts(spark, source_dir, folder)
    return jobs.serving_refresh_job(spark, gold_dir, silver_dir, serving_store(spark, folder))


def run_serving_refresh_day(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_REFRESH_DAY
) -> DataFrame:
    """Full refresh, then replace one day; reports that day's rows per table."""
    folder = run_folder(spark, "serving-day")
    gold_dir, silver_dir = stage_facts(spark, source_dir, folder)
    store = serving_store(spark, folder)
    jobs.serving_refresh_job(spark, gold_dir, silver_dir, store)
    return jobs.serving_refresh_job(spark, gold_dir, silver_dir, store, [day])


def date_range(start: str, end: str) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive."""
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def run_serving_backfill(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_BACKFILL[0],
    end: str = DEFAULT_BACKFILL[1],
) -> DataFrame:
    """Refresh a range of days (some possibly without orders) into fresh tables.

    Reports ``(table_name, date_key, rows)`` for each requested day that has
    rows afterwards.
    """
    folder = run_folder(spark, "serving-backfill")
    gold_dir, silver_dir = stage_facts(spark, source_dir, folder)
    store = serving_store(spark, folder)
    days = date_range(start, end)
    jobs.serving_refresh_job(spark, gold_dir, silver_dir, store, days)
    return per_day_rows(store, jobs.SERVING_TABLES, days)


def per_day_rows(store: TableStore, tables, days) -> DataFrame:
    out = None
    wanted = [str(d) for d in days]
    for t in tables:
        if not store.exists(t):
            continue
        one = (
            store.read(t, SERVING_SCHEMAS[t])
            .where(F.col("date_key").isin(wanted))
            .groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "date_key", "rows")
        )
        out = one if out is None else out.unionByName(one)
    return out


def run_serving_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full serving refresh, then report NULL or repeated primary keys."""
    folder = run_folder(spark, "serving-keys")
    gold_dir, silver_dir = stage_facts(spark, source_dir, folder)
    store = serving_store(spark, folder)
    jobs.serving_refresh_job(spark, gold_dir, silver_dir, store)
    return serving_key_violations(store)


def serving_key_violations(store: TableStore) -> DataFrame:
    """``(table_name, date_key, seller_id, rows)`` for every bad serving key."""
    out = None
    for t, keys in SERVING_KEYS.items():
        if not store.exists(t):
            continue
        bad = star.key_violations(store.read(t, SERVING_SCHEMAS[t]), keys)
        if "seller_id" not in keys:
            bad = bad.withColumn("seller_id", F.lit(None).cast("string"))
        one = bad.select(F.lit(t).alias("table_name"), "date_key", "seller_id", "rows")
        out = one if out is None else out.unionByName(one)
    return out


def run_snapshot_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ingest, then the four snapshot tables in their own namespace."""
    folder = run_folder(spark, "snapshot")
    silver_dir = os.path.join(folder, "silver")
    jobs.silver_ingest(spark, source_dir, silver_dir)
    store = TableStore(spark, os.path.join(folder, "snapshot"), run_database("snapshot"))
    return jobs.snapshot_refresh(spark, Model.from_silver(spark, silver_dir), store)


def run_warehouse_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly chain, then publish gold tables and silver reviews for BI."""
    folder = run_folder(spark, "publish")
    silver_dir, gold_dir = os.path.join(folder, "silver"), os.path.join(folder, "gold")
    jobs.nightly_refresh(spark, source_dir, silver_dir, gold_dir)
    store = TableStore(spark, os.path.join(folder, "warehouse"), run_database("warehouse"))
    return jobs.warehouse_publish(spark, gold_dir, silver_dir, store)
