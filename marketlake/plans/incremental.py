"""Snapshot metric tables kept up to date from arriving rows.

The four tables are stored with one folder per day. New order and review rows
affect few days: those they fall on, and the day on which a buyer counted as new
until an earlier order arrived. Only these days are worked out again, from the
rows that belong to them, and only those whose figures differ are rewritten.

A batch of arrivals has a name. What it changes is stored under that name before the
tables are touched, so running a stopped or finished batch again gives
the same tables and the same report.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.expressions import day_of
from marketlake.operators import snapshot
from marketlake.plans.jobs import SNAPSHOT_TABLES, snapshot_frames
from marketlake.plans.model import Model
from marketlake.sources.raw import source_exists
from marketlake.sources.tables import (
    parquet_overwrite,
    partitioned_scan,
    partitioned_write,
    replace_partitions,
    run_concurrently,
)

Days = list[dt.date | None]


def write_snapshots(m: Model, folder: str) -> None:
    """Write the four snapshot tables over all rows of the model, one folder per day."""
    run_concurrently(
        lambda name=name, df=df: partitioned_write(df, os.path.join(folder, name), "date")
        for name, df in snapshot_frames(m).items()
    )


def read_snapshot(spark: SparkSession, folder: str, table: str, m: Model) -> DataFrame:
    """A stored snapshot table in its declared columns."""
    return partitioned_scan(spark, os.path.join(folder, table), snapshot_frames(m)[table].schema)


def on_days(day: Column, days: Days) -> Column:
    """Whether a date is one of ``days``, of which None stands for no date."""
    known = [d for d in days if d is not None]
    found = day.isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | (day.isNull() if None in days else F.lit(False))


def within_days(time: str, days: Days) -> Column:
    """As :func:`on_days` for a time column, with bounds that reach the file scan."""
    known = [d for d in days if d is not None]
    exact = on_days(day_of(time), days)
    if not known:
        return exact
    first, end = min(known), max(known) + dt.timedelta(days=1)
    bounds = (F.col(time) >= F.lit(first).cast("timestamp")) & (F.col(time) < F.lit(end).cast("timestamp"))
    return exact & ((bounds | F.col(time).isNull()) if None in days else bounds)


def affected_days(stored: Model, arrived: Model) -> dict[str, DataFrame]:
    """Per snapshot table, the distinct days on which the arrived rows can change a figure."""
    purchase = day_of("order_purchase_timestamp")
    booked = snapshot.booked(arrived.orders)
    buyers = (booked.where("customer_id IS NOT NULL")
              .groupBy("customer_id").agg(F.min(purchase).alias("first")))
    before = (snapshot.booked(stored.orders)
              .join(buyers.select("customer_id"), "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.min(purchase).alias("date")))
    no_longer_first = before.join(buyers, "customer_id").where("first < date").select("date")
    reviews = arrived.reviews.select(
        F.coalesce(day_of("review_creation_date"), day_of("review_answer_timestamp")).alias("date"))
    return {
        "daily_sales": booked.select(purchase.alias("date")).distinct(),
        "daily_customer": booked.where("customer_id IS NOT NULL").select(purchase.alias("date"))
        .union(no_longer_first).distinct(),
        "delivery_kpis": arrived.orders.where("order_delivered_customer_date IS NOT NULL")
        .select(day_of("order_delivered_customer_date").alias("date")).distinct(),
        "review_kpis": reviews.distinct(),
    }


def snapshot_on_days(m: Model, table: str, days: Days) -> DataFrame:
    """One snapshot table's rows for some days, worked out from the rows that these days need."""
    if table == "daily_sales":
        orders = m.orders.where(within_days("order_purchase_timestamp", days))
        wanted = snapshot.booked(orders).select("order_id").distinct()
        return snapshot.snapshot_daily_sales(
            orders, m.items.join(wanted, "order_id", "left_semi"), m.payments.join(wanted, "order_id", "left_semi"))
    if table == "daily_customer":
        # Whether a buyer is new on a day depends on all of this buyer's orders.
        active = (snapshot.booked(m.orders).where(within_days("order_purchase_timestamp", days))
                  .select("customer_id").distinct())
        rows = snapshot.snapshot_daily_customer(m.orders.join(active, "customer_id", "left_semi"))
        return rows.where(on_days(F.col("date"), days))
    if table == "delivery_kpis":
        return snapshot.snapshot_delivery_kpis(m.orders.where(within_days("order_delivered_customer_date", days)))
    day = F.coalesce(day_of("review_creation_date"), day_of("review_answer_timestamp"))
    return snapshot.snapshot_review_kpis(m.reviews.where(on_days(day, days)))


def joined(stored: Model, arrived: Model) -> Model:
    """Stored and arrived order and review rows together; items and payments are those stored."""
    return Model({
        "purchase_orders": stored.orders.unionByName(arrived.orders),
        "order_reviews": stored.reviews.unionByName(arrived.reviews),
        "order_items": stored.items,
        "order_payments": stored.payments,
    }, typed=True)


def apply_arrivals(spark: SparkSession, folder: str, stored: Model, arrived: Model, batch: str) -> DataFrame:
    """Bring the snapshot tables in ``folder`` up to date with arrived order and review rows.

    ``stored`` holds the rows that the tables show already, and all items and payments.
    Returns ``(table_name, date, change)``, change being ``added`` or ``changed``, for each stored
    row that is new or has another value. Apply batches in order, and only ever repeat the last.
    """
    both = joined(stored, arrived)
    affected = affected_days(stored, arrived)

    def refresh(table: str) -> DataFrame:
        changes = os.path.join(folder, "changes", batch, table)
        path = os.path.join(folder, table)
        if not source_exists(spark, os.path.join(changes, "_SUCCESS")):
            days = [row.date for row in affected[table].collect()]  # at most one per calendar day
            now = snapshot_on_days(both, table, days)
            before = partitioned_scan(spark, path, now.schema).where(on_days(F.col("date"), days))
            values = [c for c in now.columns if c != "date"]
            old = before.select(F.col("date").alias("_date"), F.struct(*values).alias("_before"))
            parquet_overwrite(
                now.join(old, F.col("date").eqNullSafe(F.col("_date")), "left")
                .where(F.col("_before").isNull() | (F.col("_before") != F.struct(*values)))
                .withColumn("change", F.when(F.col("_before").isNull(), "added").otherwise("changed"))
                .drop("_date", "_before"), changes)
        found = spark.read.parquet(changes)
        replace_partitions(found.drop("change"), path, "date")
        return found.select(F.lit(table).alias("table_name"), "date", "change")

    reports = [None] * len(SNAPSHOT_TABLES)

    def run(i: int) -> None:
        reports[i] = refresh(SNAPSHOT_TABLES[i])

    run_concurrently(lambda i=i: run(i) for i in range(len(SNAPSHOT_TABLES)))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
