"""Batch jobs that write tables: ingest, gold build, refreshes and publishing.

Each job takes a session and folder or catalog locations, writes its tables
with whole-table or per-day replacement, and returns a small report
DataFrame of ``(table_name, rows)`` counted from what was written. Rerunning a
job gives the same tables: every write replaces, nothing appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import lake, serving, silver, snapshot, star
from marketlake.plans.model import Model, SilverTables
from marketlake.schemas import (
    DAILY_METRICS_SCHEMA,
    SERVING_SCHEMAS,
    SOURCE_TABLES,
)
from marketlake.sources.raw import UNREAD, read_source, source_exists
from marketlake.sources.tables import (
    PERIOD,
    TableStore,
    materialize_snapshot,
    parquet_overwrite,
    partitioned_scan,
    partitioned_write,
    row_counts,
    run_concurrently,
    with_period,
)

SERVING_TABLES = ("daily_sales", "delivery_kpis", "review_kpis", "daily_customer", "seller_kpis")
SNAPSHOT_TABLES = ("daily_sales", "daily_customer", "delivery_kpis", "review_kpis")
GOLD_TABLES = (
    "dim_dates",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "fact_orders",
    "fact_order_items",
    "daily_marketplace_metrics",
)


def _join(folder: str, table: str) -> str:
    return os.path.join(folder, table)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Cuts the lineage of an expensive intermediate that several outputs
    share, so each output scans the stored result instead of recomputing it.
    """
    parquet_overwrite(df, path)
    return df.sparkSession.read.parquet(path)


# raw -> silver
_SILVER_TYPING = {
    "purchase_orders": silver.silver_orders,
    "order_reviews": silver.silver_reviews,
}


def silver_ingest(
    spark: SparkSession, raw_dir: str, silver_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Load the eight raw exports into typed silver tables, keeping every row.

    Known columns get their declared types, order and review times are
    parsed, and each silver table replaces the previous one whole. Texts that
    don't fit a declared type are kept in the column ``unread_values``.
    """
    def load(table: str):
        typed = _SILVER_TYPING.get(table, silver.silver_passthrough)
        return lambda: parquet_overwrite(
            typed(read_source(spark, raw_dir, table, fmt, keep_unread=True)), _join(silver_dir, table)
        )

    run_concurrently(load(t) for t in SOURCE_TABLES)
    tables = SilverTables(spark, silver_dir)
    return row_counts(spark, [(t, tables[t]) for t in SOURCE_TABLES])


def compare_silver(spark: SparkSession, silver_dir: str, other_dir: str) -> DataFrame:
    """Compares the silver tables of two folders row by row.

    Returns ``(table_name, rows, unmatched)``: the rows in ``silver_dir``, and the
    rows of either table that are left when equal ones are paired one to one.
    The column ``unread_values`` is not compared.
    """
    tables, others = SilverTables(spark, silver_dir), SilverTables(spark, other_dir)
    out = None
    for name in SOURCE_TABLES:
        one, other = (t[name].drop(UNREAD) for t in (tables, others))
        sides = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
        counted = (
            sides.groupBy(*one.columns)
            .agg(F.sum("_side").alias("more"), F.count_if(F.col("_side") == 1).alias("rows"))
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                 F.coalesce(F.sum(F.abs("more")), F.lit(0)).alias("unmatched"))
            .select(F.lit(name).alias("table_name"), "rows", "unmatched")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# silver -> gold
def gold_build(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Write the star schema and the lake's daily table from silver tables.

    Dimensions and facts are written as concurrent jobs; the order fact is
    then read back, so the date dimension and the daily table scan the stored
    fact instead of recomputing its joins. The daily table is replaced whole,
    one folder per purchase day.
    """
    m = Model.from_silver(spark, silver_dir)

    def out(table: str) -> str:
        return _join(gold_dir, table)

    run_concurrently([
        lambda: parquet_overwrite(star.dim_customers(m.customers), out("dim_customers")),
        lambda: parquet_overwrite(star.dim_products(m.products), out("dim_products")),
        lambda: parquet_overwrite(star.dim_sellers(m.sellers), out("dim_sellers")),
        lambda: parquet_overwrite(m.fact_items, out("fact_order_items")),
        lambda: fact_overwrite(m.fact_orders, out("fact_orders")),
    ])
    fact = read_gold(spark, gold_dir, "fact_orders")
    run_concurrently([
        lambda: parquet_overwrite(star.dim_dates(fact), out("dim_dates")),
        lambda: partitioned_write(
            lake.daily_marketplace_metrics(fact, m.reviews),
            out("daily_marketplace_metrics"),
            "purchase_date",
        ),
    ])
    return gold_report(spark, gold_dir)


def fact_overwrite(fact: DataFrame, path: str) -> None:
    """Replace the stored order fact, one folder per purchase month.

    Rows are rebalanced by month (adaptive execution splits a hot month over
    several tasks and merges small ones) and sorted by day within each file,
    so a refresh of a few days reads only their months' folders and, inside
    them, only the row groups whose day range covers the requested days.
    Undated rows go to the default partition folder. The folder column
    (``month_key``) is storage only: :func:`read_gold` returns the fact
    without it.
    """
    (
        with_period(fact, "purchase_date")
        .hint("rebalance", PERIOD)
        .sortWithinPartitions("purchase_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PERIOD)
        .parquet(path)
    )


def read_fact_orders(spark: SparkSession, path: str, keep_period: bool = False) -> DataFrame:
    """The stored order fact; ``keep_period`` keeps the month folder column
    so that filters on it prune folders."""
    df = spark.read.parquet(path)
    return df if keep_period else df.drop(PERIOD)


def read_gold(spark: SparkSession, gold_dir: str, table: str) -> DataFrame:
    path = _join(gold_dir, table)
    if table == "daily_marketplace_metrics":
        return partitioned_scan(spark, path, DAILY_METRICS_SCHEMA)
    if table == "fact_orders":
        return read_fact_orders(spark, path)
    return spark.read.parquet(path)


def gold_report(spark: SparkSession, gold_dir: str) -> DataFrame:
    return row_counts(spark, [(t, read_gold(spark, gold_dir, t)) for t in GOLD_TABLES])


def nightly_refresh(
    spark: SparkSession, raw_dir: str, silver_dir: str, gold_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Raw to silver to gold in order; safe to rerun after a stop.

    Every step replaces its tables whole from its inputs, and gold reads only
    silver, so a rerun after a stop at any point ends in the same tables as
    one clean run.
    """
    silver_report = silver_ingest(spark, raw_dir, silver_dir, fmt)
    gold = gold_build(spark, silver_dir, gold_dir)
    return _prefixed("silver.", silver_report).unionByName(_prefixed("gold.", gold))


def _prefixed(prefix: str, report: DataFrame) -> DataFrame:
    return report.select(
        F.concat(F.lit(prefix), F.col("table_name")).alias("table_name"), "rows"
    )


# serving family
def serving_tables(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame | None,
    days: DataFrame | None,
    day_list: list | None = None,
) -> dict[str, DataFrame]:
    """The five serving metrics over ``days`` (three when ``reviews`` is None).

    ``days=None`` means every purchase day of the facts. When the days are
    also given as a list, the metrics that need only those days read the
    fact through a static ``purchase_date IN (...)`` filter, which prunes a
    day-partitioned fact to those days' folders; the customer metric still
    reads all history, since a buyer's first day may lie anywhere before.
    """
    on_days = fact_orders
    if day_list is not None:
        on_days = fact_orders.where(F.col("purchase_date").isin([str(d) for d in day_list]))
        if PERIOD in fact_orders.columns:
            months = sorted({str(d)[:7] + "-01" for d in day_list})
            on_days = on_days.where(F.col(PERIOD).isin(months))
    out = {
        "daily_sales": serving.serving_daily_sales(on_days, fact_items, days),
        "delivery_kpis": serving.serving_delivery_kpis(on_days, days),
        "daily_customer": serving.serving_daily_customer(fact_orders, days),
    }
    if reviews is not None:
        review_days = serving.purchase_days(fact_orders) if days is None else days
        out["review_kpis"] = serving.serving_review_kpis(reviews, review_days)
        out["seller_kpis"] = serving.serving_seller_kpis(on_days, fact_items, reviews, days)
    return {t: out[t] for t in SERVING_TABLES if t in out}


def serving_refresh(
    spark: SparkSession,
    store: TableStore,
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame | None,
    days: list | None = None,
) -> list[str]:
    """Rebuild the serving tables for every purchase day, or replace some days.

    ``days=None`` recomputes every distinct purchase day and replaces each
    table whole, so days that left the facts vanish. A list of days replaces
    exactly those days' rows (an emptied day's rows disappear) and leaves all
    others untouched, even where the new data would change them (a
    back-dated first order makes a later day a repeat purchase, which only a
    full refresh shows). Without reviews, the review and seller tables are
    neither created nor changed. Returns the names of the tables written.
    """
    if days is None:
        frames = serving_tables(fact_orders, fact_items, reviews, None)

        def write(name, df):
            return lambda: store.replace_all(name, df, SERVING_SCHEMAS[name], "date_key")
    else:
        frames = serving_tables(
            fact_orders, fact_items, reviews, serving.days_frame(spark, days), list(days)
        )

        def write(name, df):
            return lambda: store.replace_days(name, df, SERVING_SCHEMAS[name], list(days))

    run_concurrently(write(name, df) for name, df in frames.items())
    return list(frames)


def serving_refresh_job(
    spark: SparkSession,
    gold_dir: str,
    silver_dir: str,
    store: TableStore,
    days: list | None = None,
) -> DataFrame:
    """Serving refresh from the stored gold facts and silver reviews.

    When no silver reviews table exists the review-based tables are skipped.
    Reports the rows of each written table (all rows, or the requested days').
    """
    reviews_path = _join(silver_dir, "order_reviews")
    reviews = spark.read.parquet(reviews_path) if source_exists(spark, reviews_path) else None
    written = serving_refresh(
        spark,
        store,
        read_fact_orders(spark, _join(gold_dir, "fact_orders"), keep_period=True),
        spark.read.parquet(_join(gold_dir, "fact_order_items")),
        reviews,
        days,
    )
    return serving_report(store, written, days)


def serving_report(store: TableStore, tables: list[str], days: list | None) -> DataFrame:
    """``(table_name, rows)``: all rows, or only those on the requested days."""
    parts = []
    for t in tables:
        df = store.read(t, SERVING_SCHEMAS[t])
        if days is not None:
            df = df.where(F.col("date_key").isin([str(d) for d in days]))
        parts.append((t, df))
    return row_counts(store.spark, parts)


# snapshot family
def snapshot_frames(m: Model) -> dict[str, DataFrame]:
    return {
        "daily_sales": snapshot.snapshot_daily_sales(m.orders, m.items, m.payments),
        "daily_customer": snapshot.snapshot_daily_customer(m.orders),
        "delivery_kpis": snapshot.snapshot_delivery_kpis(m.orders),
        "review_kpis": snapshot.snapshot_review_kpis(m.reviews),
    }


def snapshot_refresh(spark: SparkSession, m: Model, store: TableStore) -> DataFrame:
    """Replace the four whole-history snapshot tables, each stored in date order.

    The tables live in their own catalog namespace, apart from the serving
    tables of the same names.
    """
    def write(name: str, df: DataFrame):
        return lambda: materialize_snapshot(store, name, df, "date")

    run_concurrently(write(n, df) for n, df in snapshot_frames(m).items())
    return row_counts(
        spark, [(t, spark.read.parquet(store.location(t))) for t in SNAPSHOT_TABLES]
    )


# publishing
def publish_sources(spark: SparkSession, gold_dir: str, silver_dir: str):
    """The tables published for BI use: seven gold tables and silver reviews."""
    out = [(t, _join(gold_dir, t)) for t in GOLD_TABLES]
    out.append(("order_reviews", _join(silver_dir, "order_reviews")))
    return out


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (raises on a collision)."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"lower-casing makes column names collide: {df.columns}")
    return df.toDF(*names)


def warehouse_publish(
    spark: SparkSession, gold_dir: str, silver_dir: str, store: TableStore
) -> DataFrame:
    """Copy gold tables and silver reviews into warehouse catalog tables.

    Each table is replaced whole with lower-case column names; the daily
    table's ``purchase_date`` becomes an ordinary column. Inputs that do not
    exist are skipped. Reports row counts read back from the warehouse.
    """
    published = []
    for table, path in publish_sources(spark, gold_dir, silver_dir):
        if not source_exists(spark, path):
            continue
        df = read_gold(spark, gold_dir, table) if table in GOLD_TABLES else spark.read.parquet(path)
        (
            lower_case_columns(df)
            .write.mode("overwrite")
            .option("path", store.location(table))
            .saveAsTable(f"{store.database}.{table}")
        )
        published.append((table, spark.table(f"{store.database}.{table}")))
    return row_counts(spark, published)


def jdbc_publish(
    spark: SparkSession,
    gold_dir: str,
    silver_dir: str,
    url: str,
    properties: dict[str, str] | None = None,
    schema: str | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> DataFrame:
    """As :func:`warehouse_publish`, but into a JDBC database.

    Writes run in ``num_partitions`` parallel batched connections; each table
    is replaced (``mode="overwrite"``). The report counts rows read back
    through the same connection.
    """
    props = dict(properties or {})
    published = []
    for table, path in publish_sources(spark, gold_dir, silver_dir):
        if not source_exists(spark, path):
            continue
        df = read_gold(spark, gold_dir, table) if table in GOLD_TABLES else spark.read.parquet(path)
        target = f"{schema}.{table}" if schema else table
        (
            lower_case_columns(df)
            .repartition(num_partitions)
            .write.option("batchsize", batch_size)
            .jdbc(url, target, mode="overwrite", properties=props)
        )
        published.append((table, spark.read.jdbc(url, target, properties=props)))
    return row_counts(spark, published)
