"""Structured Streaming jobs over arriving export files.

All jobs read files with a declared schema from a landing folder, record
their progress in a checkpoint folder and can be stopped and restarted at any
point: Spark replays an unfinished micro-batch, and every sink here is
idempotent for a replayed batch (the file sink's commit log, or per-batch and
per-day partition overwrites inside ``foreachBatch``).

Metrics that need distinct counts over whole days (which streaming state
cannot merge) are kept exact by *restatement*: each batch's rows are stored
in a table partitioned by purchase month, and only the days a batch touches are
recomputed from that table and replaced in the output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.expressions import day_of, exact_score, parse_time
from marketlake.operators import lake, serving, silver, star
from marketlake.operators.snapshot import review_kpis_from_sums
from marketlake.schemas import RAW_SCHEMAS, SERVING_SCHEMAS
from marketlake.sources.raw import source_exists
from marketlake.sources.tables import PERIOD, TableStore, sorted_overwrite, with_period


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 16,
) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files in ``landing_dir``."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _run(writer, trigger_available_now: bool = True):
    """Start a stream writer; with ``availableNow`` wait until input is consumed."""
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_available_now:
        query.awaitTermination()
    return query


# 1. raw orders -> silver orders, exactly once
def stream_silver_orders(
    stream: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True
):
    """Append arriving order rows, typed as silver, to the silver orders table.

    The Parquet sink logs each committed batch in the table's metadata log,
    and readers of the table see only committed files, so a restart after a
    stop neither loses nor duplicates rows.
    """
    writer = (
        silver.silver_orders(stream)
        .writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


# shared: keep every arrived order row, partitioned by purchase month and batch
def _typed_orders(batch: DataFrame) -> DataFrame:
    return silver.silver_orders(batch).withColumn(
        "purchase_date", day_of("order_purchase_timestamp")
    )


def _store_batch(typed: DataFrame, arrived_path: str, batch_id: int) -> None:
    """Write one batch's rows under (purchase month, batch id); replay-safe.

    A replayed batch overwrites exactly its own partitions, so rows are never
    stored twice.
    """
    (
        with_period(typed, "purchase_date")
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD, "batch_id")
        .parquet(arrived_path)
    )


def _touched_days(typed: DataFrame) -> list:
    """Distinct purchase days of one batch (NULL included); at most the days
    the batch spans."""
    return [r[0] for r in typed.select("purchase_date").distinct().collect()]


def _arrived_on_days(spark: SparkSession, arrived_path: str, days: list) -> DataFrame:
    """All stored order rows of ``days``; the month filter prunes partitions."""
    dated = [d for d in days if d is not None]
    cond = F.lit(False)
    if dated:
        months = sorted({d.replace(day=1) for d in dated})
        cond = F.col(PERIOD).isin(months) & F.col("purchase_date").isin(dated)
    if any(d is None for d in days):
        cond = cond | F.col(PERIOD).isNull()
    return spark.read.parquet(arrived_path).where(cond).drop(PERIOD, "batch_id")


VERSION = "version"


def read_latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of a small table that a stream keeps at ``path``.

    ``before`` looks at earlier versions only. A version is one file, which is
    either there as a whole or not at all.
    """
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    newest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION).eqNullSafe(F.lit(newest))).drop(VERSION)


def _replace_day_rows(
    spark: SparkSession, path: str, new_rows: DataFrame, days: list, key: str, version: int
) -> None:
    """Swap the rows of ``days`` in a small one-row-per-day table at ``path``.

    The result is written whole as a new version, so a stop while writing leaves
    the last one in place, and a replayed batch starts from the same version as
    before. Folders of old versions may be removed at any time.
    """
    if _has_files(spark, path):
        dated = [d for d in days if d is not None]
        replaced = F.col(key).isin(dated) if dated else F.lit(False)
        if any(d is None for d in days):
            replaced = replaced | F.col(key).isNull()
        kept = read_latest(spark, path, before=version).where(~F.coalesce(replaced, F.lit(False)))
        new_rows = kept.unionByName(new_rows)
    sorted_overwrite(new_rows, os.path.join(path, f"{VERSION}={version}"), key)


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether any version was ever finished."""
    if not source_exists(spark, path):
        return False
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(path)
    return not files.select("path").isEmpty()


# 2. lake daily orders, kept current
def stream_lake_daily_orders(
    stream: DataFrame,
    payments_rollup: DataFrame,
    arrived_path: str,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Maintain the lake daily sales table while order rows arrive.

    Each batch stores its rows, then recomputes only the purchase days it
    touched (late rows for old days included) from all rows stored so far,
    joined with the static payment rollup, and swaps those days'
    rows into the output, which :func:`read_latest` reads.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed = _typed_orders(batch)
        _store_batch(typed, arrived_path, batch_id)
        days = _touched_days(typed)
        if not days:
            return
        rows = _arrived_on_days(spark, arrived_path, days)
        fact = (
            rows.join(payments_rollup, "order_id", "left")
            .withColumn("delivered_on_time", star.on_time_flag())
        )
        _replace_day_rows(
            spark, output_path, lake.lake_daily_orders(fact), days, "purchase_date", batch_id
        )

    writer = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# 3. serving daily sales restated for touched days
def stream_serving_restatement(
    stream: DataFrame,
    fact_items: DataFrame,
    arrived_path: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
):
    """Replace, after each batch, the serving daily sales rows of touched days.

    A day is recomputed from every order row received so far, so a late row
    restates its old day; other days are left untouched. The days a batch
    touches are passed to the store's per-day replacement.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed = _typed_orders(batch)
        _store_batch(typed, arrived_path, batch_id)
        touched = [d for d in _touched_days(typed) if d is not None]
        if not touched:
            return
        rows = _arrived_on_days(spark, arrived_path, touched)
        sales = serving.serving_daily_sales(rows, fact_items, serving.days_frame(spark, touched))
        store.replace_days("daily_sales", sales, SERVING_SCHEMAS["daily_sales"], touched)

    writer = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# 4. snapshot review measures as streaming state
def stream_snapshot_review_kpis(
    stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
):
    """Keep per-day review sums and counts in streaming state.

    A stateful aggregation holds one exact (sum, count) per review day; each
    batch rewrites the small per-day table from the full state (complete
    mode), so a review arriving months late updates its old day.
    """
    typed = silver.silver_reviews(stream)
    kept = typed.select(
        F.coalesce(
            day_of("review_creation_date"), day_of("review_answer_timestamp")
        ).alias("date"),
        exact_score("review_score").alias("score"),
    ).where(F.col("score").isNotNull())
    sums = kept.groupBy("date").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        sorted_overwrite(review_kpis_from_sums(batch), output_path, "date")

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# 5. hourly order counts with a lateness bound
def stream_hourly_orders(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
):
    """Count orders per purchase hour, closing each hour after ``lateness``.

    The watermark trails the latest purchase time seen by ``lateness``; an
    hour is written once the watermark passes its end, and rows for an hour
    already closed are dropped. Rows without a valid purchase time are
    skipped, since they belong to no hour.
    """
    times = stream.select(
        parse_time("order_purchase_timestamp").alias("ts"), "order_id"
    ).where(F.col("ts").isNotNull())
    hourly = (
        times.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "orders",
        )
    )
    writer = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# 6. reviews matched to deliveries, both arriving
def stream_reviews_after_delivery(
    orders: DataFrame,
    reviews: DataFrame,
    output_path: str,
    checkpoint: str,
    days: int = 30,
    lateness: str = "2 days",
    available_now: bool = True,
):
    """Match each review to the delivery of its order up to ``days`` days before it.

    Either side may arrive first. Rows wait in state until the watermark, which
    trails the slower side by ``lateness``, shows that no partner can come any
    more, so state holds little more than the last ``days`` days. Repeated rows
    are dropped before the join by the same rule. Rows without an order id, a
    delivery or a creation time match nothing.
    """
    delivered = (
        silver.silver_orders(orders)
        .select("order_id", F.date_trunc("day", "order_delivered_customer_date").alias("delivered_at"))
        .where("order_id IS NOT NULL AND delivered_at IS NOT NULL")
        .withWatermark("delivered_at", lateness)
        .dropDuplicates(["order_id", "delivered_at"])
    )
    created = (
        silver.silver_reviews(reviews)
        .select("review_id", F.col("order_id").alias("reviewed_order"), "review_score",
                F.date_trunc("day", "review_creation_date").alias("created_at"))
        .where("reviewed_order IS NOT NULL AND created_at IS NOT NULL")
        .withWatermark("created_at", lateness)
        .dropDuplicates(["review_id", "reviewed_order", "created_at"])
    )
    in_time = F.expr(
        f"order_id = reviewed_order AND created_at >= delivered_at AND created_at <= delivered_at + INTERVAL {int(days)} DAYS"
    )
    matches = delivered.join(created, in_time).select(
        "review_id", "order_id", F.to_date("delivered_at").alias("delivered_on"),
        F.datediff("created_at", "delivered_at").alias("days_to_review"), "review_score",
    )
    writer = (
        matches.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)
