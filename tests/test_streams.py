"""Streaming jobs: restart without loss or duplicates, late rows restate old days.

Input files are cut from the sample exports: the order file is split into
chunks that arrive one after the other, and late chunks carry rows for days
already reported.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from marketlake.operators import lake, serving, snapshot, star
from marketlake.plans.model import Model
from marketlake.sources.raw import read_source
from marketlake.sources.tables import TableStore
from marketlake.streaming import streams
from marketlake.schemas import RAW_SCHEMAS, SERVING_SCHEMAS


def fresh(label):
    return tempfile.mkdtemp(prefix=f"run-{label}-")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def chunks(spark, sf0001):
    """Order rows in four arrival chunks; the last holds rows of early days."""
    orders = read_source(spark, sf0001, "purchase_orders")
    ranked = orders.withColumn("k", F.abs(F.hash("order_id", "order_status")) % 10)
    early = ranked.where(F.col("k") < 8)
    late = ranked.where(F.col("k") >= 8)
    ordered = early.orderBy("order_purchase_timestamp").drop("k")
    parts = ordered.randomSplit([1.0, 1.0, 1.0], seed=3)
    return [p for p in parts] + [late.drop("k")]


def land(chunk, landing, i):
    chunk.coalesce(1).write.parquet(os.path.join(landing, f"batch={i:03d}"))


def landed_file_stream(spark, landing):
    return (
        spark.readStream.schema(RAW_SCHEMAS["purchase_orders"])
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )


def test_silver_stream_resumes_without_loss_or_duplicates(spark, sf0001, chunks):
    folder = fresh("silver-stream")
    landing, out, ckpt = (os.path.join(folder, x) for x in ("landing", "out", "ckpt"))
    for i, c in enumerate(chunks[:2]):
        land(c, landing, i)
    streams.stream_silver_orders(landed_file_stream(spark, landing), out, ckpt)
    first = spark.read.parquet(out).count()
    # Stopped here; two more files arrive, then the job is started again.
    for i, c in enumerate(chunks[2:], start=2):
        land(c, landing, i)
    streams.stream_silver_orders(landed_file_stream(spark, landing), out, ckpt)
    # A third start with nothing new adds nothing.
    streams.stream_silver_orders(landed_file_stream(spark, landing), out, ckpt)
    m = Model.from_folder(spark, sf0001)
    assert 0 < first < m.orders.count()
    assert rows(spark.read.parquet(out)) == rows(m.orders)


def test_lake_stream_restates_days_of_late_rows(spark, sf0001, chunks):
    folder = fresh("lake-stream")
    landing = os.path.join(folder, "landing")
    m = Model.from_folder(spark, sf0001)
    pays = star.order_payment_rollup(m.payments)
    out = os.path.join(folder, "out")
    args = (pays, os.path.join(folder, "arrived"), out, os.path.join(folder, "ckpt"))
    for i, c in enumerate(chunks[:3]):
        land(c, landing, i)
    streams.stream_lake_daily_orders(landed_file_stream(spark, landing), *args)
    partial = {r.purchase_date: r.orders for r in streams.read_latest(spark, out).collect()}
    land(chunks[3], landing, 3)
    streams.stream_lake_daily_orders(landed_file_stream(spark, landing), *args)
    final = streams.read_latest(spark, out).select(
        "purchase_date", "orders", "gmv", "active_customers", "on_time_pct", "aov")
    expected = lake.lake_daily_orders(m.fact_orders).select(*final.columns)
    assert rows(final) == rows(expected)
    changed = [d for d, n in partial.items()
               if n != {r.purchase_date: r.orders for r in final.collect()}[d]]
    assert changed, "the late chunk should have restated some earlier days"


def test_serving_restatement_stream_equals_batch(spark, sf0001, chunks):
    folder = fresh("serving-stream")
    landing = os.path.join(folder, "landing")
    m = Model.from_folder(spark, sf0001)
    st = TableStore(spark, os.path.join(folder, "serving"), f"s_{uuid.uuid4().hex[:10]}")
    for i, c in enumerate(chunks):
        land(c, landing, i)
    streams.stream_serving_restatement(
        landed_file_stream(spark, landing), m.fact_items,
        os.path.join(folder, "arrived"), st, os.path.join(folder, "ckpt"))
    got = st.read("daily_sales", SERVING_SCHEMAS["daily_sales"]).select(
        "date_key", "orders", "items", "gmv", "freight", "aov")
    want = serving.serving_daily_sales(
        m.fact_orders, m.fact_items, serving.purchase_days(m.fact_orders))
    assert rows(got) == rows(want)


def test_review_stream_equals_batch_snapshot(spark, sf0001):
    folder = fresh("review-stream")
    landing = os.path.join(folder, "landing")
    reviews = read_source(spark, sf0001, "order_reviews")
    for i, part in enumerate(reviews.randomSplit([1.0, 1.0], seed=5)):
        part.coalesce(1).write.parquet(os.path.join(landing, f"b={i}"))
    stream = (
        spark.readStream.schema(reviews.schema).option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1).parquet(landing)
    )
    out = os.path.join(folder, "out")
    streams.stream_snapshot_review_kpis(stream, out, os.path.join(folder, "ckpt"))
    want = snapshot.snapshot_review_kpis(Model.from_folder(spark, sf0001).reviews)
    assert rows(spark.read.parquet(out)) == rows(want)


def test_hourly_stream_drops_rows_later_than_the_bound(spark):
    folder = fresh("hourly")
    landing = os.path.join(folder, "landing")
    schema = RAW_SCHEMAS["purchase_orders"]

    def order(i, ts):
        return (f"o{i}", "c", "delivered", ts, None, None, None, None)

    # Made-up purchase times: the second file moves time on by a day, the
    # third brings a row for an hour that is already closed.
    files = [
        [order(1, "2024-01-01 10:05:00"), order(2, "2024-01-01 10:50:00")],
        [order(3, "2024-01-02 12:00:00")],
        [order(4, "2024-01-01 10:30:00"), order(5, "2024-01-02 12:10:00")],
    ]
    stream_args = dict(output_path=os.path.join(folder, "out"),
                       checkpoint=os.path.join(folder, "ckpt"), lateness="1 hour")
    for i, f in enumerate(files):
        spark.createDataFrame(f, schema).coalesce(1).write.parquet(
            os.path.join(landing, f"b={i}"))
        stream = (
            spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(landing)
        )
        streams.stream_hourly_orders(stream, **stream_args)
    got = {r.hour_start.strftime("%m-%d %H"): r.orders
           for r in spark.read.parquet(stream_args["output_path"]).collect()}
    assert got == {"01-01 10": 2}


def _forget_last_commit(checkpoint: str) -> None:
    """Make the checkpoint look as if the job stopped before committing its
    last batch: the batch was planned and its output written, but the commit
    marker is missing, so a restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.mark.parametrize("job", ["silver", "lake", "serving"])
def test_replayed_batch_is_not_applied_twice(spark, sf0001, chunks, job):
    folder = fresh(f"replay-{job}")
    landing, out, ckpt = (os.path.join(folder, x) for x in ("landing", "out", "ckpt"))
    for i, c in enumerate(chunks):
        land(c, landing, i)
    m = Model.from_folder(spark, sf0001)
    if job == "silver":
        def run():
            streams.stream_silver_orders(landed_file_stream(spark, landing), out, ckpt)
        expected = m.orders
    elif job == "lake":
        pays = star.order_payment_rollup(m.payments)

        def run():
            streams.stream_lake_daily_orders(
                landed_file_stream(spark, landing), pays,
                os.path.join(folder, "arrived"), out, ckpt)
        expected = lake.lake_daily_orders(m.fact_orders)
    else:
        st = TableStore(spark, out, f"s_{uuid.uuid4().hex[:10]}")

        def run():
            streams.stream_serving_restatement(
                landed_file_stream(spark, landing), m.fact_items,
                os.path.join(folder, "arrived"), st, ckpt)
        expected = serving.serving_daily_sales(m.fact_orders, m.fact_items)
    run()
    _forget_last_commit(ckpt)
    run()
    if job == "serving":
        got = st.read("daily_sales", SERVING_SCHEMAS["daily_sales"])
    else:
        got = streams.read_latest(spark, out) if job == "lake" else spark.read.parquet(out)
    assert rows(got.select(*expected.columns)) == rows(expected)


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_lake_stream_stopped_while_writing_goes_on(spark, sf0001, chunks, monkeypatch, stopped_at):
    folder = fresh("stopped-lake")
    landing, out, ckpt = (os.path.join(folder, x) for x in ("landing", "out", "ckpt"))
    for i, c in enumerate(chunks):
        land(c, landing, i)
    m = Model.from_folder(spark, sf0001)
    pays = star.order_payment_rollup(m.payments)
    write, calls = streams.sorted_overwrite, []

    def stops(df, path, key):
        calls.append(path)
        if len(calls) == stopped_at:
            broken = df.withColumn(key, F.raise_error(F.lit("stopped while writing")).cast("date"))
            write(broken, path, key)
        write(df, path, key)

    def run():
        streams.stream_lake_daily_orders(
            landed_file_stream(spark, landing), pays, os.path.join(folder, "arrived"), out, ckpt)

    monkeypatch.setattr(streams, "sorted_overwrite", stops)
    with pytest.raises(Exception, match="stopped while writing"):
        run()
    run()
    expected = lake.lake_daily_orders(m.fact_orders)
    assert rows(streams.read_latest(spark, out).select(*expected.columns)) == rows(expected)


def test_reviews_match_deliveries_whichever_arrives_first(spark):
    """Made-up rows in two arrivals; the job is stopped between them and started again."""
    folder = fresh("review-matches")
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    order = "order_id string, order_delivered_customer_date string"
    review = "review_id string, order_id string, review_score string, review_creation_date string"
    arrivals = [
        ([("a", "2023-01-02 10:00:00"), ("a", "2023-01-02 10:00:00"), ("b", "2023-01-03 09:00:00"), ("e", "N/A"), (None, "2023-01-03 09:00:00")],
         [("r1", "a", "5", "2023-01-02 00:00:00"), ("r2", "c", "4", "2023-01-05 00:00:00"), ("r9", None, "1", "2023-01-03 00:00:00")]),
        ([("c", "2023-01-04 23:00:00"), ("a", "2023-01-02 10:00:00"), ("a", "2023-01-05 08:00:00"), ("d", "2023-01-06 00:00:00")],
         [("r1", "a", "5", "2023-01-02 00:00:00"), ("r1", "b", "n/a", "2023-02-02 00:00:00"), ("r3", "b", "1", "2023-02-03 00:00:00"),
          ("r4", "d", None, "2023-01-05 00:00:00"), ("r5", "a", "2", "2023-01-06 00:00:00"), ("r6", "e", "2", "2023-01-06 00:00:00")]),
    ]

    def stream(table):
        return spark.readStream.schema(RAW_SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(os.path.join(folder, table))

    for i, (orders, reviews) in enumerate(arrivals):
        for table, arrived, schema in (("purchase_orders", orders, order), ("order_reviews", reviews, review)):
            land(spark.createDataFrame(arrived, schema), os.path.join(folder, table), i)
        streams.stream_reviews_after_delivery(stream("purchase_orders"), stream("order_reviews"), out, ckpt)
    streams.stream_reviews_after_delivery(stream("purchase_orders"), stream("order_reviews"), out, ckpt)
    found = sorted((r.review_id, r.order_id, r.delivered_on.day, r.days_to_review, r.review_score) for r in spark.read.parquet(out).collect())
    assert found == [("r1", "a", 2, 0, "5"), ("r1", "b", 3, 30, "n/a"), ("r2", "c", 4, 1, "4"),
                     ("r5", "a", 2, 4, "2"), ("r5", "a", 5, 1, "2")]
