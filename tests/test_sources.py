"""Raw sources: CSV exports load into the same silver tables as Parquet ones."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.plans import jobs
from marketlake.schemas import RAW_SCHEMAS, SOURCE_TABLES
from marketlake.sources.csv import csv_write
from marketlake.sources.raw import UNREAD, apply_declared_types, read_source
from marketlake.sources.tables import parquet_overwrite


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_exports_ingest_like_parquet(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-csv-ingest-")
    raw_csv = os.path.join(folder, "raw")
    for t in SOURCE_TABLES:
        df = read_source(spark, odd, t)
        if t == "customers":
            df = df.withColumn("loyalty_tier", F.lit("gold"))  # an extra column
        csv_write(df, os.path.join(raw_csv, f"{t}.csv"))
    from_csv = os.path.join(folder, "silver_csv")
    from_parquet = os.path.join(folder, "silver_parquet")
    report = dict(tuple(r) for r in jobs.silver_ingest(spark, raw_csv, from_csv, fmt="csv").collect())
    jobs.silver_ingest(spark, odd, from_parquet)
    for t in SOURCE_TABLES:
        a = spark.read.parquet(os.path.join(from_csv, t))
        b = spark.read.parquet(os.path.join(from_parquet, t))
        if UNREAD in a.columns:
            assert a.where(F.col(UNREAD).isNotNull()).isEmpty(), t
            a = a.drop(UNREAD)
        if t == "customers":
            assert a.columns[-1] == "loyalty_tier"
            a = a.drop("loyalty_tier")
        assert a.schema == b.schema, t
        assert rows(a) == rows(b), t
        assert report[t] == b.count()


def test_comparison_counts_rows_left_over(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-compare-")
    one, other = os.path.join(folder, "one"), os.path.join(folder, "other")
    jobs.silver_ingest(spark, odd, one)
    jobs.silver_ingest(spark, odd, other)
    sellers = spark.read.parquet(os.path.join(one, "sellers"))
    parquet_overwrite(sellers.union(sellers.limit(1)), os.path.join(other, "sellers"))
    got = {r.table_name: (r.rows, r.unmatched) for r in jobs.compare_silver(spark, one, other).collect()}
    assert got == {t: (read_source(spark, odd, t).count(), int(t == "sellers")) for t in SOURCE_TABLES}


def test_texts_that_do_not_fit_their_type_are_kept(spark):
    # Made-up item rows, two of them with values that are no numbers.
    rows = [("a", "1", "9.50"), ("b", "first", "1e"), ("c", None, "")]
    items = spark.createDataFrame(rows, "order_id string, item_seq string, price string")
    typed = apply_declared_types(items, RAW_SCHEMAS["order_items"], keep_unread=True)
    got = {r.order_id: (r.item_seq, r.price, r.unread_values) for r in typed.collect()}
    assert got == {"a": (1, Decimal("9.50"), None), "b": (None, None, {"item_seq": "first", "price": "1e"}),
                   "c": (None, None, {"price": ""})}


def test_rounded_decimals_are_kept(spark):
    items = spark.createDataFrame([("a", "9.505"), ("b", "9.500"), ("c", "7")], "order_id string, price string")
    typed = apply_declared_types(items, RAW_SCHEMAS["order_items"], keep_unread=True)
    got = {r.order_id: (r.price, r.unread_values) for r in typed.collect()}
    assert got == {"a": (Decimal("9.51"), {"price": "9.505"}), "b": (Decimal("9.50"), None), "c": (Decimal("7.00"), None)}


def test_line_breaks_in_town_names_survive(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-lines-")
    customers = spark.createDataFrame([("1", "p", "01234", "Porto\r\nAlegre", "RS"), ("2", "q", "01234", None, "RS")],
                                      "customer_id string, customer_unique_id string, zip_prefix string, city string, state string")
    csv_write(customers, os.path.join(folder, "customers.csv"))
    assert rows(read_source(spark, folder, "customers", "csv")) == rows(customers)


def test_a_lone_nul_is_not_written(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-nul-")
    with pytest.raises(Exception, match="title: a lone NUL"):
        csv_write(spark.createDataFrame([("\0",)], "title string"), os.path.join(folder, "reviews.csv"))
    csv_write(spark.createDataFrame([("a\0",)], "title string"), os.path.join(folder, "reviews.csv"))
