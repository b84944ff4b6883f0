"""The marketplace model over one set of raw tables, built lazily.

``Model`` turns a source folder (or any mapping of DataFrames) into the
silver tables, the star schema and the facts the metric families read. Every
property is a lazy DataFrame; nothing runs until a caller writes or collects.
"""

from __future__ import annotations

from functools import cached_property
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import silver, star
from marketlake.sources.raw import Sources, source_exists


class SilverTables:
    """Silver tables of one folder (``<silver_dir>/<table>``), by table name."""

    def __init__(self, spark: SparkSession, silver_dir: str):
        self.spark = spark
        self.silver_dir = silver_dir

    def path(self, table: str) -> str:
        return f"{self.silver_dir.rstrip('/')}/{table}"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return source_exists(self.spark, self.path(table))


class Model:
    """Silver and gold DataFrames derived from raw tables."""

    def __init__(self, raw: Mapping[str, DataFrame] | Sources, typed: bool = False):
        """``raw`` maps source names to DataFrames; ``typed`` says they are
        already silver (times parsed), as the silver tables are."""
        self.raw = raw
        self.typed = typed

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        """Raw exports, one ``<table>.<fmt>`` per source, in ``source_dir``."""
        return cls(Sources(spark, source_dir, fmt))

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_dir: str):
        """Silver tables as :func:`~marketlake.plans.jobs.silver_ingest` writes them."""
        return cls(SilverTables(spark, silver_dir), typed=True)

    # silver
    @cached_property
    def orders(self) -> DataFrame:
        raw = self.raw["purchase_orders"]
        return raw if self.typed else silver.silver_orders(raw)

    @cached_property
    def reviews(self) -> DataFrame:
        raw = self.raw["order_reviews"]
        return raw if self.typed else silver.silver_reviews(raw)

    @cached_property
    def items(self) -> DataFrame:
        return self.raw["order_items"]

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw["order_payments"]

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw["customers"]

    @cached_property
    def sellers(self) -> DataFrame:
        return self.raw["sellers"]

    @cached_property
    def products(self) -> DataFrame:
        return self.raw["products"]

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.raw["geolocation"]

    # gold
    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.orders, self.items, self.payments)

    @cached_property
    def dated_orders(self) -> DataFrame:
        return star.dated_orders(self.orders)

    @cached_property
    def paid_orders(self) -> DataFrame:
        return star.paid_orders(self.orders, self.payments)

    @cached_property
    def fact_items(self) -> DataFrame:
        return star.fact_order_items(self.items)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.dated_orders)
