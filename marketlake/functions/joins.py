"""Joins that stay even when many rows lack the key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, found by ``key``; NULL where there is none.

    Rows without a key match nothing. They are dealt out by ``spread_by``
    instead of the key, so they don't meet in one task, and both inputs are read
    only once.
    """
    spread = F.concat(F.lit("no key "), F.coalesce(F.col(spread_by).cast("string"), F.lit("")))
    found = table.withColumnRenamed(key, "_found")
    placed = rows.withColumn("_key", F.coalesce(F.col(key), spread))
    match = (F.col("_key") == F.col("_found")) & F.col(key).isNotNull()
    return placed.join(found, match, "left").drop("_key", "_found")
