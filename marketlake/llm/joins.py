"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins rows to groups that were aggregated by the same keys.

    Spark would reuse the groups' partitioning and send all rows of a key to one
    task. Joining on the keys as one value makes it shuffle both sides for the
    join itself, and adaptive execution can then split a key with many rows.
    """
    together = F.struct(*keys)
    groups = groups.withColumn("_keys", together).drop(*keys)
    return rows.withColumn("_keys", together).join(groups, "_keys", how).drop("_keys")
