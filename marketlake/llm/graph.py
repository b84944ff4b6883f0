"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import workspace

#: Links that one task handles; fewer tasks write fewer small files in each round.
TASK_LINKS = 500_000


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for each node of ``links``: the least node it can reach.

    Each round links every node's larger neighbours to the least node around
    it, then its smaller ones, which halves long chains and keeps the number of
    links from growing. The links of a round are checkpointed. Neighbours are
    only counted and compared, never gathered, so a node may have any number
    of them. Nodes without a link have no row; NULL ends are ignored.
    """
    spark = links.sparkSession
    least_tasks = spark.sparkContext.defaultParallelism
    workspace(spark)
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(f"{a} IS NOT NULL AND {b} IS NOT NULL AND high > low").distinct().checkpoint())
    state = _state(links)
    while state[0]:
        tasks = max(least_tasks, state[0] // TASK_LINKS)
        links = links.coalesce(tasks)
        for larger in (True, False):
            links = _to_least(links, larger).coalesce(tasks)
        links = links.distinct().coalesce(tasks).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the least node around it."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        around = around.union(links.select("low", "high"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if larger:
        return moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return (moved.where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
            .union(least.select("node", "least")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
