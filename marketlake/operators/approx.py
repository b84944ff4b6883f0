"""Approximate aggregates for dashboards over very large order tables.

Distinct counts use Spark's built-in DataSketches HLL sketch
(``hll_sketch_agg``): it keeps an exact list of hashed coupons while a group
is small and turns into a fixed-size HLL array (2^lgK registers) once it is
large, so small days are counted exactly and large ones within about
1.04 / sqrt(2^lgK). (Spark's ``approx_count_distinct`` has no exact small
mode, and a collision can turn 5 buyers into 4, a 20% error.) The median
uses Spark's quantile sketch (``percentile_approx``). All are mergeable
partial aggregates: each task builds small sketches and only sketches are
shuffled, so a day or region holding a third of all rows costs no more than
any other group and nothing is ever collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.joins import look_up
from marketlake.plans.model import Model
from marketlake.session import workspace

# Sketch size of the distinct counts: 2^14 registers give a relative standard
# error of about 0.8%, so a 5% bound is six standard errors away.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = DISTINCT_LG_K):
    """Estimated number of distinct non-NULL values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_active_customers(
    fact_orders: DataFrame, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated distinct non-NULL buyers per non-NULL purchase day."""
    return (
        fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(approx_distinct("customer_id", lg_k).alias("approx_active_customers"))
    )


def approx_daily_median_payment(
    fact_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per purchase day: exact count of paid fact rows and their approximate median.

    The median is an actual ``payment_total`` value whose rank is within
    ``n / accuracy`` of the middle rank; repeated order rows count as values.
    """
    paid = fact_orders.where(
        F.col("purchase_date").isNotNull() & F.col("payment_total").isNotNull()
    )
    return paid.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("payment_total", 0.5, accuracy).alias("approx_median"),
    )


def top_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all item rows, with their row counts.

    One scan of the item table: rows are counted per seller with map-side
    partial aggregation (each task ships one small row per seller it saw, so
    a seller with a third of the rows is no hot spot), and the per-seller
    counts (one row per seller, NULL included) are checkpointed to the shared
    checkpoint folder. The total and the threshold are then computed from the
    stored counts, so the large table is read once. The counts are exact,
    which is within any approximation bound and cheaper than tracking
    candidate keys next to a sketch.
    """
    workspace(items.sparkSession)
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(
        F.col("seller_id").isNotNull() & (F.col("n") >= F.lit(min_share) * total)
    ).select("seller_id", F.col("n").cast("double").alias("approx_items"))


def approx_buyers_by_state(
    fact_orders: DataFrame, customers: DataFrame, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated distinct persons with orders, per buyer state (NULL state included).

    The person and state come from the order's customer; orders without a
    known customer have NULL for both.
    """
    people = customers.select("customer_id", "customer_unique_id", "state")
    rows = look_up(fact_orders.select("order_id", "customer_id"), people, "customer_id", spread_by="order_id")
    return rows.groupBy("state").agg(
        approx_distinct("customer_unique_id", lg_k).alias("approx_persons")
    )


def run_approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_active_customers(Model.from_folder(spark, source_dir).dated_orders)


def run_approx_daily_median_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_median_payment(Model.from_folder(spark, source_dir).paid_orders)


def run_approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sellers(Model.from_folder(spark, source_dir).items)


def run_approx_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Model.from_folder(spark, source_dir)
    return approx_buyers_by_state(m.dated_orders, m.customers)
