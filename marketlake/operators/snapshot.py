"""Snapshot family: whole-history daily tables over silver, with rounded ratios.

Money is summed as exact decimals and every ratio is divided in decimals
before rounding halves away from zero, so the stored figures do not depend on
floating-point summation order. Results are sorted by date, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import (
    BOOKED_STATUSES,
    SCORE_DECIMAL,
    day_of,
    days_late,
    exact_ratio,
    exact_score,
)


def booked(orders: DataFrame, statuses=BOOKED_STATUSES) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (case and spaces matter)."""
    return orders.where(F.col("order_status").isin(list(statuses)))


def snapshot_daily_sales(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    statuses=BOOKED_STATUSES,
) -> DataFrame:
    """Booked orders per purchase day: orders, item quantity, payment GMV, AOV.

    Items and payments are counted and summed per order before joining, so
    the join never multiplies items by payments. A repeated order row adds its
    quantity and payments again; ``aov`` is rounded to cents.
    """
    qty = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("qty"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    rows = (
        booked(orders, statuses)
        .select("order_id", day_of("order_purchase_timestamp").alias("date"))
        .join(qty, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    agg = rows.groupBy("date").agg(
        F.count_distinct("order_id").alias("orders_cnt"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("items_qty"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
    )
    return agg.select(
        "date",
        F.col("orders_cnt").cast("int"),
        F.col("items_qty").cast("int"),
        F.col("gmv").cast("decimal(18,2)"),
        exact_ratio(F.col("gmv"), F.col("orders_cnt"), 2, 18, "decimal(28,2)").alias("aov"),
    ).orderBy(F.asc_nulls_last("date"))


def snapshot_daily_customer(
    orders: DataFrame, statuses=BOOKED_STATUSES, buyer: str = "customer_id"
) -> DataFrame:
    """Booked buyers per purchase day: new (first booked day), repeat (earlier first day).

    Only booked rows with a buyer count (``buyer`` names the identifying
    column, the account by default). The first day is the earliest non-NULL
    day, so on the NULL date nobody is new or repeat. The window is over
    distinct (buyer, day) pairs: at most one row per day per buyer.
    """
    pairs = (
        booked(orders, statuses)
        .where(F.col(buyer).isNotNull())
        .select(buyer, day_of("order_purchase_timestamp").alias("date"))
        .distinct()
        .withColumn("first", F.min("date").over(Window.partitionBy(buyer)))
    )
    agg = pairs.groupBy("date").agg(
        F.count_if(F.col("date") == F.col("first")).alias("new_customers"),
        F.count_if(F.col("date") > F.col("first")).alias("repeat_customers"),
        F.count(F.lit(1)).alias("customers"),
    )
    return agg.select(
        "date",
        F.col("new_customers").cast("int"),
        F.col("repeat_customers").cast("int"),
        F.coalesce(
            exact_ratio(F.col("repeat_customers"), F.col("customers"), 4, 10),
            F.lit(0).cast("decimal(10,4)"),
        ).alias("repeat_rate"),
    ).orderBy(F.asc_nulls_last("date"))


def snapshot_delivery_kpis(orders: DataFrame) -> DataFrame:
    """Delivered orders (any status) per delivery day: on-time rate, mean lag, count.

    Dates are compared, so a delivery later on the estimated day is on time; a
    missing estimate is not on time and adds a lag of 0.
    """
    d = day_of("order_delivered_customer_date")
    e = day_of("order_estimated_delivery_date")
    rows = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        d.alias("date"),
        (e.isNotNull() & (d <= e)).alias("on_time"),
        F.coalesce(
            days_late("order_delivered_customer_date", "order_estimated_delivery_date"),
            F.lit(0),
        ).alias("lag"),
    )
    agg = rows.groupBy("date").agg(
        F.count_if("on_time").alias("on_time"),
        F.sum("lag").alias("lag"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "date",
        exact_ratio(F.col("on_time"), F.col("n"), 4, 10).alias("on_time_rate"),
        exact_ratio(F.col("lag"), F.col("n"), 4, 10).alias("avg_delivery_lag_days"),
        F.col("n").cast("int").alias("delivered_orders"),
    ).orderBy(F.asc_nulls_last("date"))


def snapshot_review_kpis(reviews: DataFrame) -> DataFrame:
    """Reviews with a numeric score per review day (creation, else answer day).

    Scores are read after trimming; rows without a number are
    dropped. The mean is exact, then rounded to 3 places.
    """
    rows = reviews.select(
        F.coalesce(
            day_of("review_creation_date"), day_of("review_answer_timestamp")
        ).alias("date"),
        exact_score("review_score").alias("score"),
    ).where(F.col("score").isNotNull())
    return review_kpis_from_sums(
        rows.groupBy("date").agg(
            F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n")
        )
    ).orderBy(F.asc_nulls_last("date"))


def review_kpis_from_sums(sums: DataFrame) -> DataFrame:
    """``(date, score_sum, n)`` -> ``(date, avg_review_score, n_reviews)``."""
    return sums.select(
        "date",
        exact_ratio(F.col("score_sum"), F.col("n"), 3, 10, SCORE_DECIMAL).alias(
            "avg_review_score"
        ),
        F.col("n").cast("int").alias("n_reviews"),
    )
