"""Lake family: the wide daily table built from the order fact.

Every order status counts and nothing is rounded. Ratios are exact sums cast
to double and divided. All aggregates are keyed by day (or customer and day),
so Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import (
    day_of,
    days_late,
    lenient_score,
    ratio_or_null,
    ratio_or_zero,
)
from marketlake.functions.joins import look_up


def lake_daily_orders(fact_orders: DataFrame) -> DataFrame:
    """Per purchase day (NULL day included): orders, payment GMV, buyers, on-time, AOV.

    ``gmv`` is the exact sum of ``payment_total`` over the day's fact rows (a
    repeated order row adds its payments again) and NULL when no row has one;
    ``aov`` is ``gmv / orders`` and NULL with it.
    """
    return (
        fact_orders.groupBy("purchase_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_total").alias("gmv"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.avg("delivered_on_time").alias("on_time_pct"),
        )
        .withColumn("aov", ratio_or_null("gmv", "orders"))
    )


def lake_daily_reviews(reviews: DataFrame) -> DataFrame:
    """Mean numeric review score per creation day (NULL day included).

    Scores are read leniently (``'5.0'`` is 5, ``' 4'`` is 4); text that is
    not a number is ignored, and a day with no numeric score gets NULL.
    """
    return reviews.groupBy(day_of("review_creation_date").alias("review_day")).agg(
        F.avg(lenient_score("review_score")).alias("avg_review")
    )


def lake_repeat_customers(fact_orders: DataFrame, buyer: str = "customer_id") -> DataFrame:
    """Per purchase day: buyers whose running order-row count reaches 2.

    Rows are first counted per (buyer, day), which bounds every buyer's
    window partition by its number of distinct days, however many orders a
    hot account places. All NULL buyers form one buyer and the NULL date sorts
    first in each buyer's history. ``buyer`` names the column that identifies
    a buyer (the account by default).
    """
    per_day = fact_orders.groupBy(buyer, "purchase_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    history = (
        Window.partitionBy(buyer)
        .orderBy(F.asc_nulls_first("purchase_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_day.withColumn("running", F.sum("n").over(history))
        .groupBy("purchase_date")
        .agg(F.count_if(F.col("running") >= 2).alias("repeat_customers"))
    )


def daily_marketplace_metrics(
    fact_orders: DataFrame, reviews: DataFrame, dated_orders: DataFrame | None = None
) -> DataFrame:
    """The lake's wide daily table: sales, delivery, reviews and repeat purchases.

    Days come from the orders; reviews of days without orders are dropped. A
    NULL purchase day matches no review day. Missing ``avg_review``,
    ``repeat_customers`` and ``repeat_purchase_pct`` become 0. The NULL
    customer counts among repeats but not among active customers, so
    ``repeat_purchase_pct`` may exceed 1. ``dated_orders`` may give the same order
    rows without payments, for the part that needs none.
    """
    daily = lake_daily_orders(fact_orders)
    rev = lake_daily_reviews(reviews).where(F.col("review_day").isNotNull())
    rep = lake_repeat_customers(fact_orders if dated_orders is None else dated_orders)
    joined = (
        daily.join(rev, daily["purchase_date"] == rev["review_day"], "left")
        .drop("review_day")
        .join(rep, daily["purchase_date"].eqNullSafe(rep["purchase_date"]), "left")
        .drop(rep["purchase_date"])
    )
    return joined.select(
        "purchase_date",
        "orders",
        "gmv",
        "active_customers",
        "on_time_pct",
        "aov",
        F.coalesce("avg_review", F.lit(0.0)).alias("avg_review"),
        F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        F.coalesce(
            ratio_or_zero("repeat_customers", "active_customers"), F.lit(0.0)
        ).alias("repeat_purchase_pct"),
    )


def on_time_among_delivered(fact_orders: DataFrame) -> DataFrame:
    """On-time share per purchase day over delivered orders only.

    ``delivered_orders`` counts fact rows with a delivery time (repeats
    included); the share is NULL on a day with none.
    """
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return fact_orders.groupBy("purchase_date").agg(
        F.count_if(delivered).alias("delivered_orders"),
        F.avg(F.when(delivered, F.col("delivered_on_time"))).alias(
            "on_time_among_delivered"
        ),
    )


def monthly_sales(fact_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar-month rollup of lake sales through the date dimension.

    Distinct orders and buyers are counted over the month, not summed from
    days. The fact is grouped by month first; only months meet the date dimension.
    """
    first = F.trunc("purchase_date", "MM")
    months = dates.select(F.trunc("date", "MM").alias("first"), "year", "month").distinct()
    return (
        fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy(first.alias("first"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_total").alias("gmv"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
        .join(months, "first")
        .withColumn("aov", ratio_or_null("gmv", "orders"))
        .select("year", "month", "orders", "gmv", "active_customers", "aov")
    )


def category_daily_sales(
    fact_orders: DataFrame, fact_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Daily item sales per product category (NULL category included).

    Items are first reduced to one row per (order, category), so the join with
    the order fact is many-to-one on ``order_id`` and a hot order cannot fan
    out. Each fact row of a day then stands for ``n`` pairs with those items.
    """
    cats = products.select("product_id", "category")
    per_order_cat = (
        fact_items.select("order_id", "product_id", "price", "freight_value")
        .join(cats, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
        )
    )
    fact_days = (
        fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy("order_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    pairs = fact_days.join(per_order_cat, "order_id")
    return pairs.groupBy("purchase_date", "category").agg(
        F.sum(F.col("copies") * F.col("n")).alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("copies") * F.col("price")).cast("decimal(28,2)").alias("gmv"),
        F.sum(F.col("copies") * F.col("freight")).cast("decimal(28,2)").alias("freight"),
    )


def customer_state_daily_orders(
    fact_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Daily orders, buyers and payment GMV per buyer state (NULL state included).

    Orders without a customer have a NULL state.
    """
    states = customers.select("customer_id", "state")
    dated = fact_orders.where(F.col("purchase_date").isNotNull()).select(
        "purchase_date", "order_id", "customer_id", "payment_total"
    )
    return (
        look_up(dated, states, "customer_id", spread_by="order_id")
        .groupBy("purchase_date", "state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("payment_total").alias("gmv"),
        )
    )


def family_reconciliation(
    lake_daily: DataFrame, serving_sales: DataFrame, snapshot_sales: DataFrame
) -> DataFrame:
    """Daily orders and GMV of the three families side by side, per date.

    Inputs are the three daily sales tables (lake, serving, snapshot); values
    are copied, and a family without a row for a date shows NULL. Each input
    holds one row per day and is read once.
    """
    lk = lake_daily.where(F.col("purchase_date").isNotNull()).select(
        F.col("purchase_date").alias("date"),
        F.col("orders").alias("lake_orders"),
        F.col("gmv").alias("lake_gmv"),
    )
    sv = serving_sales.select(
        F.col("date_key").alias("date"),
        F.col("orders").alias("serving_orders"),
        F.col("gmv").alias("serving_gmv"),
    )
    sn = snapshot_sales.where(F.col("date").isNotNull()).select(
        "date",
        F.col("orders_cnt").alias("snapshot_orders"),
        F.col("gmv").alias("snapshot_gmv"),
    )
    values = [
        "lake_orders", "lake_gmv", "serving_orders", "serving_gmv", "snapshot_orders", "snapshot_gmv",
    ]
    side_by_side = lk.unionByName(sv, allowMissingColumns=True).unionByName(sn, allowMissingColumns=True)
    return side_by_side.groupBy("date").agg(*(F.max(c).alias(c) for c in values))


def payment_mix_daily(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase day and payment type: payment rows, orders, value, instalments.

    Payments are dated by their order's purchase day (an order sent twice is
    one order); payments of unknown orders or undated orders are left out.
    Each (order, day) pair is unique before the join, so the join never
    multiplies payment rows.
    """
    order_days = (
        orders.select("order_id", day_of("order_purchase_timestamp").alias("purchase_date"))
        .where(F.col("purchase_date").isNotNull())
        .distinct()
    )
    return (
        payments.join(order_days, "order_id")
        .groupBy("purchase_date", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").alias("value"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )


def seller_state_daily_sales(
    fact_orders: DataFrame, fact_items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Daily item sales per seller state (NULL for unknown or missing sellers).

    Each dated fact row pairs with every item row of its order, as in the
    serving sales. Items are reduced per (order, state) and fact rows per
    (order, day) first, so their join is on unique keys. The join with the
    sellers has one row per order of a seller; adaptive execution splits a
    seller with very many.
    """
    states = sellers.select("seller_id", F.col("state").alias("seller_state"))
    items = fact_items.select("order_id", "seller_id", "price")
    per_order_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")
    )
    per_order_state = (
        look_up(per_order_seller, states, "seller_id", spread_by="order_id")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("n").alias("n"), F.sum("price").alias("price"))
    )
    copies = (
        fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy("order_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        copies.join(per_order_state, "order_id")
        .groupBy("purchase_date", "seller_state")
        .agg(
            F.sum(F.col("copies") * F.col("n")).alias("items"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("copies") * F.col("price")).cast("decimal(28,2)").alias("gmv"),
        )
    )


def delivery_by_buyer_state(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery performance per buyer state over all delivered order rows.

    A row is delivered when it has a delivery time; ``on_time_rate`` is the
    mean lake on-time flag over those rows, ``avg_days_late`` the mean whole
    days past the estimated date (0 when early or without an estimate) and
    ``late_orders`` the rows delivered on a later date than estimated. The
    state is the buyer's (NULL when unknown).
    """
    delivered = fact_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        "customer_id",
        "delivered_on_time",
        F.coalesce(
            days_late("order_delivered_customer_date", "order_estimated_delivery_date"),
            F.lit(0),
        ).alias("lag"),
    )
    states = customers.select("customer_id", "state")
    return (
        look_up(delivered, states, "customer_id", spread_by="order_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("delivered_on_time").alias("on_time_rate"),
            F.avg("lag").alias("avg_days_late"),
            F.count_if(F.col("lag") > 0).alias("late_orders"),
        )
    )


def seller_delivery_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered order rows, on-time share and mean days late per seller.

    A delivered row counts once for each seller of its order (NULL is one),
    however many items that seller has in it. On time means delivered on or before
    the estimated date; without an estimate a row is not on time and 0 days late.
    Order rows are summed per order first, so the join is on unique order ids.
    """
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    per_order = (
        orders.where(F.col(delivered).isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(day_of(delivered) <= day_of(estimated)).alias("on_time"),
            F.sum(F.coalesce(days_late(delivered, estimated), F.lit(0))).alias("lag"),
        )
    )
    sellers = items.select("order_id", "seller_id").distinct()
    return (
        sellers.join(per_order, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("n").alias("delivered_orders"),
            (F.sum("on_time") / F.sum("n")).alias("on_time_rate"),
            (F.sum("lag") / F.sum("n")).alias("avg_delivery_lag_days"),
        )
    )


def cohort_retention(fact_orders: DataFrame, buyer: str = "customer_id") -> DataFrame:
    """Monthly cohorts: the share of each first-purchase month's buyers active later.

    A buyer's cohort is the month of its first dated purchase; for every
    later month with a purchase, ``months_since`` counts whole months from the
    cohort. ``buyers`` are the cohort's buyers active that month and
    ``retention`` their share of the cohort (1 at ``months_since`` 0). Rows
    without a buyer are left out. Both windows run over at most one row per
    buyer and month (or per cohort and offset), whatever the order volume.
    """
    months = (
        fact_orders.where(F.col("purchase_date").isNotNull() & F.col(buyer).isNotNull())
        .select(buyer, F.trunc("purchase_date", "MM").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(buyer)))
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
    )
    counts = months.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def review_answer_times(reviews: DataFrame) -> DataFrame:
    """Per review creation day: reviews, answered reviews and days to answer.

    ``avg_days_to_answer`` and ``max_days_to_answer`` measure the time from
    the creation to the answer timestamp in days (fractions kept) over the
    reviews that have both; reviews without a creation day are left out.
    """
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    seconds = F.unix_timestamp(answered) - F.unix_timestamp(created)
    days = F.when(answered.isNotNull(), seconds / F.lit(86400.0))
    return (
        reviews.where(created.isNotNull())
        .groupBy(day_of("review_creation_date").alias("review_day"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(days).alias("answered"),
            F.avg(days).alias("avg_days_to_answer"),
            F.max(days).alias("max_days_to_answer"),
        )
    )
