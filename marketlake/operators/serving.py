"""Serving family: keyed daily tables, computed for a requested set of days.

``days`` is a one-column DataFrame of dates (``date_key``), or None for
every purchase day of the facts. Each metric is computed for all requested
days in one set-based job and then left-joined *from* ``days``, so a
requested day without input still gets its row of zeros or NULLs where the
definition asks for one. With ``days=None`` the facts define the days, so
neither the restriction nor the left join (nor a second scan of the orders
to list the days) is needed.

Scale notes:

* Items and reviews are reduced per order (or per order and seller) before
  they meet the order fact, so no join multiplies rows and no single order id
  can create a skewed task. "Pairs" and "triples" of the definitions are
  recovered arithmetically: ``copies x items``.
* ``days`` is restricted with a left-semi join; Spark broadcasts it when its
  measured size is small (a date range is), otherwise it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import (
    day_of,
    days_late,
    ratio_or_zero,
    strict_score,
)
from marketlake.functions.joins import look_up


def purchase_days(fact_orders: DataFrame) -> DataFrame:
    """All distinct non-NULL purchase dates, as the default ``days``."""
    return (
        fact_orders.select(F.col("purchase_date").alias("date_key"))
        .where(F.col("date_key").isNotNull())
        .distinct()
    )


def days_frame(spark: SparkSession, days) -> DataFrame:
    """Turn a list of dates (or date strings) into a ``date_key`` frame.

    Spark sees from its plan that it is small, so joins with it don't shuffle
    the other side by day.
    """
    listed = F.array(*[F.lit(str(d)) for d in days]).cast("array<date>")
    return spark.range(1).select(F.explode(listed).alias("date_key"))


def _facts_on_days(fact_orders: DataFrame, days: DataFrame | None) -> DataFrame:
    fo = fact_orders.where(F.col("purchase_date").isNotNull()).withColumnRenamed(
        "purchase_date", "date_key"
    )
    return fo if days is None else fo.join(days, "date_key", "left_semi")


def _from_days(days: DataFrame | None, agg: DataFrame) -> DataFrame:
    """Every requested day with its aggregate (the aggregate alone for all days)."""
    return agg if days is None else days.join(agg, "date_key", "left")


def _order_copies(fact_orders: DataFrame, days: DataFrame | None) -> DataFrame:
    """Fact rows per (order, day): how many times each order row was sent."""
    return (
        _facts_on_days(fact_orders, days)
        .groupBy("order_id", "date_key")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _of_orders(rows: DataFrame, copies: DataFrame, days: DataFrame | None) -> DataFrame:
    """The rows of these orders; all rows when no days are requested."""
    return rows if days is None else rows.join(copies.select("order_id"), "order_id", "left_semi")


def serving_daily_sales(
    fact_orders: DataFrame, fact_items: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Per requested day with orders: orders, item pairs, item GMV, freight, AOV.

    Each fact row pairs with every item row of its order, so a repeated order
    row counts its items again; orders without items still count as orders.
    The item rows' own date is not used.
    """
    copies = _order_copies(fact_orders, days)
    items = _of_orders(fact_items, copies, days).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    per_order = copies.join(items, "order_id", "left")
    c = F.col("copies")
    agg = per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(c * F.col("n")), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum(c * F.col("price")), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
        F.coalesce(F.sum(c * F.col("freight")), F.lit(0)).cast("decimal(28,2)").alias(
            "freight"
        ),
    )
    return agg.withColumn("aov", ratio_or_zero("gmv", "orders")).select(
        "date_key", "orders", "items", "gmv", "freight", "aov"
    )


def serving_delivery_kpis(fact_orders: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per requested day: on-time rate, mean whole days late, late order count.

    Lag is 0 when either date is missing, so undelivered orders pull the mean
    down; a delivery later on the estimated date is neither on time nor late.
    A requested day without orders gives ``(0, NULL, NULL)``.
    """
    lag = F.coalesce(
        days_late("order_delivered_customer_date", "order_estimated_delivery_date"),
        F.lit(0),
    )
    agg = (
        _facts_on_days(fact_orders, days)
        .withColumn("lag", lag)
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("delivered_on_time") == 1).alias("on_time"),
            F.avg("lag").alias("avg_delivery_lag_days"),
            F.count_if(F.col("lag") > 0).alias("late_orders"),
        )
    )
    return _from_days(days, agg).select(
        "date_key",
        F.coalesce(ratio_or_zero("on_time", "n"), F.lit(0.0)).alias("on_time_rate"),
        F.col("avg_delivery_lag_days").cast("double"),
        F.col("late_orders").cast("long"),
    )


def serving_review_kpis(reviews: DataFrame, days: DataFrame) -> DataFrame:
    """Per requested day: mean strict score, reviews created, five-star share.

    Only text made of digits and dots counts as a score; exactly ``'5'`` is a
    five-star. A day without reviews gives ``(0, 0, 0)``.
    """
    score = strict_score("review_score")
    agg = (
        reviews.withColumn("date_key", day_of("review_creation_date"))
        .where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            F.avg(score).alias("avg_score"),
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("review_score") == "5").alias("five"),
        )
    )
    return days.join(agg, "date_key", "left").select(
        "date_key",
        F.coalesce("avg_score", F.lit(0.0)).alias("avg_review_score"),
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce(ratio_or_zero("five", "n_reviews"), F.lit(0.0)).alias("pct_5_star"),
    )


def buyer_day_ranks(buyer_days: DataFrame, buyer: str) -> DataFrame:
    """Distinct (buyer, day) pairs marked new (first day) or repeat (later day).

    A pair's rank among the buyer's distinct days is 1 exactly on the first
    day, so a per-buyer minimum replaces a running count. The window partition
    of a buyer holds at most one row per day, however many orders it places.
    """
    first = F.min("date_key").over(Window.partitionBy(buyer))
    return (
        buyer_days.select(buyer, "date_key")
        .distinct()
        .withColumn("is_new", F.col("date_key") == first)
    )


def buyer_day_ranks_on(dated: DataFrame, buyer: str, days: DataFrame) -> DataFrame:
    """As :func:`buyer_day_ranks`, for the pairs on ``days`` only.

    A buyer is new on a day exactly when no earlier purchase day exists, so
    only the buyers active on the requested days need their history: their
    first day is a partially aggregated ``min`` over their rows, found by a
    semi-join on those buyers (NULL-safe, the NULL buyer being one buyer).
    Nobody else's history is shuffled, which keeps a one-day refresh small.
    """
    pairs = dated.join(days, "date_key", "left_semi").distinct()
    active = pairs.select(buyer).distinct()
    first = (
        dated.join(active, dated[buyer].eqNullSafe(active[buyer]), "left_semi")
        .groupBy(buyer)
        .agg(F.min("date_key").alias("first_day"))
    )
    joined = pairs.join(first, pairs[buyer].eqNullSafe(first[buyer]))
    return joined.select(
        pairs[buyer], "date_key", (F.col("date_key") == F.col("first_day")).alias("is_new")
    )


def _daily_new_and_repeat(ranked: DataFrame, buyer: str, days: DataFrame | None) -> DataFrame:
    agg = ranked.groupBy("date_key").agg(
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("repeat_customers"),
        F.count(buyer).alias("buyers"),
    )
    return _from_days(days, agg).select(
        "date_key",
        "new_customers",
        "repeat_customers",
        F.coalesce(ratio_or_zero("repeat_customers", "buyers"), F.lit(0.0)).alias(
            "repeat_rate"
        ),
    )


def serving_daily_customer(
    fact_orders: DataFrame, days: DataFrame | None = None, buyer: str = "customer_id"
) -> DataFrame:
    """Per requested day: new buyers (first purchase day) and repeat buyers.

    History before each day counts, so the rank is computed over all dated
    orders and only then restricted to ``days``. All NULL buyers form one
    buyer that counts as new or repeat but not in the rate's divisor. A
    requested day without orders gives ``(NULL, NULL, 0)``.
    """
    dated = fact_orders.where(F.col("purchase_date").isNotNull()).select(
        F.col(buyer), F.col("purchase_date").alias("date_key")
    )
    if days is None:
        ranked = buyer_day_ranks(dated, buyer)
    else:
        ranked = buyer_day_ranks_on(dated, buyer, days)
    return _daily_new_and_repeat(ranked, buyer, days)


def person_daily_customer(
    fact_orders: DataFrame, customers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """As :func:`serving_daily_customer`, but a buyer is a person, not an account.

    The person is ``customer_unique_id`` of the order's customer; an order
    without a known customer has a NULL person.
    """
    dated = fact_orders.where(F.col("purchase_date").isNotNull()).select(
        "customer_id", F.col("purchase_date").alias("date_key")
    )
    # One row per (account, day) before the lookup keeps the join small.
    acct_days = dated.distinct()
    persons = customers.select("customer_id", "customer_unique_id")
    person_days = look_up(acct_days, persons, "customer_id", spread_by="date_key").select(
        "customer_unique_id", "date_key"
    )
    if days is None:
        ranked = buyer_day_ranks(person_days, "customer_unique_id")
    else:
        ranked = buyer_day_ranks_on(person_days, "customer_unique_id", days)
    return _daily_new_and_repeat(ranked, "customer_unique_id", days)


def seller_item_review_parts(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame | None,
    days: DataFrame | None,
) -> DataFrame:
    """Per (order, day, seller): item pairs, price and review-score weights.

    ``copies`` order rows x ``n`` items of the seller give the pairs; each of
    the order's valid review scores weighs once per pair (the triples of the
    definition). Everything is reduced per order first, so joins are on unique
    keys and a hot order or seller never forms a single large join group.
    """
    copies = _order_copies(fact_orders, days)
    seller_items = _of_orders(fact_items, copies, days).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")
    )
    parts = copies.join(seller_items, "order_id")
    if reviews is not None:
        score = strict_score("review_score")
        per_order_reviews = _of_orders(reviews, copies, days).groupBy("order_id").agg(
            F.sum(score).alias("score_sum"), F.count(score).alias("score_n")
        )
        parts = parts.join(per_order_reviews, "order_id", "left")
    else:
        parts = parts.withColumns(
            {"score_sum": F.lit(None).cast("double"), "score_n": F.lit(None).cast("long")}
        )
    w = F.col("copies") * F.col("n")
    return parts.select(
        "order_id",
        "date_key",
        "seller_id",
        w.alias("pairs"),
        (F.col("copies") * F.col("price")).alias("gmv"),
        (F.col("score_sum") * w).alias("weighted_score"),
        (F.col("score_n") * w).alias("weighted_n"),
    )


def serving_seller_kpis(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame | None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Per requested day and seller (NULL seller included): orders, GMV, AOV, score.

    The score is the mean over (review, order row, item) triples of valid
    scores, so a review weighs once per item the seller has in the order; 0
    when there is none (also when ``reviews`` is None).
    """
    parts = seller_item_review_parts(fact_orders, fact_items, reviews, days)
    agg = parts.groupBy("date_key", "seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("weighted_score").alias("ws"),
        F.sum("weighted_n").alias("wn"),
    )
    return agg.select(
        "date_key",
        "seller_id",
        "orders",
        "gmv",
        ratio_or_zero("gmv", "orders").alias("aov"),
        F.coalesce(ratio_or_zero("ws", "wn"), F.lit(0.0)).alias("avg_review_score"),
    )


def seller_scorecard(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame | None,
    sellers: DataFrame,
) -> DataFrame:
    """All-time per-seller totals over every dated order, with the seller's state."""
    parts = seller_item_review_parts(fact_orders, fact_items, reviews, None)
    # An order with rows on several days is still one order of the seller.
    per_order = parts.groupBy("seller_id", "order_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("gmv").alias("gmv"),
        F.sum("weighted_score").alias("ws"),
        F.sum("weighted_n").alias("wn"),
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
    )
    agg = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pairs").alias("items"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("ws").alias("ws"),
        F.sum("wn").alias("wn"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    st = sellers.select("seller_id", "state")
    return agg.join(st, "seller_id", "left").select(
        "seller_id",
        "orders",
        "items",
        "gmv",
        ratio_or_zero("gmv", "orders").alias("aov"),
        F.coalesce(ratio_or_zero("ws", "wn"), F.lit(0.0)).alias("avg_review_score"),
        "first_day",
        "last_day",
        "state",
    )
