"""Gold star schema: dimensions, per-order rollups and the two facts.

Design notes for scale:

* Items and payments are aggregated to one row per ``order_id`` *before* they
  meet the orders, so the fact never fans out (items x payments) and each join
  is many-to-one. Spark's partial aggregation combines rows map-side, so even a
  key holding a large share of the rows ships only one partial row per task.
* Both rollups are keyed by ``order_id`` and combined first (co-partitioned,
  no extra shuffle), so the orders meet them in one join whose two inputs
  are shuffle stages: adaptive execution can split that join when one order
  id is sent many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.expressions import day_of, geokey
from marketlake.schemas import CONFORMED_FACT_ORDERS


def dim_dates(fact_orders: DataFrame) -> DataFrame:
    """One row per observed purchase date (the NULL date too); gaps stay gaps."""
    d = F.col("date")
    return (
        fact_orders.select(F.col("purchase_date").alias("date"))
        .distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.date_format(d, "E").alias("dow"),
        )
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Silver customers, unchanged; extra columns pass through."""
    return customers


def dim_products(products: DataFrame) -> DataFrame:
    """Silver products, unchanged; extra columns pass through."""
    return products


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Silver sellers, unchanged; extra columns pass through."""
    return sellers


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: item rows, distinct sellers, summed price and summed freight."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("items_total"),
        F.sum("freight_value").alias("freight_total"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed payment value and number of payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_total"),
        F.count(F.lit(1)).alias("payment_instruments"),
    )


def on_time_flag(delivered: str = "order_delivered_customer_date",
                 estimated: str = "order_estimated_delivery_date"):
    """1 when delivered at or before the estimated time, else 0 (never NULL)."""
    d, e = F.col(delivered), F.col(estimated)
    return (
        F.when(d.isNotNull() & e.isNotNull() & (d <= e), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def dated_orders(orders: DataFrame) -> DataFrame:
    """Silver order rows with their purchase day and on-time flag.

    All that metrics without items or payments need, so that they read one table.
    """
    return orders.withColumns(
        {"purchase_date": day_of("order_purchase_timestamp"), "delivered_on_time": on_time_flag()}
    )


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Dated order rows with their order's ``payment_total`` (NULL without payments).

    The key is joined as a struct: the payments are then shuffled again for the
    join, which lets adaptive execution split an order id that is sent very often.
    """
    key = F.struct("order_id").alias("order_key")
    paid = order_payment_rollup(payments).select(key, "payment_total")
    return dated_orders(orders).select("*", key).join(paid, "order_key", "left").drop("order_key")


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Order fact: silver order rows plus rollups, purchase date and on-time flag.

    One row per order row, repeats included (a repeated row carries its order's
    rollups again); an order without items or payments keeps NULL rollups.
    """
    # Both rollups are keyed and partitioned by order_id, so combining them
    # costs no extra shuffle; the combined rollup (one narrow row per order)
    # is then shuffled for the single join with the orders. That join of two
    # shuffle stages is the shape adaptive execution can split when one order
    # id is sent many times: the hot key's rows spread over several tasks.
    rollups = order_item_rollup(items).join(order_payment_rollup(payments), "order_id", "full")
    return dated_orders(orders.join(rollups, "order_id", "left"))


def fact_order_items(items: DataFrame) -> DataFrame:
    """Item fact: item rows plus ``purchase_date``, the shipping-limit day.

    The name is kept for compatibility; queries that need the order's own
    purchase day join ``fact_orders`` and use its date instead.
    """
    return items.withColumn("purchase_date", day_of("shipping_limit_date"))


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Distinct (zip prefix, city, state) triples as stored, with a stable key."""
    return (
        geolocation.select("zip_prefix", "city", "state")
        .distinct()
        .withColumn("geokey", geokey("zip_prefix", "city", "state"))
    )


def with_geokey(df: DataFrame) -> DataFrame:
    """Attach the geography key of each row's own (zip prefix, city, state)."""
    return df.withColumn("geokey", geokey("zip_prefix", "city", "state"))


def key_violations(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values that are NULL in some part or occur on more than one row.

    Returns the key columns plus ``rows``. Counting is a partially aggregated
    group-by, so a hot key costs one partial row per task, not a skewed task.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(any_null | (F.col("rows") > 1))
    )


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast to a declared shape, in its column order.

    Casts use ANSI semantics, so a value that does not fit the narrower type
    fails the job instead of silently changing.
    """
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def conformed_fact_orders(fact: DataFrame) -> DataFrame:
    """The order fact in its nine-column warehouse shape."""
    return conform_schema(fact, CONFORMED_FACT_ORDERS)
