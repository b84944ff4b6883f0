"""Data-quality checks over the raw exports, as one long report table.

Each check counts the rows of one table that break one expectation: times
that do not parse, repeated order ids, missing keys, rows pointing to no
order, scores that are not numbers. Row-level checks of a table are counted
in a single pass (one aggregate with a conditional count per check);
reference checks are anti-joins against the distinct order ids, so a hot id
costs one partially aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.expressions import lenient_score, parse_time
from marketlake.schemas import ORDER_TIME_COLUMNS, REVIEW_TIME_COLUMNS
from marketlake.sources.raw import Sources


def _unparsable(c: str):
    return F.col(c).isNotNull() & parse_time(c).isNull()


def _long(table: str, counts: DataFrame) -> DataFrame:
    """One-row frame of named counts -> ``(table_name, check, rows)`` rows."""
    return counts.unpivot([], counts.columns, "check", "rows").select(
        F.lit(table).alias("table_name"), "check", F.col("rows").cast("long")
    )


def _orphans(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    return df.join(order_ids, "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_order")
    )


def source_quality_report(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Rows breaking each expectation, per raw table and check (zeros included)."""
    order_ids = orders.select("order_id").distinct()
    order_checks = orders.agg(
        *[F.count_if(_unparsable(c)).alias(f"unparsable_{c}") for c in ORDER_TIME_COLUMNS],
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
    )
    repeated = (
        orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
             .alias("repeated_order_id"))
    )
    item_checks = items.agg(F.count_if(F.col("seller_id").isNull()).alias("null_seller"))
    review_checks = reviews.agg(
        *[F.count_if(_unparsable(c)).alias(f"unparsable_{c}") for c in REVIEW_TIME_COLUMNS],
        F.count_if(
            F.col("review_score").isNotNull() & lenient_score("review_score").isNull()
        ).alias("non_numeric_score"),
    )
    parts = [
        _long("purchase_orders", order_checks),
        _long("purchase_orders", repeated),
        _long("order_items", item_checks),
        _long("order_items", _orphans(items, order_ids)),
        _long("order_payments", _orphans(payments, order_ids)),
        _long("order_reviews", review_checks),
        _long("order_reviews", _orphans(reviews, order_ids)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return source_quality_report(
        src["purchase_orders"], src["order_items"], src["order_payments"], src["order_reviews"]
    )


def _sql_unparsable(c: str) -> str:
    return (f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
            f"try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') IS NULL)")


# The same report computed directly in DuckDB SQL over the raw tables.
SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'purchase_orders' AS table_name, 'unparsable_{c}' AS \"check\", "
     f"{_sql_unparsable(c)} AS rows FROM purchase_orders" for c in ORDER_TIME_COLUMNS]
    + [
        "SELECT 'purchase_orders', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) "
        "FROM purchase_orders",
        "SELECT 'purchase_orders', 'repeated_order_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
        "FROM (SELECT order_id, count(*) AS n FROM purchase_orders GROUP BY order_id)",
        "SELECT 'order_items', 'null_seller', count(*) FILTER (WHERE seller_id IS NULL) "
        "FROM order_items",
        "SELECT 'order_items', 'orphan_order', count(*) FROM order_items "
        "WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)",
        "SELECT 'order_payments', 'orphan_order', count(*) FROM order_payments "
        "WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)",
    ]
    + [f"SELECT 'order_reviews', 'unparsable_{c}', {_sql_unparsable(c)} FROM order_reviews"
       for c in REVIEW_TIME_COLUMNS]
    + [
        "SELECT 'order_reviews', 'non_numeric_score', count(*) FILTER (WHERE review_score IS NOT "
        "NULL AND TRY_CAST(trim(review_score) AS DECIMAL(20,6)) IS NULL) FROM order_reviews",
        "SELECT 'order_reviews', 'orphan_order', count(*) FROM order_reviews "
        "WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)",
    ]
)
