"""Reference SQL for the reports of the table-writing jobs, for DuckDB.

A job's report counts the rows it wrote. These statements count the same
figures straight from the raw tables (registered as views under their own
names) by the definitions of the tables, so a test can check that a job wrote
every row it should and no other.
"""

from __future__ import annotations

from marketlake.operators.reference_sql import with_fact_ctes

SOURCES = (
    "purchase_orders", "order_items", "order_payments", "order_reviews",
    "customers", "sellers", "products", "geolocation",
)

SILVER_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SOURCES
)

_GOLD_COUNTS = [
    ("dim_dates", "(SELECT count(*) FROM (SELECT DISTINCT purchase_date FROM fo))"),
    ("dim_customers", "(SELECT count(*) FROM customers)"),
    ("dim_products", "(SELECT count(*) FROM products)"),
    ("dim_sellers", "(SELECT count(*) FROM sellers)"),
    ("fact_orders", "(SELECT count(*) FROM fo)"),
    ("fact_order_items", "(SELECT count(*) FROM order_items)"),
    ("daily_marketplace_metrics", "(SELECT count(*) FROM (SELECT DISTINCT purchase_date FROM fo))"),
]


def _union(rows, prefix: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{prefix}{name}' AS table_name, {expr} AS rows" for name, expr in rows
    )


GOLD_BUILD_SQL = with_fact_ctes(_union(_GOLD_COUNTS))

NIGHTLY_REFRESH_SQL = with_fact_ctes(
    _union([(t, f"(SELECT count(*) FROM {t})") for t in SOURCES], "silver.")
    + "\nUNION ALL\n"
    + _union(_GOLD_COUNTS, "gold.")
)

WAREHOUSE_PUBLISH_SQL = with_fact_ctes(
    _union(_GOLD_COUNTS + [("order_reviews", "(SELECT count(*) FROM order_reviews)")])
)

# Distinct (day, seller) pairs of items of each day's orders, NULL seller included.
_SELLER_DAYS = """
, seller_days AS (
  SELECT DISTINCT fo.purchase_date AS d, i.seller_id
  FROM fo JOIN order_items i ON fo.order_id = i.order_id
  WHERE fo.purchase_date IS NOT NULL)"""

SERVING_REFRESH_FULL_SQL = with_fact_ctes(_SELLER_DAYS + "\n" + _union([
    ("daily_sales", "(SELECT count(*) FROM days)"),
    ("delivery_kpis", "(SELECT count(*) FROM days)"),
    ("review_kpis", "(SELECT count(*) FROM days)"),
    ("daily_customer", "(SELECT count(*) FROM days)"),
    ("seller_kpis", "(SELECT count(*) FROM seller_days)"),
]))


def serving_refresh_day_sql(day: str) -> str:
    """Rows each serving table holds for ``day`` after a one-day refresh."""
    d = f"DATE '{day}'"
    return with_fact_ctes(_SELLER_DAYS + "\n" + _union([
        ("daily_sales", f"(SELECT count(*) FROM days WHERE d = {d})"),
        ("delivery_kpis", "1"),
        ("review_kpis", "1"),
        ("daily_customer", "1"),
        ("seller_kpis", f"(SELECT count(*) FROM seller_days WHERE d = {d})"),
    ]))


SERVING_REFRESH_DAY_SQL = serving_refresh_day_sql("2023-11-26")


def serving_backfill_sql(start: str, end: str) -> str:
    """Rows per table and requested day after refreshing ``start``..``end``."""
    return with_fact_ctes(_SELLER_DAYS + f"""
, wanted AS (
  SELECT CAST(range AS DATE) AS d
  FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT 'daily_sales' AS table_name, w.d AS date_key, CAST(1 AS BIGINT) AS rows
FROM wanted w JOIN days ON days.d = w.d
UNION ALL SELECT 'delivery_kpis', d, 1 FROM wanted
UNION ALL SELECT 'review_kpis', d, 1 FROM wanted
UNION ALL SELECT 'daily_customer', d, 1 FROM wanted
UNION ALL
SELECT 'seller_kpis', w.d, count(*) FROM wanted w JOIN seller_days s ON s.d = w.d GROUP BY w.d""")


SERVING_BACKFILL_RANGE_SQL = serving_backfill_sql("2023-12-15", "2024-01-15")

SERVING_KEY_CHECK_SQL = with_fact_ctes(_SELLER_DAYS + """
SELECT 'seller_kpis' AS table_name, d AS date_key, seller_id, CAST(1 AS BIGINT) AS rows
FROM seller_days WHERE seller_id IS NULL""")

_BOOKED = "('delivered', 'shipped', 'invoiced', 'processing', 'approved')"

SNAPSHOT_REFRESH_SQL = with_fact_ctes(f"""
SELECT 'daily_sales' AS table_name, (SELECT count(*) FROM (
  SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) FROM so
  WHERE order_status IN {_BOOKED})) AS rows
UNION ALL SELECT 'daily_customer', (SELECT count(*) FROM (
  SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) FROM so
  WHERE order_status IN {_BOOKED} AND customer_id IS NOT NULL))
UNION ALL SELECT 'delivery_kpis', (SELECT count(*) FROM (
  SELECT DISTINCT CAST(order_delivered_customer_date AS DATE) FROM so
  WHERE order_delivered_customer_date IS NOT NULL))
UNION ALL SELECT 'review_kpis', (SELECT count(*) FROM (
  SELECT DISTINCT coalesce(CAST(review_creation_date AS DATE),
                           CAST(review_answer_timestamp AS DATE)) FROM sr
  WHERE TRY_CAST(trim(review_score) AS DECIMAL(20,6)) IS NOT NULL))""")
