"""Declared shapes: raw sources, serving tables and the warehouse order fact."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
D, TS, NTZ, DBL = T.DateType(), T.TimestampType(), T.TimestampNTZType(), T.DoubleType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")

# Raw exports as the ingest jobs receive them. Times are text until silver.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        *((c, S) for c in ORDER_TIME_COLUMNS),
    ),
    "order_items": struct(
        ("order_id", S),
        ("item_seq", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", NTZ),
        ("price", dec(18, 2)),
        ("freight_value", dec(18, 2)),
    ),
    "order_payments": struct(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", dec(18, 2)),
    ),
    "order_reviews": struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", S),
        ("review_comment_title", S),
        ("review_comment_message", S),
        *((c, S) for c in REVIEW_TIME_COLUMNS),
    ),
    "customers": struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("zip_prefix", S),
        ("city", S),
        ("state", S),
    ),
    "sellers": struct(("seller_id", S), ("zip_prefix", S), ("city", S), ("state", S)),
    "products": struct(
        ("product_id", S),
        ("category", S),
        ("size", I),
        ("weight_g", I),
        ("photos_qty", I),
    ),
    "geolocation": struct(
        ("zip_prefix", S), ("lat", DBL), ("lng", DBL), ("city", S), ("state", S)
    ),
}

SOURCE_TABLES = tuple(RAW_SCHEMAS)

# Serving tables: one keyed row per date_key (and seller for seller_kpis).
SERVING_SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": struct(
        ("orders", L),
        ("items", L),
        ("gmv", dec(28, 2)),
        ("freight", dec(28, 2)),
        ("aov", DBL),
        ("date_key", D),
    ),
    "delivery_kpis": struct(
        ("on_time_rate", DBL),
        ("avg_delivery_lag_days", DBL),
        ("late_orders", L),
        ("date_key", D),
    ),
    "review_kpis": struct(
        ("avg_review_score", DBL),
        ("n_reviews", L),
        ("pct_5_star", DBL),
        ("date_key", D),
    ),
    "daily_customer": struct(
        ("new_customers", L),
        ("repeat_customers", L),
        ("repeat_rate", DBL),
        ("date_key", D),
    ),
    "seller_kpis": struct(
        ("seller_id", S),
        ("orders", L),
        ("gmv", dec(28, 2)),
        ("aov", DBL),
        ("avg_review_score", DBL),
        ("date_key", D),
    ),
}

# Primary keys of the serving tables.
SERVING_KEYS: dict[str, tuple[str, ...]] = {
    "daily_sales": ("date_key",),
    "delivery_kpis": ("date_key",),
    "review_kpis": ("date_key",),
    "daily_customer": ("date_key",),
    "seller_kpis": ("date_key", "seller_id"),
}

# The nine-column warehouse shape of the order fact.
CONFORMED_FACT_ORDERS = struct(
    ("order_id", S),
    ("customer_id", S),
    ("purchase_date", D),
    ("total_items", I),
    ("seller_count", I),
    ("items_total", dec(18, 2)),
    ("freight_total", dec(18, 2)),
    ("payment_total", dec(18, 2)),
    ("delivered_on_time", I),
)

DAILY_METRICS_SCHEMA = struct(
    ("purchase_date", D),
    ("orders", L),
    ("gmv", dec(38, 2)),
    ("active_customers", L),
    ("on_time_pct", DBL),
    ("aov", DBL),
    ("avg_review", DBL),
    ("repeat_customers", L),
    ("repeat_purchase_pct", DBL),
)


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``: ``name type, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
