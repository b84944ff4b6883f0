"""Runnable queries over a folder of raw tables: ``(spark, source_dir) -> DataFrame``.

Each function reads the raw exports in ``source_dir``, derives what it needs
through :class:`~marketlake.plans.model.Model` and returns a lazy DataFrame
over the whole data. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import baskets, complaints, geography, history, lake, serving, snapshot, star
from marketlake.plans.keyed import preferred_orders
from marketlake.plans.model import Model


def _m(spark: SparkSession, source_dir: str) -> Model:
    return Model.from_folder(spark, source_dir)


# silver and star schema
def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).orders


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).reviews


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).dim_dates


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customers(_m(spark, source_dir).customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_products(_m(spark, source_dir).products)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_sellers(_m(spark, source_dir).sellers)


def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.order_item_rollup(_m(spark, source_dir).items)


def order_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.order_payment_rollup(_m(spark, source_dir).payments)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).fact_orders


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).fact_items


def order_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.key_violations(_m(spark, source_dir).orders, ["order_id"])


def item_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.key_violations(_m(spark, source_dir).items, ["order_id", "item_seq"])


def conformed_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.conformed_fact_orders(_m(spark, source_dir).fact_orders)


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_geography(_m(spark, source_dir).geolocation)


def customers_with_geokey(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.with_geokey(_m(spark, source_dir).customers)


def sellers_with_geokey(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.with_geokey(_m(spark, source_dir).sellers)


# lake family
def lake_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_daily_orders(_m(spark, source_dir).paid_orders)


def lake_daily_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_daily_reviews(_m(spark, source_dir).reviews)


def lake_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_repeat_customers(_m(spark, source_dir).dated_orders)


def daily_marketplace_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.daily_marketplace_metrics(m.paid_orders, m.reviews, m.dated_orders)


def on_time_among_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.on_time_among_delivered(_m(spark, source_dir).dated_orders)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.monthly_sales(m.paid_orders, m.dim_dates)


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.category_daily_sales(m.dated_orders, m.fact_items, m.products)


def customer_state_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.customer_state_daily_orders(m.paid_orders, m.customers)


def seller_state_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.seller_state_daily_sales(m.dated_orders, m.fact_items, m.sellers)


def delivery_by_buyer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.delivery_by_buyer_state(m.dated_orders, m.customers)


def seller_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.seller_delivery_kpis(m.orders, m.items)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.cohort_retention(_m(spark, source_dir).dated_orders)


def review_answer_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.review_answer_times(_m(spark, source_dir).reviews)


def payment_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.payment_mix_daily(m.orders, m.payments)


# serving family, over every purchase day
def serving_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.serving_daily_sales(m.dated_orders, m.fact_items)


def serving_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.serving_delivery_kpis(m.dated_orders)


def serving_review_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.serving_review_kpis(m.reviews, serving.purchase_days(m.dated_orders))


def serving_daily_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.serving_daily_customer(m.dated_orders)


def serving_seller_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.serving_seller_kpis(m.dated_orders, m.fact_items, m.reviews)


def person_daily_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.person_daily_customer(m.dated_orders, m.customers)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return serving.seller_scorecard(m.dated_orders, m.fact_items, m.reviews, m.sellers)


# snapshot family
def snapshot_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return snapshot.snapshot_daily_sales(m.orders, m.items, m.payments)


def snapshot_daily_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.snapshot_daily_customer(_m(spark, source_dir).orders)


def snapshot_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.snapshot_delivery_kpis(_m(spark, source_dir).orders)


def snapshot_review_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.snapshot_review_kpis(_m(spark, source_dir).reviews)


def family_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return lake.family_reconciliation(
        lake.lake_daily_orders(m.paid_orders),
        serving.serving_daily_sales(m.dated_orders, m.fact_items),
        snapshot.snapshot_daily_sales(m.orders, m.items, m.payments),
    )


# measures over time
def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.rolling_active_customers(_m(spark, source_dir).orders)


def delivery_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return history.delivery_time_curve(preferred_orders(m.raw["purchase_orders"]), m.customers)


def seller_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return history.seller_price_periods(m.orders, m.items)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return history.payment_reconciliation(m.orders, m.items, m.payments)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.bought_together(_m(spark, source_dir).items)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return baskets.sales_cube(m.fact_orders, m.fact_items, m.customers, m.products)


# places and comments
def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return geography.freight_by_distance(
        m.raw["purchase_orders"], m.items, m.customers, m.sellers, m.geolocation)


def town_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return geography.town_spellings(m.customers, m.sellers, m.geolocation)


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.review_complaint_words(_m(spark, source_dir).raw["order_reviews"])


__all__ = [
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
]
