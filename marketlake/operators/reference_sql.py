"""Reference SQL for the metric queries, written independently for DuckDB.

Each constant computes one query's result from the raw tables (registered as
views under their own names) by the most direct route: item pairs and review
triples are joined out in full, ranks use ``row_number``, and rounded ratios
use exact integer arithmetic. The tests run these beside the Spark plans,
which compute the same figures by pre-aggregation, and compare the results.
"""

from __future__ import annotations

_TIME_FMT = "'%Y-%m-%d %H:%M:%S'"
_BOOKED = "('delivered', 'shipped', 'invoiced', 'processing', 'approved')"


def _t(c: str) -> str:
    return f"try_strptime(trim({c}), {_TIME_FMT}) AS {c}"


def _round_ratio(a: str, b: str, places: int, scale_in: int = 0) -> str:
    """Exact ``a / b`` rounded halves away from zero; ``a`` carries ``scale_in``
    decimal places. Integer arithmetic avoids any floating-point step."""
    ai = f"CAST(({a}) * {10 ** scale_in} AS HUGEINT)"
    bi = f"CAST(({b}) AS HUGEINT) * {10 ** scale_in}"
    q = f"((2 * abs({ai}) * {10 ** places} + {bi}) // (2 * {bi}))"
    unit = "0." + "0" * (places - 1) + "1"
    return (
        f"CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"CAST(sign({ai}) * {q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(10,{places})) END"
    )


def _geo_field(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length({c}) AS VARCHAR) || ':' || {c} END"


GEOKEY_SQL = (
    f"md5(concat_ws(',', {_geo_field('zip_prefix')}, {_geo_field('city')}, "
    f"{_geo_field('state')}))"
)

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
  {_t('order_purchase_timestamp')}, {_t('order_approved_at')},
  {_t('order_delivered_carrier_date')}, {_t('order_delivered_customer_date')},
  {_t('order_estimated_delivery_date')}
FROM purchase_orders"""

SILVER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  {_t('review_creation_date')}, {_t('review_answer_timestamp')}
FROM order_reviews"""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id, count(*) AS total_items, count(DISTINCT seller_id) AS seller_count,
  sum(price) AS items_total, sum(freight_value) AS freight_total
FROM order_items GROUP BY order_id"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id, sum(payment_value) AS payment_total, count(*) AS payment_instruments
FROM order_payments GROUP BY order_id"""

# Common table expressions: silver orders (so), silver reviews (sr), order fact (fo).
_FACT = f"""
so AS ({SILVER_ORDERS_SQL}),
sr AS ({SILVER_REVIEWS_SQL}),
ir AS ({ORDER_ITEM_ROLLUP_SQL}),
pr AS ({ORDER_PAYMENT_ROLLUP_SQL}),
fo AS (
  SELECT so.*, ir.total_items, ir.seller_count, ir.items_total, ir.freight_total,
    pr.payment_total, pr.payment_instruments,
    CAST(so.order_purchase_timestamp AS DATE) AS purchase_date,
    CASE WHEN so.order_delivered_customer_date IS NOT NULL
          AND so.order_estimated_delivery_date IS NOT NULL
          AND so.order_delivered_customer_date <= so.order_estimated_delivery_date
         THEN 1 ELSE 0 END AS delivered_on_time
  FROM so LEFT JOIN ir ON so.order_id = ir.order_id
          LEFT JOIN pr ON so.order_id = pr.order_id),
days AS (SELECT DISTINCT purchase_date AS d FROM fo WHERE purchase_date IS NOT NULL)"""


def with_fact_ctes(body: str) -> str:
    """Prefix the common CTEs; a body opening with ``, name AS (...)`` adds more."""
    return f"WITH {_FACT}\n{body}"


FACT_ORDERS_SQL = with_fact_ctes("SELECT * FROM fo")

FACT_ORDER_ITEMS_SQL = (
    "SELECT *, CAST(shipping_limit_date AS DATE) AS purchase_date FROM order_items"
)

DIM_DATES_SQL = with_fact_ctes("""
SELECT d AS date, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
  CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day, strftime(d, '%a') AS dow
FROM (SELECT DISTINCT purchase_date AS d FROM fo)""")

ORDER_KEY_VIOLATIONS_SQL = """
SELECT order_id, count(*) AS rows FROM purchase_orders GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1"""

ITEM_KEY_VIOLATIONS_SQL = """
SELECT order_id, item_seq, count(*) AS rows FROM order_items GROUP BY order_id, item_seq
HAVING order_id IS NULL OR item_seq IS NULL OR count(*) > 1"""

CONFORMED_FACT_ORDERS_SQL = with_fact_ctes("""
SELECT order_id, customer_id, purchase_date, CAST(total_items AS INT) AS total_items,
  CAST(seller_count AS INT) AS seller_count, CAST(items_total AS DECIMAL(18,2)) AS items_total,
  CAST(freight_total AS DECIMAL(18,2)) AS freight_total,
  CAST(payment_total AS DECIMAL(18,2)) AS payment_total,
  CAST(delivered_on_time AS INT) AS delivered_on_time
FROM fo""")

DIM_GEOGRAPHY_SQL = f"""
SELECT zip_prefix, city, state, {GEOKEY_SQL} AS geokey
FROM (SELECT DISTINCT zip_prefix, city, state FROM geolocation)"""

CUSTOMERS_WITH_GEOKEY_SQL = f"SELECT *, {GEOKEY_SQL} AS geokey FROM customers"
SELLERS_WITH_GEOKEY_SQL = f"SELECT *, {GEOKEY_SQL} AS geokey FROM sellers"

# lake family
_LAKE_DAILY = """
SELECT purchase_date, count(DISTINCT order_id) AS orders, sum(payment_total) AS gmv,
  count(DISTINCT customer_id) AS active_customers,
  avg(delivered_on_time) AS on_time_pct,
  CAST(sum(payment_total) AS DOUBLE) / count(DISTINCT order_id) AS aov
FROM fo GROUP BY purchase_date"""

_LAKE_REVIEWS = """
SELECT CAST(review_creation_date AS DATE) AS review_day,
  avg(TRY_CAST(trim(review_score) AS DOUBLE)) AS avg_review
FROM sr GROUP BY 1"""

_LAKE_REPEAT = """
SELECT purchase_date, count(*) FILTER (WHERE running >= 2) AS repeat_customers
FROM (
  SELECT purchase_date, sum(n) OVER (
      PARTITION BY customer_id ORDER BY purchase_date ASC NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM (SELECT customer_id, purchase_date, count(*) AS n FROM fo GROUP BY ALL))
GROUP BY purchase_date"""

LAKE_DAILY_ORDERS_SQL = with_fact_ctes(_LAKE_DAILY)
LAKE_DAILY_REVIEWS_SQL = with_fact_ctes(_LAKE_REVIEWS)
LAKE_REPEAT_CUSTOMERS_SQL = with_fact_ctes(_LAKE_REPEAT)

DAILY_MARKETPLACE_METRICS_SQL = with_fact_ctes(f"""
, l AS ({_LAKE_DAILY}), r AS ({_LAKE_REVIEWS}), p AS ({_LAKE_REPEAT})
SELECT l.purchase_date, l.orders, l.gmv, l.active_customers, l.on_time_pct, l.aov,
  coalesce(r.avg_review, 0) AS avg_review,
  coalesce(p.repeat_customers, 0) AS repeat_customers,
  CASE WHEN l.active_customers = 0 THEN 0
       ELSE coalesce(p.repeat_customers, 0) / l.active_customers END AS repeat_purchase_pct
FROM l LEFT JOIN r ON l.purchase_date = r.review_day
       LEFT JOIN p ON l.purchase_date IS NOT DISTINCT FROM p.purchase_date""")

ON_TIME_AMONG_DELIVERED_SQL = with_fact_ctes("""
SELECT purchase_date,
  count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered_orders,
  avg(delivered_on_time) FILTER (WHERE order_delivered_customer_date IS NOT NULL)
    AS on_time_among_delivered
FROM fo GROUP BY purchase_date""")

MONTHLY_SALES_SQL = with_fact_ctes("""
SELECT CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month,
  count(DISTINCT order_id) AS orders, sum(payment_total) AS gmv,
  count(DISTINCT customer_id) AS active_customers,
  CAST(sum(payment_total) AS DOUBLE) / count(DISTINCT order_id) AS aov
FROM fo WHERE purchase_date IS NOT NULL GROUP BY 1, 2""")

CATEGORY_DAILY_SALES_SQL = with_fact_ctes("""
SELECT fo.purchase_date, p.category, count(*) AS items, count(DISTINCT fo.order_id) AS orders,
  sum(i.price) AS gmv, sum(i.freight_value) AS freight
FROM fo JOIN order_items i ON fo.order_id = i.order_id
        LEFT JOIN products p ON i.product_id = p.product_id
WHERE fo.purchase_date IS NOT NULL
GROUP BY 1, 2""")

CUSTOMER_STATE_DAILY_ORDERS_SQL = with_fact_ctes("""
SELECT fo.purchase_date, c.state, count(DISTINCT fo.order_id) AS orders,
  count(DISTINCT fo.customer_id) AS buyers, sum(fo.payment_total) AS gmv
FROM fo LEFT JOIN customers c ON fo.customer_id = c.customer_id
WHERE fo.purchase_date IS NOT NULL
GROUP BY 1, 2""")

# serving family (days = every distinct non-NULL purchase date)
_STRICT = (
    "CASE WHEN regexp_full_match(review_score, '[0-9.]+') "
    "THEN TRY_CAST(review_score AS DOUBLE) END"
)

_SERVING_DAILY_SALES = """
SELECT fo.purchase_date AS date_key, count(DISTINCT fo.order_id) AS orders,
  count(i.order_id) AS items, coalesce(sum(i.price), 0) AS gmv,
  coalesce(sum(i.freight_value), 0) AS freight,
  CAST(coalesce(sum(i.price), 0) AS DOUBLE) / count(DISTINCT fo.order_id) AS aov
FROM fo LEFT JOIN order_items i ON fo.order_id = i.order_id
WHERE fo.purchase_date IS NOT NULL
GROUP BY 1"""

SERVING_DAILY_SALES_SQL = with_fact_ctes(_SERVING_DAILY_SALES)

SERVING_DELIVERY_KPIS_SQL = with_fact_ctes("""
SELECT purchase_date AS date_key,
  CAST(count(*) FILTER (WHERE delivered_on_time = 1) AS DOUBLE) / count(*) AS on_time_rate,
  avg(lag) AS avg_delivery_lag_days, count(*) FILTER (WHERE lag > 0) AS late_orders
FROM (
  SELECT *, CASE
      WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 0
      WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                     CAST(order_delivered_customer_date AS DATE)) < 0 THEN 0
      ELSE date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                     CAST(order_delivered_customer_date AS DATE)) END AS lag
  FROM fo WHERE purchase_date IS NOT NULL)
GROUP BY 1""")

SERVING_REVIEW_KPIS_SQL = with_fact_ctes(f"""
, r AS (SELECT CAST(review_creation_date AS DATE) AS d, review_score, {_STRICT} AS s FROM sr)
SELECT days.d AS date_key, coalesce(avg(r.s), 0) AS avg_review_score,
  count(r.d) AS n_reviews,
  CASE WHEN count(r.d) = 0 THEN 0
       ELSE CAST(count(*) FILTER (WHERE r.review_score = '5') AS DOUBLE) / count(r.d)
  END AS pct_5_star
FROM days LEFT JOIN r ON r.d = days.d
GROUP BY days.d""")


def _new_repeat(pairs: str) -> str:
    return f"""
, ranked AS (
  SELECT b, d, row_number() OVER (PARTITION BY b ORDER BY d) AS rk
  FROM ({pairs}))
SELECT d AS date_key, count(*) FILTER (WHERE rk = 1) AS new_customers,
  count(*) FILTER (WHERE rk >= 2) AS repeat_customers,
  CASE WHEN count(b) = 0 THEN 0
       ELSE CAST(count(*) FILTER (WHERE rk >= 2) AS DOUBLE) / count(b) END AS repeat_rate
FROM ranked GROUP BY d"""


SERVING_DAILY_CUSTOMER_SQL = with_fact_ctes((_new_repeat(
    "SELECT DISTINCT customer_id AS b, purchase_date AS d FROM fo "
    "WHERE purchase_date IS NOT NULL")))

PERSON_DAILY_CUSTOMER_SQL = with_fact_ctes((_new_repeat(
    "SELECT DISTINCT c.customer_unique_id AS b, fo.purchase_date AS d "
    "FROM fo LEFT JOIN customers c ON fo.customer_id = c.customer_id "
    "WHERE fo.purchase_date IS NOT NULL")))

_PAIRS = f"""
, pairs AS (
  SELECT fo.purchase_date AS d, fo.order_id, i.seller_id, i.price
  FROM fo JOIN order_items i ON fo.order_id = i.order_id
  WHERE fo.purchase_date IS NOT NULL),
trip AS (
  SELECT p.d, p.seller_id, {_STRICT} AS s
  FROM pairs p JOIN sr ON sr.order_id = p.order_id)"""

SERVING_SELLER_KPIS_SQL = with_fact_ctes((_PAIRS + """,
agg AS (SELECT d, seller_id, count(DISTINCT order_id) AS orders, sum(price) AS gmv
        FROM pairs GROUP BY d, seller_id),
ts AS (SELECT d, seller_id, avg(s) AS a FROM trip GROUP BY d, seller_id)
SELECT agg.d AS date_key, agg.seller_id, agg.orders, agg.gmv,
  CAST(agg.gmv AS DOUBLE) / agg.orders AS aov, coalesce(ts.a, 0) AS avg_review_score
FROM agg LEFT JOIN ts ON agg.d = ts.d AND agg.seller_id IS NOT DISTINCT FROM ts.seller_id"""))

SELLER_SCORECARD_SQL = with_fact_ctes((_PAIRS + """,
agg AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
          sum(price) AS gmv, min(d) AS first_day, max(d) AS last_day
        FROM pairs GROUP BY seller_id),
ts AS (SELECT seller_id, avg(s) AS a FROM trip GROUP BY seller_id)
SELECT agg.seller_id, agg.orders, agg.items, agg.gmv,
  CAST(agg.gmv AS DOUBLE) / agg.orders AS aov, coalesce(ts.a, 0) AS avg_review_score,
  agg.first_day, agg.last_day, s.state
FROM agg LEFT JOIN ts ON agg.seller_id IS NOT DISTINCT FROM ts.seller_id
         LEFT JOIN sellers s ON agg.seller_id = s.seller_id"""))

# snapshot family
_SNAPSHOT_DAILY_SALES = f"""
SELECT d AS date, CAST(count(DISTINCT order_id) AS INT) AS orders_cnt,
  CAST(sum(qty) AS INT) AS items_qty, CAST(sum(paid) AS DECIMAL(18,2)) AS gmv,
  CAST({_round_ratio('sum(paid)', 'count(DISTINCT order_id)', 2, 2)} AS DECIMAL(18,2)) AS aov
FROM (
  SELECT CAST(so.order_purchase_timestamp AS DATE) AS d, so.order_id,
    coalesce((SELECT count(*) FROM order_items i WHERE i.order_id = so.order_id), 0) AS qty,
    coalesce((SELECT sum(payment_value) FROM order_payments p
              WHERE p.order_id = so.order_id), 0) AS paid
  FROM so WHERE so.order_status IN {_BOOKED})
GROUP BY d"""

SNAPSHOT_DAILY_SALES_SQL = with_fact_ctes(_SNAPSHOT_DAILY_SALES + " ORDER BY 1 NULLS LAST")

SNAPSHOT_DAILY_CUSTOMER_SQL = with_fact_ctes((f"""
, b AS (
  SELECT DISTINCT customer_id AS c, CAST(order_purchase_timestamp AS DATE) AS d
  FROM so WHERE order_status IN {_BOOKED} AND customer_id IS NOT NULL),
f AS (SELECT c, min(d) AS fd FROM b GROUP BY c)
SELECT b.d AS date,
  CAST(count(DISTINCT CASE WHEN b.d = f.fd THEN b.c END) AS INT) AS new_customers,
  CAST(count(DISTINCT CASE WHEN b.d > f.fd THEN b.c END) AS INT) AS repeat_customers,
  CAST({_round_ratio('count(DISTINCT CASE WHEN b.d > f.fd THEN b.c END)',
                     'count(DISTINCT b.c)', 4)} AS DECIMAL(10,4)) AS repeat_rate
FROM b JOIN f ON b.c = f.c
GROUP BY b.d ORDER BY 1 NULLS LAST"""))

SNAPSHOT_DELIVERY_KPIS_SQL = with_fact_ctes((f"""
, x AS (
  SELECT CAST(order_delivered_customer_date AS DATE) AS d,
         CAST(order_estimated_delivery_date AS DATE) AS e
  FROM so WHERE order_delivered_customer_date IS NOT NULL),
y AS (
  SELECT d, CASE WHEN e IS NOT NULL AND d <= e THEN 1 ELSE 0 END AS on_time,
    CASE WHEN e IS NULL OR date_diff('day', e, d) < 0 THEN 0
         ELSE date_diff('day', e, d) END AS lag
  FROM x)
SELECT d AS date,
  CAST({_round_ratio('sum(on_time)', 'count(*)', 4)} AS DECIMAL(10,4)) AS on_time_rate,
  CAST({_round_ratio('sum(lag)', 'count(*)', 4)} AS DECIMAL(10,4)) AS avg_delivery_lag_days,
  CAST(count(*) AS INT) AS delivered_orders
FROM y GROUP BY d ORDER BY d NULLS LAST"""))

SNAPSHOT_REVIEW_KPIS_SQL = with_fact_ctes((f"""
, x AS (
  SELECT coalesce(CAST(review_creation_date AS DATE),
                  CAST(review_answer_timestamp AS DATE)) AS d,
    TRY_CAST(trim(review_score) AS DECIMAL(20,6)) AS s
  FROM sr)
SELECT d AS date,
  CAST({_round_ratio('sum(s)', 'count(*)', 3, 6)} AS DECIMAL(10,3)) AS avg_review_score,
  CAST(count(*) AS INT) AS n_reviews
FROM x WHERE s IS NOT NULL GROUP BY d ORDER BY d NULLS LAST"""))

FAMILY_RECONCILIATION_SQL = with_fact_ctes(f"""
, l AS ({_LAKE_DAILY}), v AS ({_SERVING_DAILY_SALES}), n AS ({_SNAPSHOT_DAILY_SALES}),
d AS (SELECT purchase_date AS date FROM l WHERE purchase_date IS NOT NULL
      UNION SELECT date_key FROM v
      UNION SELECT date FROM n WHERE date IS NOT NULL)
SELECT d.date, l.orders AS lake_orders, l.gmv AS lake_gmv,
  v.orders AS serving_orders, v.gmv AS serving_gmv,
  n.orders_cnt AS snapshot_orders, n.gmv AS snapshot_gmv
FROM d LEFT JOIN l ON l.purchase_date = d.date
       LEFT JOIN v ON v.date_key = d.date
       LEFT JOIN n ON n.date = d.date""")

PAYMENT_MIX_DAILY_SQL = with_fact_ctes("""
, od AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS d
         FROM so WHERE order_purchase_timestamp IS NOT NULL)
SELECT od.d AS purchase_date, p.payment_type, count(*) AS payments,
  count(DISTINCT p.order_id) AS orders, sum(p.payment_value) AS value,
  avg(p.payment_installments) AS avg_installments
FROM order_payments p JOIN od ON p.order_id = od.order_id
GROUP BY 1, 2""")

SELLER_STATE_DAILY_SALES_SQL = with_fact_ctes("""
SELECT fo.purchase_date, s.state AS seller_state, count(*) AS items,
  count(DISTINCT fo.order_id) AS orders, sum(i.price) AS gmv
FROM fo JOIN order_items i ON fo.order_id = i.order_id
        LEFT JOIN sellers s ON i.seller_id = s.seller_id
WHERE fo.purchase_date IS NOT NULL
GROUP BY 1, 2""")

DELIVERY_BY_BUYER_STATE_SQL = with_fact_ctes("""
, x AS (
  SELECT c.state, fo.delivered_on_time,
    CASE WHEN fo.order_estimated_delivery_date IS NULL THEN 0
         WHEN date_diff('day', CAST(fo.order_estimated_delivery_date AS DATE),
                        CAST(fo.order_delivered_customer_date AS DATE)) < 0 THEN 0
         ELSE date_diff('day', CAST(fo.order_estimated_delivery_date AS DATE),
                        CAST(fo.order_delivered_customer_date AS DATE)) END AS lag
  FROM fo LEFT JOIN customers c ON fo.customer_id = c.customer_id
  WHERE fo.order_delivered_customer_date IS NOT NULL)
SELECT state, count(*) AS delivered_orders, avg(delivered_on_time) AS on_time_rate,
  avg(lag) AS avg_days_late, count(*) FILTER (WHERE lag > 0) AS late_orders
FROM x GROUP BY state""")

SELLER_DELIVERY_KPIS_SQL = with_fact_ctes("""
, x AS (
  SELECT s.seller_id,
    coalesce(CAST(fo.order_delivered_customer_date AS DATE)
             <= CAST(fo.order_estimated_delivery_date AS DATE), false) AS on_time,
    greatest(0, coalesce(date_diff('day', CAST(fo.order_estimated_delivery_date AS DATE),
                                   CAST(fo.order_delivered_customer_date AS DATE)), 0)) AS lag
  FROM fo JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) s ON fo.order_id = s.order_id
  WHERE fo.order_delivered_customer_date IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, avg(CAST(on_time AS INT)) AS on_time_rate,
  avg(lag) AS avg_delivery_lag_days
FROM x GROUP BY seller_id""")

COHORT_RETENTION_SQL = with_fact_ctes("""
, m AS (SELECT DISTINCT customer_id AS b, CAST(date_trunc('month', purchase_date) AS DATE) AS month
        FROM fo WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT b, min(month) AS cohort_month FROM m GROUP BY b),
x AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INT) AS months_since
      FROM m JOIN c ON m.b = c.b),
g AS (SELECT cohort_month, months_since, count(*) AS buyers FROM x GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.buyers, z.buyers AS cohort_size,
  CAST(g.buyers AS DOUBLE) / z.buyers AS retention
FROM g JOIN g AS z ON z.cohort_month = g.cohort_month AND z.months_since = 0""")

REVIEW_ANSWER_TIMES_SQL = with_fact_ctes("""
, x AS (SELECT CAST(review_creation_date AS DATE) AS review_day,
          CASE WHEN review_answer_timestamp IS NOT NULL
               THEN (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 86400.0
          END AS days
        FROM sr WHERE review_creation_date IS NOT NULL)
SELECT review_day, count(*) AS reviews, count(days) AS answered,
  avg(days) AS avg_days_to_answer, max(days) AS max_days_to_answer
FROM x GROUP BY review_day""")

DIM_CUSTOMERS_SQL = "SELECT * FROM customers"
DIM_PRODUCTS_SQL = "SELECT * FROM products"
DIM_SELLERS_SQL = "SELECT * FROM sellers"

# Every query above, by the name it is registered under.
QUERY_SQL: dict[str, str] = {
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_reviews": SILVER_REVIEWS_SQL,
    "dim_dates": DIM_DATES_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "order_item_rollup": ORDER_ITEM_ROLLUP_SQL,
    "order_payment_rollup": ORDER_PAYMENT_ROLLUP_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "order_key_violations": ORDER_KEY_VIOLATIONS_SQL,
    "item_key_violations": ITEM_KEY_VIOLATIONS_SQL,
    "conformed_fact_orders": CONFORMED_FACT_ORDERS_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "customers_with_geokey": CUSTOMERS_WITH_GEOKEY_SQL,
    "sellers_with_geokey": SELLERS_WITH_GEOKEY_SQL,
    "lake_daily_orders": LAKE_DAILY_ORDERS_SQL,
    "lake_daily_reviews": LAKE_DAILY_REVIEWS_SQL,
    "lake_repeat_customers": LAKE_REPEAT_CUSTOMERS_SQL,
    "daily_marketplace_metrics": DAILY_MARKETPLACE_METRICS_SQL,
    "on_time_among_delivered": ON_TIME_AMONG_DELIVERED_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "category_daily_sales": CATEGORY_DAILY_SALES_SQL,
    "customer_state_daily_orders": CUSTOMER_STATE_DAILY_ORDERS_SQL,
    "serving_daily_sales": SERVING_DAILY_SALES_SQL,
    "serving_delivery_kpis": SERVING_DELIVERY_KPIS_SQL,
    "serving_review_kpis": SERVING_REVIEW_KPIS_SQL,
    "serving_daily_customer": SERVING_DAILY_CUSTOMER_SQL,
    "person_daily_customer": PERSON_DAILY_CUSTOMER_SQL,
    "serving_seller_kpis": SERVING_SELLER_KPIS_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "snapshot_daily_sales": SNAPSHOT_DAILY_SALES_SQL,
    "snapshot_daily_customer": SNAPSHOT_DAILY_CUSTOMER_SQL,
    "snapshot_delivery_kpis": SNAPSHOT_DELIVERY_KPIS_SQL,
    "snapshot_review_kpis": SNAPSHOT_REVIEW_KPIS_SQL,
    "family_reconciliation": FAMILY_RECONCILIATION_SQL,
    "payment_mix_daily": PAYMENT_MIX_DAILY_SQL,
    "seller_state_daily_sales": SELLER_STATE_DAILY_SALES_SQL,
    "delivery_by_buyer_state": DELIVERY_BY_BUYER_STATE_SQL,
    "seller_delivery_kpis": SELLER_DELIVERY_KPIS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "review_answer_times": REVIEW_ANSWER_TIMES_SQL,
}
