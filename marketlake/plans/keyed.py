"""A warehouse load whose primary keys hold.

The exports send some orders twice, and some as an early version and a final one, so
their order ids repeat. This load keeps one row per key by a fixed rule and puts
every other row into a table of its own with the reason, so nothing is lost. What is
kept depends only on the set of rows: sending any row again changes no kept row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.expressions import BOOKED_STATUSES, parse_time
from marketlake.operators import silver, star
from marketlake.plans.model import Model
from marketlake.schemas import CONFORMED_FACT_ORDERS, ORDER_TIME_COLUMNS, RAW_SCHEMAS
from marketlake.session import run_database, run_folder
from marketlake.sources.tables import TableStore, parquet_overwrite, row_counts, run_concurrently

#: Times of events; the estimated delivery is none.
EVENT_TIMES = ORDER_TIME_COLUMNS[:4]
KEYED_TABLES = ("fact_orders", "fact_order_items", "orders_set_aside", "items_set_aside", "payments_set_aside")


def null_last(c: str) -> list[Column]:
    """Parts of a sort key that orders by ``c`` with NULL last."""
    return [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]


def order_preference(texts: list[str]) -> Column:
    """Sort key of raw order rows, the preferred row of an order first.

    Most valid times, then the latest event, then the row's own texts in order.
    """
    typed = {c: parse_time(c) for c in ORDER_TIME_COLUMNS}
    valid = sum((F.when(t.isNull(), 0).otherwise(1) for t in typed.values()), F.lit(0))
    latest = F.greatest(*(F.unix_micros(typed[c]) for c in EVENT_TIMES))
    # An order without any event counts as the earliest.
    newest_first = -F.coalesce(latest, F.lit(-(2**62)))
    return F.struct((-valid).alias("_valid_times"), newest_first.alias("_newest_first"),
                    *(part for c in texts for part in null_last(c)))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet below the session's shared folder and read back, so that joins know their size."""
    path = run_folder(rows.sparkSession, label)
    parquet_overwrite(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_rank(rows: DataFrame, preference: Column, columns: list[str]) -> DataFrame:
    """Add ``_rank``: the sort key ``preference``, then those of ``columns`` that it doesn't hold itself.

    Different rows so have different ranks, and a rank holds its whole row.
    """
    held = rows.select(preference.alias("_rank")).schema["_rank"].dataType.names
    return rows.withColumn("_rank", F.struct(preference.alias("_preference"), *(c for c in columns if c not in held)))


def preferred_rows(rows: DataFrame, keys: list[str], preference: Column) -> DataFrame:
    """The preferred row of each key without a NULL part.

    The least rank brings its row along, so one partial aggregation is enough, however many rows a key has.
    """
    best = with_rank(rows, preference, rows.columns).dropna(subset=keys).groupBy(*keys).agg(F.min("_rank").alias("_best"))
    others = best.schema["_best"].dataType.names
    whole = F.col("_best")
    return best.select(*((F.col(c) if c in keys else whole[c] if c in others else whole["_preference"][c]).alias(c)
                         for c in rows.columns))


def rows_set_aside(rows: DataFrame, keys: list[str], preference: Column) -> DataFrame:
    """All rows but the preferred one of each key, with two more columns.

    ``reason`` is ``repeated`` for further copies of the kept row, ``superseded`` for other rows
    of its key, and ``no key`` if a part of the key is NULL. ``copies`` counts equal rows, which are stored once.

    Keys with several rows are found by counting, and only their rows are compared. Equal rows are
    counted by partial aggregation, and the joins can be split, so a key may have any number of rows.
    """
    columns, key = rows.columns, F.struct(*keys).alias("_key")
    whole = F.lit(True)
    for k in keys:
        whole = whole & F.col(k).isNotNull()
    several = stored(rows.where(whole).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
                     .where("rows > 1").select(key), "repeated-keys")
    compared = rows.where(whole).select("*", key).join(several, "_key", "left_semi").select(*columns)
    distinct = stored(compared.unionByName(rows.where(~whole)).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")),
                      "compared-rows")
    ranked = with_rank(distinct, preference, columns).select("*", key)
    best = ranked.where(whole).groupBy("_key").agg(F.min("_rank").alias("_best"))
    judged = (ranked.join(best, "_key", "left")
              .withColumn("_kept", F.col("_rank").eqNullSafe(F.col("_best")) & whole))
    reason = F.when(~whole, "no key").when(F.col("_kept"), "repeated").otherwise("superseded")
    return (judged.where(~F.col("_kept") | (F.col("copies") > 1))
            .select(*columns, reason.alias("reason"),
                    (F.col("copies") - F.when(F.col("_kept"), 1).otherwise(0)).alias("copies")))


def split_by_key(rows: DataFrame, keys: list[str], preference: Column) -> tuple[DataFrame, DataFrame]:
    """The preferred row of each key, and all rows set aside."""
    return preferred_rows(rows, keys, preference), rows_set_aside(rows, keys, preference)


def preferred_orders(raw_orders: DataFrame) -> DataFrame:
    """One typed row per order id: the row that the keyed warehouse keeps."""
    texts = [f.name for f in RAW_SCHEMAS["purchase_orders"].fields]
    return silver.silver_orders(preferred_rows(raw_orders, ["order_id"], order_preference(texts)))


def load_keyed_warehouse(store: TableStore, m: Model) -> DataFrame:
    """Write the order and item facts with unique keys, and the rows set aside; reports row counts.

    ``fact_orders`` has the warehouse shape, one row per order id. Its totals count each
    item and payment key once. ``fact_order_items`` has one row per order id
    and item number, items of unknown orders included.
    """
    def any_order(table: str) -> Column:
        return F.struct(*(part for f in RAW_SCHEMAS[table].fields for part in null_last(f.name)))

    tables = {
        "orders": (m.raw["purchase_orders"], ["order_id"],
                   order_preference([f.name for f in RAW_SCHEMAS["purchase_orders"].fields])),
        "items": (m.items, ["order_id", "item_seq"], any_order("order_items")),
        "payments": (m.payments, ["order_id", "payment_sequential"], any_order("order_payments")),
    }

    def write_facts() -> None:
        items = star.fact_order_items(preferred_rows(*tables["items"]))
        store.replace_all("fact_order_items", items, items.schema, key=None)
        # The totals are taken from the table just written, so the items are told apart only once.
        fact = star.fact_orders(silver.silver_orders(preferred_rows(*tables["orders"])),
                                store.read("fact_order_items", items.schema), preferred_rows(*tables["payments"]))
        store.replace_all("fact_orders", star.conformed_fact_orders(fact), CONFORMED_FACT_ORDERS, key=None)

    def write_aside(name: str) -> None:
        aside = rows_set_aside(*tables[name])
        store.replace_all(f"{name}_set_aside", aside, aside.schema, key=None)

    run_concurrently([write_facts, *(lambda name=name: write_aside(name) for name in tables)])
    return row_counts(store.spark, [(t, store.spark.read.parquet(store.location(t))) for t in KEYED_TABLES])


def run_keyed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the keyed warehouse from raw exports and return its order fact."""
    folder = run_folder(spark, "keyed-warehouse")
    store = TableStore(spark, folder, run_database("keyed"))
    load_keyed_warehouse(store, Model.from_folder(spark, source_dir))
    return store.read("fact_orders", CONFORMED_FACT_ORDERS)


_VALID = "try_strptime(trim({}), '%Y-%m-%d %H:%M:%S')"
_TEXTS = [f.name for f in RAW_SCHEMAS["purchase_orders"].fields]

_RANKED = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      {' + '.join(f"CAST({_VALID.format(c)} IS NOT NULL AS INT)" for c in ORDER_TIME_COLUMNS)} DESC,
      greatest({', '.join(_VALID.format(c) for c in EVENT_TIMES)}) DESC NULLS LAST,
      {', '.join(f'{c} ASC NULLS LAST' for c in _TEXTS)}) AS place
  FROM purchase_orders)"""

KEYED_ORDER_WAREHOUSE_SQL = f"""
WITH {_RANKED},
i AS (SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers, sum(price) AS price,
        sum(freight_value) AS freight
      FROM (SELECT DISTINCT ON (order_id, item_seq) * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id)
SELECT o.order_id, customer_id, CAST({_VALID.format('order_purchase_timestamp')} AS DATE) AS purchase_date,
  CAST(n AS INT) AS total_items, CAST(sellers AS INT) AS seller_count, price AS items_total,
  freight AS freight_total, paid AS payment_total,
  CAST(coalesce({_VALID.format('order_delivered_customer_date')}
                <= {_VALID.format('order_estimated_delivery_date')}, false) AS INT) AS delivered_on_time
FROM ranked o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE place = 1"""


DELIVERY_TIME_CURVE_SQL = f"""
WITH {_RANKED},
o AS (SELECT customer_id, CAST({_VALID.format('order_purchase_timestamp')} AS DATE) AS a, order_status,
        CAST({_VALID.format('order_delivered_customer_date')} AS DATE) AS b
      FROM ranked WHERE place = 1 AND order_status IN {BOOKED_STATUSES}),
k AS (SELECT state, a, b FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
      WHERE a IS NOT NULL AND (order_status <> 'delivered' OR b IS NOT NULL)),
x AS (SELECT state, b IS NOT NULL AS done,
        greatest(0, date_diff('day', a, coalesce(b, (SELECT greatest(max(a), max(b)) FROM k)))) AS days FROM k),
r AS (SELECT s.state, s.days, s.delivered, (SELECT count(*) FROM x
        WHERE x.state IS NOT DISTINCT FROM s.state AND x.days >= s.days) AS at_risk
      FROM (SELECT state, days, count(*) AS delivered FROM x WHERE done GROUP BY 1, 2) s)
SELECT state, CAST(days AS INT) AS days, at_risk, delivered,
  product(1 - delivered / at_risk) OVER (PARTITION BY state ORDER BY days) AS undelivered_share
FROM r"""
