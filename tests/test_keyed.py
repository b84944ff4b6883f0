"""The keyed warehouse keeps one row per key and loses none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.plans import keyed
from marketlake.plans.model import Model
from marketlake.session import run_database
from marketlake.sources.raw import Sources
from marketlake.sources.tables import TableStore
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_order_fact_equals_sql(spark, request, sample):
    folder = request.getfixturevalue(sample)
    assert_same_rows(keyed.run_keyed_warehouse(spark, folder), duck(folder), keyed.KEYED_ORDER_WAREHOUSE_SQL)


def test_resent_rows_change_no_kept_row_and_every_row_is_somewhere(spark, odd, tmp_path):
    source = Sources(spark, odd)
    tables = {t: source[t] for t in ("purchase_orders", "order_items", "order_payments")}
    no_key = tables["purchase_orders"].limit(1).withColumn("order_id", F.lit(None).cast("string"))
    twice = {t: df.unionAll(df.where(F.xxhash64("order_id") % 3 == 0)) for t, df in tables.items()}
    twice["purchase_orders"] = twice["purchase_orders"].unionAll(no_key)
    stores = []
    for name, raw in (("once", tables), ("twice", twice)):
        store = TableStore(spark, str(tmp_path / name), run_database("keyed"))
        keyed.load_keyed_warehouse(store, Model(raw))
        stores.append(lambda table, store=store: spark.read.parquet(store.location(table)))
    once, again = stores
    for table, keys in (("fact_orders", ["order_id"]), ("fact_order_items", ["order_id", "item_seq"])):
        assert once(table).exceptAll(again(table)).count() == again(table).exceptAll(once(table)).count() == 0
        assert once(table).groupBy(*keys).count().where("count > 1").count() == 0
    for raw, fact, aside in (("purchase_orders", "fact_orders", "orders_set_aside"),
                             ("order_items", "fact_order_items", "items_set_aside")):
        copies = again(aside).agg(F.sum("copies")).first()[0]
        assert again(fact).count() + copies == twice[raw].count()
    reasons = {r.reason: r.copies for r in again("orders_set_aside").groupBy("reason").agg(F.sum("copies").alias("copies")).collect()}
    assert reasons["no key"] == 1 and reasons["repeated"] > 0 and reasons["superseded"] > 0


def test_preference_among_conflicting_rows(spark):
    columns = "order_id string, status string, " + ", ".join(f"{c} string" for c in keyed.ORDER_TIME_COLUMNS)
    day = lambda d: f"2023-01-0{d} 00:00:00"
    rows = [
        ("a", "fewer times", day(9), None, None, None, None),
        ("a", "kept", day(1), day(2), None, None, None),
        ("b", "earlier", day(1), None, None, None, day(9)),
        ("b", "kept", day(2), None, None, None, day(1)),
        ("c", "z", None, None, None, None, "junk"),
        ("c", None, None, None, None, None, None),
        ("c", "kept", None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, columns)
    kept, aside = keyed.split_by_key(table, ["order_id"], keyed.order_preference(table.columns))
    assert sorted((r.order_id, r.status) for r in kept.collect()) == [("a", "kept"), ("b", "kept"), ("c", "kept")]
    assert {(r.reason, r.copies) for r in aside.collect()} == {("superseded", 1)} and aside.count() == 4


def test_each_row_is_shuffled_once_to_find_those_kept(spark, sf0001):
    """Joining the kept rows back to all rows would shuffle the whole table three times."""
    rows = Sources(spark, sf0001)["purchase_orders"]
    kept = keyed.split_by_key(rows, ["order_id"], keyed.order_preference(rows.columns))[0]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_rows_that_differ_in_a_further_column_only(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", 1, None)], "id string, n int, more string")
    kept, aside = keyed.split_by_key(rows, ["id"], F.struct("n"))
    assert sorted(tuple(r) for r in kept.collect()) == [("a", 1, "x"), ("b", 1, None)]
    assert [tuple(r) for r in aside.collect()] == [("a", 1, "y", "superseded", 2)]
