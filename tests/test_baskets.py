"""Product pairs and the sales cube against SQL, and pairs in large orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from marketlake.operators import baskets
from marketlake.plans import reports
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["bought_together", "sales_cube"])
def test_query_equals_sql(spark, request, name, sample):
    folder = request.getfixturevalue(sample)
    assert_same_rows(getattr(reports, name)(spark, folder), duck(folder), getattr(baskets, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("paired_size", [2, 4, 100])
def test_large_orders_count_like_small_ones(spark, paired_size):
    orders = {"1": "abcdefgh", "2": "abc", "3": "ab", "4": "efghx", "5": "gh", "6": "a", "7": "bcxyz", "8": "aabb"}
    rows = [(order, p) for order, products in orders.items() for p in products]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    held = {order: set(products) for order, products in orders.items()}
    together = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    single = Counter(p for products in held.values() for p in products)
    expected = {pair: (n, round(n * len(held) / single[pair[0]] / single[pair[1]], 9)) for pair, n in together.items() if n > 1}
    found = baskets.bought_together(items, paired_size).collect()
    assert len(found) == len(expected)
    assert {(r.product_a, r.product_b): (r.orders, round(r.lift, 9)) for r in found} == expected


def test_no_items(spark):
    assert baskets.bought_together(spark.createDataFrame([], "order_id string, product_id string")).count() == 0


def test_subtotals_are_not_formed_per_order_or_buyer(spark, sf0001):
    """Repeating each order's and buyer's rows for all subtotals takes memory that grows with the orders."""
    plan = reports.sales_cube(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^]]*)\]", plan)
    subtotals = [k for k in keys if "all_months#" in k]
    assert subtotals and not any(re.search(r"\bid#", k) for k in subtotals)


def test_buyers_with_rows_in_many_cells_count_once_in_each_subtotal(spark):
    rows = [(b, m, c, s) for b in range(4) for m in (None, 1, 2) for c in (None, "x", "y") for s in (None, "p", "q")
            if (b * 7 + (m or 0) * 5 + len(c or "") * 3 + len(s or "")) % 3 or b == 3]
    table = spark.createDataFrame(rows, "id int, m int, c string, s string")
    found = baskets.with_first_rows(table, ["id"], ["m", "c", "s"]).collect()
    for way in range(8):
        kept = [name for bit, name in enumerate("mcs") if way >> bit & 1]
        cells = Counter(tuple(r[k] for k in ("id", *kept)) for r in found if r.first_in >> way & 1)
        assert cells == Counter({tuple(r[k] for k in ("id", *kept)) for r in found}), kept
