"""Products bought together, and sales by month, category and region with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.joins import look_up
from marketlake.operators.reference_sql import with_fact_ctes
from marketlake.session import workspace

#: Orders with more different products than this don't have all their pairs listed.
PAIRED_SIZE = 100


def bought_together(items: DataFrame, paired_size: int = PAIRED_SIZE) -> DataFrame:
    """Pairs of products found together in at least two orders, with their lift.

    The lift compares the orders that hold both with what chance would give; above 1 means more often.
    Every order and every product counts, repeated rows once.

    A product of a single order can't be in such a pair and is left aside first. Orders of up to
    ``paired_size`` products list their pairs. A larger order only looks up pairs that smaller ones hold, and
    lists those of products that another large order has too, so one huge order doesn't list all its pairs.
    """
    workspace(items.sparkSession)
    held = items.select("order_id", "product_id").distinct()
    supports = held.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = held.join(supports.select("product_id"), "product_id")
    sizes = repeated.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = repeated.join(sizes, "order_id").checkpoint()

    baskets = (sized.where(F.col("size") <= paired_size).groupBy("order_id")
               .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
               .select("products", F.posexplode("products").alias("at", "product_a")))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    small = (baskets.select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))

    large = sized.where(F.col("size") > paired_size).select("order_id", "product_id")
    first = large.withColumnRenamed("product_id", "product_a")
    second = large.withColumnRenamed("product_id", "product_b")
    looked_up = small.select("product_a", "product_b").join(first, "product_a").join(second, ["order_id", "product_b"])
    shared = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("product_id")
    listed = (first.join(shared.withColumnRenamed("product_id", "product_a"), "product_a")
              .join(second.join(shared.withColumnRenamed("product_id", "product_b"), "product_b"), "order_id")
              .where("product_a < product_b").join(small, ["product_a", "product_b"], "left_anti"))
    once = F.lit(1).cast("long").alias("orders")
    pairs = (small.unionByName(looked_up.select("product_a", "product_b", once))
             .unionByName(listed.select("product_a", "product_b", once))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders")).where("orders > 1"))

    total = items.select(F.count_distinct("order_id")).first()[0]
    for side in ("product_a", "product_b"):
        pairs = pairs.join(supports.select(F.col("product_id").alias(side), F.col("n").alias(f"{side}_orders")), side)
    lift = F.col("orders").cast("double") * total / F.col("product_a_orders") / F.col("product_b_orders")
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


CUT_BY = {"month": "all_months", "category": "all_categories", "state": "all_states"}


def with_first_rows(rows: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """Add ``first_in``: in which subsets of three ``columns`` the row is its id's first with its values there.

    A subset is a number with a bit per column, and ``first_in`` has the bit of that number set. Three sort
    orders have every subset as a beginning. A row carries only the bits from one order to the next.
    """
    rows, seen = rows.withColumn("first_in", F.lit(0)), set()
    for turn in range(len(columns)):
        order = columns[turn:] + columns[:turn]
        in_order = Window.partitionBy(*ids).orderBy(*order)
        first, subset, bits = F.row_number().over(in_order) == 1, 0, F.col("first_in")
        for column in [None, *order]:
            if column:
                first = first | ~F.lag(column).over(in_order).eqNullSafe(F.col(column))
                subset |= 1 << columns.index(column)
            if subset not in seen:
                bits = bits + F.when(first, 1 << subset).otherwise(0)
                seen.add(subset)
        rows = rows.withColumn("first_in", bits)
    return rows


def sales_cube(fact_orders: DataFrame, fact_items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders, buyers and sales by purchase month, category and buyer's state, with all subtotals.

    In a subtotal the columns summed over are NULL and their ``all_...`` flag is true; a NULL with a false
    flag is a missing category or state. Distinct orders and buyers are exact in every row.

    Rows are first reduced to one per order (and per buyer), month, category and state. Sorting each order's and
    buyer's rows shows which of them is the first in each of the eight ways to add up. Only rows summed by
    month, category and state are then repeated for the eight ways, so that step doesn't grow with the orders.
    """
    amount = "decimal(38,2)"
    per_category = (look_up(fact_items.select("order_id", "item_seq", "product_id", "price"),
                            products.select("product_id", "category"), "product_id", "order_id")
                    .groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")))
    dated = (fact_orders.where("purchase_date IS NOT NULL")
             .groupBy("order_id", "customer_id", F.trunc("purchase_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("copies")))
    placed = look_up(dated, customers.select("customer_id", "state"), "customer_id", "order_id")
    pairs = placed.join(per_category, "order_id")
    sold = F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id"), (F.col("copies") * F.col("n")).alias("items"),
                    (F.col("price") * F.col("copies").cast("decimal(10,0)")).cast(amount).alias("gmv"))
    bought = F.struct(F.lit(False).alias("is_order"), F.col("customer_id").alias("id"), F.lit(0).cast("long").alias("items"),
                      F.lit(0).cast(amount).alias("gmv"))
    sums = (F.sum("items").alias("items"), F.sum("gmv").cast(amount).alias("gmv"))
    counted = (pairs.select(*CUT_BY, F.explode(F.array(sold, bought)).alias("of")).select(*CUT_BY, "of.*")
               .where("id IS NOT NULL").groupBy("is_order", "id", *CUT_BY).agg(*sums).repartition("is_order", "id"))
    cells = (with_first_rows(counted, ["is_order", "id"], list(CUT_BY)).groupBy("is_order", "first_in", *CUT_BY)
             .agg(*sums, F.count(F.lit(1)).alias("ids")))
    ways = [F.struct(F.when(F.col("first_in").bitwiseAND(1 << way) != 0, F.col("ids")).otherwise(0).alias("ids"), *(
        part for bit, (column, flag) in enumerate(CUT_BY.items()) for part in (
            (F.col(column) if way >> bit & 1 else F.lit(None)).cast("date" if column == "month" else "string").alias(column),
            F.lit(not way >> bit & 1).alias(flag)))) for way in range(2 ** len(CUT_BY))]
    return (cells.select("is_order", "items", "gmv", F.explode(F.array(*ways)).alias("way"))
            .select("is_order", "items", "gmv", "way.*")
            .groupBy(*CUT_BY, *CUT_BY.values())
            .agg(F.sum("items").alias("items"), F.sum(F.when(F.col("is_order"), F.col("ids")).otherwise(0)).alias("orders"),
                 F.sum(F.when(F.col("is_order"), 0).otherwise(F.col("ids"))).alias("buyers"),
                 F.sum("gmv").cast(amount).alias("gmv")))


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items),
s AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) > 1)
SELECT product_a, product_b, orders,
  orders * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / a.n / b.n AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b"""

SALES_CUBE_SQL = with_fact_ctes("""
SELECT month, category, state, grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
  grouping(state) = 1 AS all_states, count(*) AS items, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS buyers, sum(price) AS gmv
FROM (SELECT CAST(date_trunc('month', fo.purchase_date) AS DATE) AS month, p.category, c.state, fo.order_id, fo.customer_id, i.price
      FROM fo JOIN order_items i ON fo.order_id = i.order_id LEFT JOIN products p ON i.product_id = p.product_id
              LEFT JOIN customers c ON fo.customer_id = c.customer_id
      WHERE fo.purchase_date IS NOT NULL)
GROUP BY CUBE (month, category, state)""")
