"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import stored

#: Orders of more products aren't turned into pairs; the pairs are looked up in them instead.
LARGE_ORDER = 500


def products_bought_together(lines: DataFrame, order_col: str = "l_orderkey", product_col: str = "l_partkey") -> DataFrame:
    """(product_a, product_b, orders_together, orders_a, orders_b, lift) of each pair found in two orders or more.

    A lift above 1 means that the products meet more often than by chance. An order's pairs grow with the square of
    its size. So only orders of up to LARGE_ORDER products give all their pairs, and those are then looked up in the
    few larger ones. Pairs found in larger orders alone come from what two of these have in common.
    """
    bought = stored(lines.where(F.col(product_col).isNotNull()).select(
        F.col(order_col).alias("order"), F.col(product_col).cast("bigint").alias("product")).distinct(), "order-products")
    orders = bought.select("order").distinct().count()
    counts = stored(bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).where("orders > 1"), "product-orders")
    items = bought.join(counts.select("product"), "product")  # other products are in no pair
    large = stored(items.groupBy("order").count().where(F.col("count") > LARGE_ORDER).select("order"), "large-orders")

    baskets = items.join(large, "order", "left_anti").groupBy("order").agg(F.sort_array(F.collect_list("product")).alias("all"))
    pairs = (baskets.select("all", F.posexplode("all").alias("at", "a"))
             .select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    if not large.isEmpty():
        pairs = _with_large_orders(stored(pairs, "product-pairs"), items.join(large, "order"))
    count = lambda side: counts.select(F.col("product").alias(side), F.col("orders").alias(f"orders_{side}"))
    return pairs.where("together > 1").join(count("a"), "a").join(count("b"), "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"), "orders_a", "orders_b",
        (F.col("together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def _with_large_orders(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add the large orders that hold a pair to its count, and pairs that only large orders hold twice."""
    within = stored(items.groupBy("product").agg(F.sort_array(F.collect_list("order")).alias("orders")), "products-in-large-orders")
    side = lambda name: within.select(F.col("product").alias(name), F.col("orders").alias(f"in_{name}"))
    shared = F.array_intersect("in_a", "in_b")
    counted = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").select(
        "a", "b", (F.col("together") + F.coalesce(F.size(shared), F.lit(0))).alias("together"))
    # Each product under every two large orders that hold it; a pair counts under the first two that it shares.
    twice = stored(within.select("product", "orders", F.posexplode("orders").alias("at", "one")).select(
        "product", "orders", "one", F.explode(F.slice("orders", F.col("at") + 2, F.size("orders"))).alias("two")), "products-in-two")
    left, right = (twice.select("one", "two", F.col("product").alias(s), F.col("orders").alias(f"in_{s}")) for s in "ab")
    only_large = (left.join(right, ["one", "two"]).where("a < b")
                  .where((shared[0] == F.col("one")) & (shared[1] == F.col("two")))
                  .select("a", "b", F.size(shared).cast("bigint").alias("together")).join(pairs, ["a", "b"], "left_anti"))
    return counted.unionByName(only_large)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM i GROUP BY p),
t AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) > 1)
SELECT a AS product_a, b AS product_b, t.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       t.n * (SELECT count(DISTINCT o) FROM i)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM t JOIN c x ON x.p = a JOIN c y ON y.p = b
"""
