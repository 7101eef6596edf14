"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one basket that a task pairs with the others; larger baskets are split.
SPLIT_PRODUCTS = 200


def products_bought_together(lines: DataFrame, split_products: int = SPLIT_PRODUCTS) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance.

    A basket is an order with at least one known product; a product counts once in
    it.  Baskets of one product, which are most, take no part in the pairing.  The
    products of a large basket are dealt into parts of about ``split_products``;
    each part meets the whole basket in a task of its own.
    """
    held = lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    shared = held.join(sizes.where("size > 1"), "order_id")
    parts = F.ceil(F.col("size") / split_products).cast("int")
    dealt = shared.select("order_id", F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part"), F.col("product_id").alias("product_a"))
    whole = shared.select("order_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = dealt.join(whole, ["order_id", "part"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    baskets = sizes.agg(F.count(F.lit(1))).scalar()
    counted = together.join(alone.toDF("product_a", "orders_a"), "product_a").join(alone.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * baskets / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# The same result as a DuckDB statement (tests compare the two)

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL AND order_id IS NOT NULL)
, alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
, pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs p JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
"""
