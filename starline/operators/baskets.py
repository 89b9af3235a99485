"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Names in one block of an order. Pairs are formed between two blocks at a time, so an order with
# every product is spread over many tasks.
BLOCK = 500


def companions(sales: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product name, the ``k`` other names that share the most orders with it.

    ``sales`` needs order_id and product_name; rows without a name are left out. Repeated lines of
    an order count once. ``share`` is the part of the product's orders that hold the companion, and
    ``lift`` compares it with the companion's share of all orders. Equal companions rank by name.
    """
    baskets = sales.where(F.col("product_name").isNotNull()).select("order_id", "product_name").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    placed = baskets.join(sizes, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_name"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = placed.select("order_id", own.alias("i"), every.alias("j"), F.col("product_name").alias("a"))
    second = placed.select("order_id", every.alias("i"), own.alias("j"), F.col("product_name").alias("b"))
    pairs = first.join(second, ["order_id", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders_together"))

    orders = baskets.groupBy("product_name").agg(F.count("*").alias("orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "orders_together")
    best = Window.partitionBy("product_name").orderBy(F.desc("orders_together"), "companion")
    ranked = (
        both_ways.select(F.col("p.a").alias("product_name"), F.col("p.b").alias("companion"), "orders_together")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )
    of_companion = orders.select(F.col("product_name").alias("companion"), F.col("orders").alias("companion_orders"))
    together, expected = F.col("orders_together").cast("double"), F.col("orders").cast("double") * F.col("companion_orders")
    return (
        ranked.join(orders, "product_name")
        .join(of_companion, "companion")
        .select(
            "product_name",
            "rank",
            "companion",
            "orders_together",
            (together / F.col("orders")).alias("share"),
            (together * all_orders / expected).alias("lift"),
        )
        .orderBy("product_name", "rank")
    )
