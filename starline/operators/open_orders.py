"""Orders that wait to be shipped: how many there are each day, and which of them stock can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.measures import net_revenue_col
from starline.sources.tables import Sources

# Order ids in one block of a product's queue, which bounds the rows that one task puts in order.
BLOCK = 100_000
MONEY = "decimal(38,6)"


def backlog_by_day(src: Sources) -> DataFrame:
    """Orders opened, closed and still open on each day, with the net revenue of the open ones.

    An order is open from its order date to the day before it is shipped. Orders without a line or
    an order date, and those shipped on or before their order date, are left out. Days run from the
    first to the last order date without gaps.
    """
    values = src.order_details.groupBy("order_id").agg(F.coalesce(F.sum(net_revenue_col()), F.lit(0)).cast(MONEY).alias("value"))
    orders = (
        src.order_headers.select("order_id", "order_date", "shipped_date")
        .where("order_date is not null and (shipped_date is null or shipped_date > order_date)")
        .join(values, "order_id")
    )
    value = F.col("value")

    def move(day: str, opened: int, change):
        return F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"), change.cast(MONEY).alias("value"))

    moves = F.array(move("order_date", 1, value), move("shipped_date", 0, -value))
    per_day = (
        orders.select(F.inline(moves)).where("day is not null").groupBy("day")
        .agg(F.sum("opened").alias("opened_orders"), F.sum("closed").alias("closed_orders"), F.sum("value").cast(MONEY).alias("value"))
    )
    # From here on there is one row a day, so the running totals fit into one task.
    opening = F.when(F.col("opened_orders") > 0, F.col("day"))
    span = per_day.agg(F.min(opening).alias("first"), F.max(opening).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(per_day, "day", "left").na.fill(0, ["opened_orders", "closed_orders"])
    return filled.select(
        "day",
        "opened_orders",
        "closed_orders",
        F.sum(F.col("opened_orders") - F.col("closed_orders")).over(so_far).alias("open_orders"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast(MONEY).alias("open_net_revenue"),
    ).orderBy("day")


def allocate_stock(src: Sources, block: int = BLOCK) -> DataFrame:
    """What each unshipped order gets of each product: from stock, from units on order, or not at all.

    The earliest order is served first, those without a date last, and equal dates go by order id.
    Each order takes what is left of the stock, then of the units on order, in part if need be.
    Missing or negative stock counts as none; an order's quantities of 0 or less are left out.

    A product's queue is summed up in blocks of order date and id first. So a product that most
    orders ask for is spread over many tasks.
    """
    stock = F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).cast("long")
    coming = F.greatest(F.coalesce("units_on_order", F.lit(0)), F.lit(0)).cast("long")
    products = src.products.select("product_id", stock.alias("stock"), (stock + coming).alias("supply"))
    waiting = src.order_headers.where("shipped_date is null").select("order_id", "order_date")
    demand = (
        src.order_details.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("ordered")).where("ordered > 0")
        .join(waiting, "order_id")
        .withColumns({"undated": F.col("order_date").isNull(), "day": F.coalesce("order_date", F.lit("1970-01-01").cast("date")),
                      "block": F.floor(F.col("order_id") / block)})
    )
    place = ["undated", "day", "block"]
    earlier = Window.partitionBy("product_id").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        demand.groupBy("product_id", *place).agg(F.sum("ordered").alias("in_block"))
        .withColumn("before_block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)))
        .join(products, "product_id").drop("in_block")
    )
    within = Window.partitionBy("product_id", *place).orderBy("order_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = demand.join(blocks, ["product_id", *place]).withColumn("until", F.col("before_block") + F.sum("ordered").over(within))

    def taken(supply: str):
        """The part of ``supply`` that goes to this order, when all before it have been served."""
        return F.least(supply, "until") - F.least(F.col(supply), F.col("until") - F.col("ordered"))

    return queued.select(
        "order_id",
        "product_id",
        "ordered",
        taken("stock").alias("from_stock"),
        (taken("supply") - taken("stock")).alias("from_on_order"),
        (F.col("ordered") - taken("supply")).alias("short"),
    )
