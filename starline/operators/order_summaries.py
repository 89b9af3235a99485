"""Monthly summaries that answer how many orders there were, without the order lines.

Distinct orders can't be added up: one order may hold several categories and suppliers. So each
summary keeps a sketch of its order ids, a few kilobytes at most, and sketches of any months,
categories and suppliers can be merged into one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.operators.model import order_rows
from starline.sources.tables import Sources

# Base-2 logarithm of a sketch's size. The standard error is 0.8%, so an error of 5% is out of reach.
SKETCH_SIZE = 14
MONEY = "decimal(38,6)"


def monthly_summaries(src: Sources) -> DataFrame:
    """One row per order month, category and supplier: a sketch of its orders and its net revenue.

    Sales without a known category have neither category nor supplier. Undated orders are left out.
    """
    sales = order_rows(src, ["order_date", "category_name", "supplier_id", "net_revenue"]).where("order_date is not null")
    summed = sales.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "category_name", "supplier_id").agg(
        F.hll_sketch_agg("order_id", SKETCH_SIZE).alias("orders"), F.sum("net_revenue").cast(MONEY).alias("net_revenue"))
    names = src.suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))
    return summed.join(names, "supplier_id", "left").select("category_name", "supplier_name", "orders", "net_revenue", "order_month")


def yearly_orders(summaries: DataFrame) -> DataFrame:
    """Orders and net revenue of each year in total, by category and by supplier, from summaries alone."""
    groupings = F.array(*(
        F.struct(F.lit(grouping).alias("grouping"), name.alias("name"))
        for grouping, name in (("total", F.lit(None).cast("string")), ("category", F.col("category_name")), ("supplier", F.col("supplier_name")))
    ))
    return (
        summaries.select("*", F.inline(groupings))
        .where("grouping = 'total' or name is not null")
        .groupBy("grouping", "name", F.substring("order_month", 1, 4).cast("int").alias("year"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
             F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("net_revenue"))
        .orderBy("grouping", "name", "year")
    )
