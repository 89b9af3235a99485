"""Why a category's net revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = ("volume_effect", "price_effect", "discount_effect", "range_effect")


def change_drivers(sales: DataFrame) -> DataFrame:
    """Each category's change in net revenue by year, split into what caused it.

    ``sales`` needs product_id, category_name, order_date, quantity, gross_revenue and
    discount_amount, at line or order grain; rows without a date or category are left out. For a
    product sold in both years, the change comes from units sold (at last year's net price), from
    the gross price per unit, and from the rate of discount. All other products, new, dropped or
    with corrections only, count as a change of range. The four effects add up to the change.
    """
    yearly = (
        sales.where("order_date is not null and category_name is not null")
        .groupBy("category_name", "product_id", F.year("order_date").alias("sold_in"))
        .agg(F.sum("quantity").alias("q"), F.sum("gross_revenue").alias("g"), F.sum("discount_amount").alias("d"))
    )
    span = yearly.agg(F.min("sold_in").alias("first"), F.max("sold_in").alias("last"))
    # Each year's figures are the new ones of that year and the old ones of the year after it.
    compared = yearly.withColumn("year", F.explode(F.array("sold_in", F.col("sold_in") + 1)))

    def total(name: str, year_before: bool):
        of_year = (F.col("sold_in") < F.col("year")) == F.lit(year_before)
        return F.coalesce(F.sum(F.when(of_year, F.col(name))).cast("double"), F.lit(0.0)).alias(f"{name}{0 if year_before else 1}")

    both = (
        compared.groupBy("category_name", "product_id", "year")
        .agg(*(total(name, before) for name in "qgd" for before in (True, False)))
        .where((F.col("year") > span.select("first").scalar()) & (F.col("year") <= span.select("last").scalar()))
        .withColumns({"n0": F.expr("g0 - d0"), "n1": F.expr("g1 - d1"), "in_both": F.expr("q0 > 0 and q1 > 0 and g0 > 0 and g1 > 0")})
    )
    effects = {
        "volume_effect": "if(in_both, (q1 - q0) * n0 / q0, 0)",
        "price_effect": "if(in_both, (g1 / q1 - g0 / q0) * q1 * n0 / g0, 0)",
        "discount_effect": "if(in_both, (d0 / g0 - d1 / g1) * g1, 0)",
        "range_effect": "if(in_both, 0, n1 - n0)",
    }
    sums = {"change": "n1 - n0", **effects}
    return (
        both.groupBy("category_name", "year")
        .agg(*(F.round(F.sum(F.expr(sql)), 2).alias(name) for name, sql in sums.items()))
        .select("category_name", "year", "change", *EFFECTS)
        .orderBy("category_name", "year")
    )
