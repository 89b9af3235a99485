"""Forecasts of monthly revenue from trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def monthly_revenue(sales: DataFrame, horizon: int = 6, history: int = 36) -> DataFrame:
    """Each category's net revenue in the last ``horizon`` months (a test) and in as many to come.

    ``sales`` needs order_date, category_name and net_revenue; rows without a date or category are
    left out. A straight line through up to ``history`` months gives a category's trend, and how all
    categories together depart from their lines in a calendar month gives the season. The test knows
    only the months before it. A category without earlier sales gets 0.
    """
    # Months are counted from year 0. One row a category and month is left after this step.
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = sales.where("order_date is not null and category_name is not null").groupBy("category_name", month.alias("t")).agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    everything = Window.partitionBy()
    series = (
        monthly.withColumns({"first": F.min("t").over(everything), "last": F.max("t").over(everything)})
        .groupBy("category_name", "first", "last")
        .agg(F.map_from_entries(F.collect_list(F.struct("t", "revenue"))).alias("by_month"))
    )
    phases = F.array(F.struct(F.lit("test").alias("phase"), (F.col("last") - horizon + 1).alias("start")),
                     F.struct(F.lit("future").alias("phase"), (F.col("last") + 1).alias("start")))
    months = F.sequence(F.least(F.greatest("first", F.col("start") - history), "start"), F.col("start") + horizon - 1)

    def revenue_in(t):
        return F.coalesce(F.try_element_at("by_month", t), F.lit(0)).cast(MONEY)

    of_category, of_season = Window.partitionBy("phase", "category_name"), Window.partitionBy("phase", F.col("t") % 12)
    known = F.when(F.col("t") < F.col("start"), F.col("actual").cast("double"))
    line = F.regr_intercept("known", "t").over(of_category) + F.regr_slope("known", "t").over(of_category) * F.col("t")
    season = F.try_divide(F.sum("known").over(of_season), F.sum(F.when(F.col("known").isNotNull(), F.col("trend"))).over(of_season))
    return (
        series.select("*", F.inline(phases)).select("*", F.explode(months).alias("t"))
        .withColumns({"actual": revenue_in(F.col("t")), "last_year": revenue_in(F.col("t") - 12)})
        .withColumn("known", known)
        .withColumn("trend", F.greatest(F.coalesce(line, F.avg("known").over(of_category), F.lit(0.0)), F.lit(0.0)))
        .withColumn("forecast", F.col("trend") * F.coalesce(season, F.lit(1.0)))
        .where("t >= start")
        .select(
            "category_name",
            F.date_format(F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1, F.lit(1)), "yyyy-MM").alias("month"),
            "phase",
            F.when(F.col("phase") == "test", F.col("actual")).alias("actual"),
            "last_year",
            "forecast",
        )
        .orderBy("category_name", "month")
    )
