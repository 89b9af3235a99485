"""Sales reports: functions from a (filtered) sales DataFrame to a small report DataFrame.

Conventions shared by every grouped report:

* Rows whose grouping value is NULL are dropped before grouping (a NULL never forms a
  group); KPI totals keep them, so a grouped report can total less than the KPI cards.
* Order counts are exact distinct counts recomputed at every level, never summed from
  children: one order spans several products, categories and months.
* Results come out sorted by their keys (or their ranking) - a sort of the small,
  already aggregated result.

All aggregation is partial-then-final: each task pre-aggregates its rows before the
shuffle, so a hot key (one product on a tenth of all lines) costs one small partial row
per task, not a hot reducer.

Reports accept line rows or order-grain rows (one row per order, lines summed; see
``starline.operators.model.order_rows``) and pick the matching measure expressions, which
give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.measures import (
    DAYS_TO_SHIP_TOTAL,
    KPI_NAMES,
    LINE_COUNT,
    ORDER_GRAIN_COLUMNS,
    PERFORMANCE_NAMES,
    SHIPPED_LINE_COUNT,
    is_order_grain,
    kpi_measures,
    line_sums,
    measure,
    measures,
    month_label,
    month_start,
    revenue_per_order,
    sum_or_zero,
)
from starline.operators.model import LINE_KEY_COLUMNS, ORDER_LEVEL_COLUMNS


def drop_null_keys(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return sales if cond is None else sales.where(cond)


def order_grain(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (order, keys) with the summed measures of its lines.

    Takes line rows or order-grain rows. The latter hold one row per order and product keys,
    so they are only summed again if a product key among their columns is not in ``keys``.
    Both come partitioned by ``order_id`` out of the order join, and grouping by ``order_id``
    plus other columns keeps that partitioning, so this step runs where the rows already
    are, without a shuffle. Line rows that carry the raw price, quantity and discount are
    summed from those.
    """
    if is_order_grain(sales.columns):
        if LINE_KEY_COLUMNS.intersection(sales.columns) <= set(keys):
            return sales.select("order_id", *keys, *ORDER_GRAIN_COLUMNS)
        return sales.groupBy("order_id", *keys).agg(
            *[F.sum(c).alias(c) for c in ORDER_GRAIN_COLUMNS])
    has_days = "days_to_ship" in sales.columns
    day_sums = [
        (F.count("days_to_ship") if has_days else F.lit(None).cast("long")).alias(
            SHIPPED_LINE_COUNT),
        (F.sum("days_to_ship") if has_days else F.lit(None).cast("long")).alias(
            DAYS_TO_SHIP_TOTAL),
    ]
    if {"unit_price", "quantity", "discount"} <= set(sales.columns):
        return sales.groupBy("order_id", *keys).agg(*line_sums(), *day_sums)

    def total(name: str):
        present = F.sum(name) if name in sales.columns else F.lit(None).cast("long")
        return present.alias(name)

    return sales.groupBy("order_id", *keys).agg(
        *[total(n) for n in ("gross_revenue", "discount_amount", "net_revenue", "quantity")],
        F.count(F.lit(1)).alias(LINE_COUNT), *day_sums)


def grouping_sets(
    sales: DataFrame,
    keys: Sequence[str],
    sets: Sequence[Sequence[str]],
    measure_names: Sequence[str],
) -> DataFrame:
    """Measures for several groupings of ``keys`` at once, with exact distinct orders.

    Rows are reduced to one row per (order, keys), then to one row per ``keys``, and only
    that short table is repeated once per grouping set. Sums add up over it. Orders do too,
    except where a set leaves out a product key, as an order then has several rows in a
    group; for such a set one row of each order is marked beforehand, and the marks are
    counted. A NULL never forms a group. The result carries ``_set``, the index of the
    grouping set.
    """
    rows = order_grain(sales, keys)
    line_keys = [k for k in keys if k not in ORDER_LEVEL_COLUMNS]
    kept = {i: tuple(k for k in line_keys if k in members) for i, members in enumerate(sets)}
    counts = {tuple(line_keys): F.count(F.lit(1))}
    # Longest first: one sort then serves all windows.
    for n, some in enumerate(sorted(set(kept.values()) - set(counts), key=len, reverse=True)):
        left_out = F.struct(*[k for k in line_keys if k not in some])
        first = F.min(left_out).over(Window.partitionBy("order_id", *some))
        rows = rows.withColumn(f"_first{n}", left_out.eqNullSafe(first))
        counts[some] = F.count_if(f"_first{n}")
    names = {some: f"_orders{n}" for n, some in enumerate(counts)}
    totals = rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ORDER_GRAIN_COLUMNS],
        *[count.alias(names[some]) for some, count in counts.items()])
    variants = F.array(*[
        F.struct(
            F.lit(i).alias("_set"), F.col(names[kept[i]]).alias("_orders"),
            *[(F.col(k) if k in members else F.lit(None).cast(rows.schema[k].dataType)).alias(k)
              for k in keys],
            F.lit(True).alias("_present") if not members else
            reduce(and_, [F.col(k).isNotNull() for k in members]).alias("_present"))
        for i, members in enumerate(sets)
    ])
    parts = totals.select(*ORDER_GRAIN_COLUMNS, F.inline(variants)).where("_present")
    orders = F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders")
    return parts.groupBy("_set", *keys).agg(
        *[orders if name == "orders" else measure(name, True) for name in measure_names])


def grouped(
    sales: DataFrame,
    keys: Sequence[str],
    measure_names: Sequence[str],
    order: bool = True,
) -> DataFrame:
    """Measures per distinct non-NULL key combination, sorted by the keys.

    Rows are first reduced to one row per (order, keys) where they are (see
    ``order_grain``), so distinct orders become a plain row count.
    """
    rows = drop_null_keys(sales, keys)
    if "order_id" not in sales.columns:
        grain = is_order_grain(sales.columns)
        out = rows.groupBy(*keys).agg(*measures(list(measure_names), grain))
    else:
        out = order_grain(rows, keys).groupBy(*keys).agg(*measures(list(measure_names), True))
    out = out.select(*keys, *measure_names)
    return out.orderBy(*keys) if order else out


# ---------------------------------------------------------------- headline numbers


def kpi_overview(sales: DataFrame) -> DataFrame:
    """The six headline KPIs as one row (sums 0 and mean NULL on empty input)."""
    if "order_id" in sales.columns and is_order_grain(sales.columns):
        # Rows may be finer than one per order (per product keys): reduce per order first.
        return order_grain(sales, []).agg(*kpi_measures(True))
    return sales.agg(*kpi_measures(is_order_grain(sales.columns)))


def kpi_trend(sales: DataFrame) -> DataFrame:
    """The six KPIs per order month, the series behind the card sparklines."""
    return monthly(sales, [], KPI_NAMES)


def monthly(sales: DataFrame, keys: Sequence[str], measure_names: Sequence[str]) -> DataFrame:
    """Measures per (keys, order month); rows with a NULL key or order date drop out.

    Grouping runs on the month's first day (a date) and the ``yyyy-MM`` label is made
    after aggregation, on the small result.
    """
    dated = drop_null_keys(sales, [*keys, "order_date"]).withColumn("_month", month_start())
    out = grouped(dated, [*keys, "_month"], measure_names, order=False)
    out = out.orderBy(*keys, "_month")
    return out.select(*keys, month_label(F.col("_month")).alias("month"), *measure_names)


def kpi_year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly KPIs beside the same month one year earlier, with net and order growth.

    The monthly series has one row per calendar month, so pairing it with itself shifted
    by twelve months joins two tables bounded by the calendar, not by the data volume.
    A month whose previous year has no rows gets NULL previous values and growth.
    """
    names = ["gross_revenue", "net_revenue", "orders", "quantity"]
    dated = drop_null_keys(sales, ["order_date"]).withColumn("_month", month_start())
    series = grouped(dated, ["_month"], names, order=False)
    earlier = series.select(
        F.add_months("_month", 12).alias("_month"),
        *[F.col(n).alias(f"prev_{n}") for n in names],
    )
    out = series.join(earlier, "_month", "left")

    def growth(name: str):
        now, before = F.col(name).cast("double"), F.col(f"prev_{name}").cast("double")
        return F.try_divide(now - before, F.abs(before))

    return out.orderBy("_month").select(
        month_label(F.col("_month")).alias("month"),
        *names,
        *[f"prev_{n}" for n in names],
        growth("net_revenue").alias("net_revenue_growth"),
        growth("orders").alias("orders_growth"),
    )


def monthly_orders_revenue(sales: DataFrame) -> DataFrame:
    return monthly(sales, [], ["orders", "gross_revenue"])


def monthly_kpis_by_country(sales: DataFrame) -> DataFrame:
    return monthly(sales, ["country"], KPI_NAMES)


def monthly_kpis_by_category(sales: DataFrame) -> DataFrame:
    return monthly(sales, ["category_name"], KPI_NAMES)


def kpi_slicer_cube(sales: DataFrame) -> DataFrame:
    """Six KPIs for every category x country x title setting, NULL standing for "All".

    All eight slicer combinations come out of one pass (see ``grouping_sets``). A NULL
    value never forms a group of its own, because the slicer never offers NULL; at an
    "All" level the rows with NULL count.
    """
    keys = ["category_name", "country", "title"]
    sets = [[k for i, k in enumerate(keys) if mask & (1 << i)] for mask in range(8)]
    return grouping_sets(sales, keys, sets, KPI_NAMES).select(*keys, *KPI_NAMES)


# ---------------------------------------------------------------- overview page


def revenue_by_geography(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["country", "city"], ["net_revenue"])


def shipping_days_by_company(sales: DataFrame) -> DataFrame:
    """Mean days to ship per shipper, fastest first; a shipper with no shipped line last."""
    out = grouped(sales, ["shipping_company"], ["avg_days_to_ship"], order=False)
    return out.orderBy(F.asc_nulls_last("avg_days_to_ship"), "shipping_company")


def days_to_ship_percentiles(sales: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days to ship over the lines of each shipper.

    Lines are counted per shipper and number of days first. The running counts then cover
    one row per number of days, however many lines there are, and give exact percentiles.
    """
    weight = F.sum(LINE_COUNT) if is_order_grain(sales.columns) else F.count(F.lit(1))
    per_day = drop_null_keys(sales, ["shipping_company", "days_to_ship"]).groupBy(
        "shipping_company", "days_to_ship").agg(weight.alias("n"))
    shipper = Window.partitionBy("shipping_company")
    counted = per_day.select(
        "shipping_company", "days_to_ship", F.sum("n").over(shipper).alias("total"),
        F.sum("n").over(shipper.orderBy("days_to_ship")).alias("upto"))

    def percentile(p: int):
        reached = F.col("upto") * 100 >= F.col("total") * p
        return F.min(F.when(reached, F.col("days_to_ship"))).cast("int").alias(f"p{p}")

    return counted.groupBy("shipping_company").agg(
        F.max("total").alias("lines"), *map(percentile, (50, 90, 99))).orderBy("shipping_company")


# ---------------------------------------------------------------- product page


def orders_by_product(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["product_name"], ["orders"])


def top_k(report: DataFrame, key: str, value: str, k: int, descending: bool) -> DataFrame:
    """The first ``k`` rows by ``value``, ties broken by ``key`` ascending (binary order).

    Planned as a per-task top-k followed by a merge of k rows per task, never a full sort.
    """
    first = F.desc(value) if descending else F.asc(value)
    return report.orderBy(first, F.asc(key)).limit(k)


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(grouped(sales, ["product_name"], ["orders"], order=False),
                 "product_name", "orders", k, True)


def bottom_products(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(grouped(sales, ["product_name"], ["orders"], order=False),
                 "product_name", "orders", k, False)


def top_k_per_group(
    sales: DataFrame, group: str, item: str, k: int = 5, value: str = "orders"
) -> DataFrame:
    """The ``k`` items with the most orders within each group, ranked 1..k.

    The ``row_number() <= k`` filter lets Spark cut each window partition to k rows
    before and after the shuffle, so a group with many items never sorts them all.
    """
    counts = grouped(sales, [group, item], [value], order=False)
    w = Window.partitionBy(group).orderBy(F.desc(value), F.asc(item))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), item, value).orderBy(
        group, "rank"
    )


def category_performance(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["category_name"], PERFORMANCE_NAMES)


def stock_by_category(products: DataFrame) -> DataFrame:
    """Units in stock and on order per category, from the product dimension only.

    The sales view repeats stock on every line, so summing it there would overcount; the
    report therefore takes the dimension and ignores every sales filter.
    """
    out = drop_null_keys(products, ["category_name"]).groupBy("category_name").agg(
        sum_or_zero("units_in_stock"), sum_or_zero("units_on_order")
    )
    return out.orderBy("category_name")


# ---------------------------------------------------------------- employee page


def orders_by_employee(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["employee_name"], ["orders"])


def top_employees(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(grouped(sales, ["employee_name"], ["orders"], order=False),
                 "employee_name", "orders", k, True)


def bottom_employees(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(grouped(sales, ["employee_name"], ["orders"], order=False),
                 "employee_name", "orders", k, False)


def title_performance(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["title"], PERFORMANCE_NAMES)


def net_revenue_by_title(sales: DataFrame) -> DataFrame:
    return grouped(sales, ["title"], ["net_revenue"])


def revenue_per_order_by_employee(sales: DataFrame) -> DataFrame:
    """Net revenue per distinct order for each employee first name, highest first."""
    out = grouped(sales, ["employee_name"], ["net_revenue", "orders"], order=False)
    ratio = revenue_per_order(F.col("net_revenue"), F.col("orders"))
    out = out.withColumn("revenue_per_order", ratio).withColumn(
        "revenue_per_order_label", F.bround("revenue_per_order", 0).cast("long")
    )
    return out.orderBy(F.desc("revenue_per_order"), "employee_name")


def title_waterfall(sales: DataFrame) -> DataFrame:
    """Each title's net revenue as a waterfall step, largest first.

    The running sum is a window over the per-title totals. Titles are a short list of job
    titles, so the single ordered window partition holds one row per title.
    """
    per_title = grouped(sales, ["title"], ["net_revenue"], order=False)
    order = [F.desc("net_revenue"), F.asc("title")]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_title.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("step"),
        "title",
        F.col("net_revenue").alias("delta"),
        F.sum("net_revenue").over(running).alias("end"),
    )
    out = out.withColumn("start", (F.col("end") - F.col("delta")).cast(out.schema["end"].dataType))
    out = out.withColumn(
        "direction", F.when(F.col("delta") >= 0, "increase").otherwise("decrease")
    )
    return out.select("step", "title", "delta", "start", "end", "direction").orderBy("step")


# ---------------------------------------------------------------- rollups


def rollup_levels(
    sales: DataFrame,
    outer: str,
    inner: str,
    level_names: tuple[str, str, str],
    measure_names: Sequence[str] = PERFORMANCE_NAMES,
) -> DataFrame:
    """Measures at (outer, inner), outer and grand-total level.

    Rows with a NULL key are dropped first, so a NULL key in the output always marks a
    subtotal. Every level counts its own distinct orders from the lines, never from its
    children.
    """
    total, top, leaf = level_names
    rows = drop_null_keys(sales, [outer, inner])
    out = grouping_sets(rows, [outer, inner], [[outer, inner], [outer], []], measure_names)
    level = (
        F.when(F.col("_set") == 0, F.lit(leaf))
        .when(F.col("_set") == 1, F.lit(top))
        .otherwise(F.lit(total))
    )
    out = out.select(level.alias("level"), outer, inner, *measure_names)
    return out.orderBy(F.asc_nulls_first(outer), F.asc_nulls_first(inner))


def category_product_rollup(sales: DataFrame) -> DataFrame:
    return rollup_levels(sales, "category_name", "product_name", ("total", "category", "product"))


def title_employee_rollup(sales: DataFrame) -> DataFrame:
    return rollup_levels(sales, "title", "employee_name", ("total", "title", "employee"))


def country_city_rollup(sales: DataFrame) -> DataFrame:
    return rollup_levels(sales, "country", "city", ("total", "country", "city"))


def stock_rollup(products: DataFrame) -> DataFrame:
    """Stock by category and product name with subtotals, from the product dimension."""
    rows = drop_null_keys(products, ["category_name", "product_name"])
    out = rows.rollup("category_name", "product_name").agg(
        sum_or_zero("units_in_stock"), sum_or_zero("units_on_order"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("product"))
             .when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("total")))
    out = out.select(level.alias("level"), "category_name", "product_name", "units_in_stock",
                     "units_on_order")
    return out.orderBy(F.asc_nulls_first("category_name"), F.asc_nulls_first("product_name"))


# ---------------------------------------------------------------- other views


DATE_ROLES = {"order": "order_date", "shipped": "shipped_date", "hire": "hire_date"}


def sales_by_date_role(sales: DataFrame, role: str = "order") -> DataFrame:
    """Six measures by year, quarter and month of the order, shipped or hire date."""
    if role not in DATE_ROLES:
        raise ValueError(f"role must be one of {sorted(DATE_ROLES)}")
    date_col = DATE_ROLES[role]
    rows = sales.where(F.col(date_col).isNotNull()).withColumn("_month", month_start(date_col))
    out = grouped(rows, ["_month"], KPI_NAMES, order=False).orderBy("_month")
    return out.select(
        F.lit(role).alias("role"),
        F.year("_month").alias("year"),
        F.quarter("_month").alias("quarter"),
        F.month("_month").alias("month"),
        *KPI_NAMES,
    )


def sales_by_supplier(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Measures per supplier of each line's product, named from the supplier dimension.

    Lines are aggregated per supplier id first; only the small result is joined to the
    suppliers, so the join input is one row per supplier, not one per line.
    """
    per_supplier = grouped(sales, ["supplier_id"], PERFORMANCE_NAMES, order=False)
    names = suppliers.select(
        "supplier_id",
        F.col("company_name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
    )
    out = per_supplier.join(names, "supplier_id", "left")
    return out.select("supplier_id", "supplier_name", "supplier_country",
                      *PERFORMANCE_NAMES).orderBy("supplier_id")


def approx_orders_by_product(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per product name from a HyperLogLog++ sketch.

    The sketch is a fixed-size register array per group, merged map-side, so no
    (product, order) pairs are shuffled. ``rsd`` is the relative standard deviation.
    """
    rows = drop_null_keys(sales, ["product_name"])
    out = rows.groupBy("product_name").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders")
    )
    return out.orderBy("product_name")


def approx_orders_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = drop_null_keys(sales, ["order_date"]).withColumn("_month", month_start())
    out = rows.groupBy("_month").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
        measure("gross_revenue", is_order_grain(sales.columns)),
    )
    return out.orderBy("_month").select(
        month_label(F.col("_month")).alias("month"), "approx_orders", "gross_revenue"
    )


# ---------------------------------------------------------------- slicers


SLICER_COLUMNS = {"category": "category_name", "country": "country", "title": "title"}
HIERARCHY_COLUMNS = {
    "category": ("category_name", "product_name"),
    "country": ("country", "city"),
    "title": ("title", "employee_name"),
}


def slicer_values(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL values of the three slicers, one scan for all three."""
    stacked = sales.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("slicer"), F.col(col).alias("value"))
                for name, col in SLICER_COLUMNS.items()
            ])
        ).alias("_s")
    ).select("_s.slicer", "_s.value")
    return stacked.where(F.col("value").isNotNull()).distinct().orderBy("slicer", "value")


def hierarchy_slicer_values(sales: DataFrame) -> DataFrame:
    """Distinct (parent, child) pairs of the three two-level slicers."""
    stacked = sales.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("slicer"),
                    F.col(parent).alias("parent"),
                    F.col(child).alias("child"),
                )
                for name, (parent, child) in HIERARCHY_COLUMNS.items()
            ])
        ).alias("_s")
    ).select("_s.slicer", "_s.parent", "_s.child")
    pairs = stacked.where(F.col("parent").isNotNull() & F.col("child").isNotNull())
    return pairs.distinct().orderBy("slicer", "parent", "child")


def order_date_bounds(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date")
    )


# ---------------------------------------------------------------- customers and shipping


def customer_ranking(sales: DataFrame, k: int = 5) -> DataFrame:
    """Net revenue, orders and revenue per order of each company; the first and last k ranked.

    The ranks come from two top-k plans of k rows each and are joined back by name, so the
    companies are never sorted in one task for them.
    """
    companies = grouped(sales, ["company_name"], ["net_revenue", "orders"], order=False)

    def ranked(name: str, descending: bool) -> DataFrame:
        first = F.desc("net_revenue") if descending else F.asc("net_revenue")
        place = F.row_number().over(Window.orderBy(first, "company_name"))
        best = top_k(companies, "company_name", "net_revenue", k, descending)
        return F.broadcast(best.select("company_name", place.alias(name)))  # k rows

    out = companies.join(ranked("top_rank", True), "company_name", "left").join(
        ranked("bottom_rank", False), "company_name", "left")
    return out.select(
        "company_name", "net_revenue", "orders",
        revenue_per_order(F.col("net_revenue"), F.col("orders")).alias("revenue_per_order"),
        "top_rank", "bottom_rank",
    ).orderBy(F.desc("net_revenue"), "company_name")


def late_shipments(orders: DataFrame, late_after: int = 14) -> DataFrame:
    """Late lines and orders and unshipped orders per shipper, from rows of one per order.

    Late means shipped more than ``late_after`` days after the order date.
    """
    late = F.coalesce(F.col("days_to_ship") > late_after, F.lit(False))
    return drop_null_keys(orders, ["shipping_company"]).groupBy("shipping_company").agg(
        F.coalesce(F.sum(F.when(late, F.col(LINE_COUNT))), F.lit(0)).alias("late_lines"),
        F.count_if(late).alias("late_orders"),
        F.count_if(F.col("shipped_date").isNull()).alias("unshipped_orders"),
    ).orderBy("shipping_company")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers still ordering, and their net revenue, by months since their first order.

    ``orders`` has customer_id, order_date and net_revenue. It shrinks to one row per customer
    and month before a window looks for the first month, so no customer is too large. All
    customers of a cohort order in its month 0, which therefore holds the cohort's size.
    """
    monthly_sums = orders.groupBy("customer_id", month_start().alias("_month")).agg(
        F.sum("net_revenue").alias("net_revenue"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("_month", "_first").cast("int")
    active = monthly_sums.withColumn("_first", first).groupBy("_first", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), sum_or_zero("net_revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("_first"))
    return active.withColumn("cohort_size", size).select(
        month_label(F.col("_first")).alias("cohort_month"), "months_since", "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("net_revenue").cast("decimal(38,6)").alias("net_revenue"),
    ).orderBy("cohort_month", "months_since")


def stock_cover(products: DataFrame, lines: DataFrame, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at its rate of sale in the last ``days`` days.

    ``lines`` has product_id, quantity and order_date; the period ends with its latest date.
    Without sales in the period, or without a known stock, the cover is NULL.
    """
    daily = lines.where("order_date IS NOT NULL").groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("quantity"))
    latest = daily.agg(F.max("order_date")).scalar()
    sold = daily.where(F.col("order_date") > F.date_sub(latest, days)).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"))
    units = F.coalesce("units_sold", F.lit(0)).cast("long")
    cover = F.when(units > 0, F.col("units_in_stock").cast("double") * days / units)
    return products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "category_name", "units_in_stock", "units_on_order",
        units.alias("units_sold"), cover.alias("days_of_cover"),
    ).orderBy("product_id")
