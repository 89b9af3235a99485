"""Row-level revenue and shipping columns and the six shared sales measures.

Each measure is a plain aggregate ``Column``; every report reuses the same expressions, so
KPI cards, grouped reports and rollups agree by construction. Sums return 0 (never NULL)
on empty input and stay decimal; ``avg_days_to_ship`` is a per-line mean and is NULL when
no line has both dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Names of the six headline measures, in card order.
KPI_NAMES = (
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "orders",
    "quantity",
    "avg_days_to_ship",
)

# The five measures of the category, title and rollup reports, in report order.
PERFORMANCE_NAMES = ("orders", "quantity", "gross_revenue", "discount_amount", "net_revenue")

MONEY_NAMES = ("gross_revenue", "discount_amount", "net_revenue")


def gross_revenue_col() -> Column:
    """Line price times quantity: the price charged on the line, not the list price."""
    return F.col("unit_price") * F.col("quantity")


def discount_amount_col() -> Column:
    """Gross revenue times the discount fraction; NULL when the discount is NULL."""
    return gross_revenue_col() * F.col("discount")


def net_revenue_col() -> Column:
    return gross_revenue_col() - discount_amount_col()


def days_to_ship_col() -> Column:
    """Whole days from order to shipment; negative when shipped before the order date."""
    return F.datediff(F.col("shipped_date"), F.col("order_date"))


def derived_columns() -> dict[str, Column]:
    """The four calculated fact columns, keyed by name."""
    return {
        "gross_revenue": gross_revenue_col(),
        "discount_amount": discount_amount_col(),
        "net_revenue": net_revenue_col(),
        "days_to_ship": days_to_ship_col(),
    }


def sum_or_zero(name: str) -> Column:
    """SUM that gives 0 instead of NULL when no value is present."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


# Result types of the summed measures, as a sum over order lines yields them.
SUM_TYPES = {
    "gross_revenue": DecimalType(33, 2),
    "discount_amount": DecimalType(38, 6),
    "net_revenue": DecimalType(38, 6),
    "quantity": LongType(),
}

# Columns of order-grain rows (one row per order, lines already summed): the per-order
# sums keep their measure names, plus the counts needed for exact line-weighted means.
LINE_COUNT = "line_count"
SHIPPED_LINE_COUNT = "shipped_line_count"
DAYS_TO_SHIP_TOTAL = "days_to_ship_total"
ORDER_GRAIN_COLUMNS = ("gross_revenue", "discount_amount", "net_revenue", "quantity",
                       LINE_COUNT, SHIPPED_LINE_COUNT, DAYS_TO_SHIP_TOTAL)


def line_sums() -> list[Column]:
    """Per-order sums of the line measures; ``measure(..., order_grain=True)`` totals them.

    Money stays decimal, so a line or an order of any value is summed exactly.
    """
    return [
        F.sum(gross_revenue_col()).alias("gross_revenue"),
        F.sum(discount_amount_col()).alias("discount_amount"),
        F.sum(net_revenue_col()).alias("net_revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias(LINE_COUNT),
    ]


def is_order_grain(df_columns: list[str]) -> bool:
    return LINE_COUNT in df_columns


def measure(name: str, order_grain: bool = False) -> Column:
    """One measure over line rows, or over order-grain rows when ``order_grain``.

    Both give identical values: sums of per-order sums are the sums over lines, each
    order-grain row is one distinct order, and the line-weighted mean is the total of
    days over lines divided by the number of lines with a value.
    """
    if name in SUM_TYPES:
        if order_grain:
            dtype = SUM_TYPES[name]
            return F.coalesce(F.sum(name).cast(dtype), F.lit(0).cast(dtype)).alias(name)
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)
    if name == "orders":
        if order_grain:
            return F.count(F.lit(1)).alias("orders")
        # Exact: an order spans several lines, products and categories.
        return F.count_distinct("order_id").alias("orders")
    if name == "avg_days_to_ship":
        if order_grain:
            return F.try_divide(F.sum(DAYS_TO_SHIP_TOTAL).cast("double"),
                                F.sum(SHIPPED_LINE_COUNT).cast("double")).alias(name)
        # Mean over lines, not orders: a three-line order weighs three times.
        return F.avg("days_to_ship").alias("avg_days_to_ship")
    raise ValueError(f"unknown measure {name!r}")


def measures(names: tuple[str, ...] | list[str] = KPI_NAMES,
             order_grain: bool = False) -> list[Column]:
    return [measure(n, order_grain) for n in names]


def kpi_measures(order_grain: bool = False) -> list[Column]:
    return measures(KPI_NAMES, order_grain)


def month_start(date_col: str = "order_date") -> Column:
    """First day of the month: a compact grouping key, formatted only after aggregation."""
    return F.trunc(F.col(date_col), "month")


def month_label(col: Column) -> Column:
    """Year-month label such as ``2024-03``."""
    return F.date_format(col, "yyyy-MM")


def money_as_double(col: Column) -> Column:
    """Decimal money rounded to cents as decimal, then converted to double."""
    return F.round(col, 2).cast("double")


def revenue_per_order(net: Column, orders: Column) -> Column:
    """Net revenue per distinct order as double; NULL when there are no orders."""
    return F.try_divide(net.cast("double"), orders.cast("double"))
