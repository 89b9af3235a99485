"""Shared plumbing of the jobs: read the sources, build only the sales columns needed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starline.operators.filters import NO_FILTER, SalesFilter
from starline.operators.model import order_rows, sales_rows, supports_order_grain
from starline.sources.tables import Sources, read_sources

# What the six KPIs are computed from.
KPI_INPUTS = ("order_id", "gross_revenue", "discount_amount", "net_revenue", "quantity", "days_to_ship")


def filtered_sales(
    src: Sources, columns: Iterable[str], flt: SalesFilter | None = None,
    lines: bool = False,
) -> DataFrame:
    """Sales rows with ``columns`` (plus what the filter reads), filtered by ``flt``.

    When every needed column is an order attribute (customer, employee, shipper, dates),
    a product key (product, category, supplier) or a summable measure, the rows come at
    order grain: one row per order and product keys with its lines summed, which the
    reports aggregate to the same results with less data moved. Pass ``lines=True`` for
    line rows regardless (e.g. for per-line quantiles).
    """
    flt = flt or NO_FILTER
    if not lines and supports_order_grain(columns):
        # Product conditions act on lines before they are summed; the order conditions
        # read columns fixed per order, which never split an order's row.
        by_order = flt.order_part()
        cols = list(dict.fromkeys([*columns, *sorted(by_order.columns())]))
        return by_order.apply(order_rows(src, cols, flt.product_part().predicate()))
    cols = list(dict.fromkeys([*columns, *sorted(flt.columns())]))
    if {"gross_revenue", "discount_amount", "net_revenue"} & set(cols):
        # The raw line values let reports sum money in exact integer units.
        cols = list(dict.fromkeys([*cols, "unit_price", "quantity", "discount"]))
    # Reports reduce lines per order first; the order key costs nothing to carry.
    cols = list(dict.fromkeys(["order_id", *cols]))
    return flt.apply(sales_rows(src, cols))


def load(spark: SparkSession, source_dir: str) -> Sources:
    return read_sources(spark, source_dir)


# Shared SQL (DuckDB dialect) stating the sales rows over the eight source tables, used by
# the SQL statements of the reports: every line with an order header, left-joined to
# customers, employees, shippers and categorized products.
SALES_ROWS_SQL = """
product_dim AS (
    SELECT c.category_id, c.category_name, c.description, p.product_id, p.product_name,
           p.supplier_id, p.unit_price, p.units_in_stock, p.units_on_order
    FROM products p JOIN categories c ON p.category_id = c.category_id
),
sales AS (
    SELECT od.order_id, od.product_id, od.unit_price, od.quantity, od.discount,
           o.order_date, o.shipped_date,
           cu.company_name, cu.contact_name, cu.contact_title, cu.city, cu.country,
           e.last_name, e.first_name AS employee_name, e.title, e.hire_date,
           e.city AS employee_city, sh.company_name AS shipping_company,
           od.unit_price * od.quantity AS gross_revenue,
           od.unit_price * od.quantity * od.discount AS discount_amount,
           od.unit_price * od.quantity - od.unit_price * od.quantity * od.discount
               AS net_revenue,
           CAST(datediff('day', o.order_date, o.shipped_date) AS INTEGER) AS days_to_ship,
           pd.category_name, pd.product_name, pd.units_in_stock, pd.units_on_order,
           pd.supplier_id
    FROM order_details od
    JOIN order_headers o ON od.order_id = o.order_id
    LEFT JOIN customers cu ON o.customer_id = cu.customer_id
    LEFT JOIN employees e ON o.employee_id = e.employee_id
    LEFT JOIN shippers sh ON o.ship_via = sh.shipper_id
    LEFT JOIN product_dim pd ON od.product_id = pd.product_id
)"""

# The six measures in SQL, as the reports define them.
KPI_SELECT_SQL = """
    COALESCE(SUM(gross_revenue), 0) AS gross_revenue,
    COALESCE(SUM(discount_amount), 0) AS discount_amount,
    COALESCE(SUM(net_revenue), 0) AS net_revenue,
    COUNT(DISTINCT order_id) AS orders,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
    AVG(days_to_ship) AS avg_days_to_ship"""

PERFORMANCE_SELECT_SQL = """
    COUNT(DISTINCT order_id) AS orders,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
    COALESCE(SUM(gross_revenue), 0) AS gross_revenue,
    COALESCE(SUM(discount_amount), 0) AS discount_amount,
    COALESCE(SUM(net_revenue), 0) AS net_revenue"""


def with_sales(body: str) -> str:
    """A full SQL statement: the sales rows as a CTE, then ``body``."""
    return f"WITH {SALES_ROWS_SQL}\n{body}"
