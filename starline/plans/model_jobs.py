"""Model-building jobs: the fact, the dimensions, the sales view, slicer lists, calendar.

Each job reads the source tables from a folder and returns a lazy DataFrame. The ``*_SQL``
constants state each result in SQL over the same tables (checked by the test suite).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starline.operators import model, reports
from starline.operators.filters import SalesFilter
from starline.plans.common import SALES_ROWS_SQL, load
from starline.schemas import FACT_COLUMNS, VIEW_COLUMNS

_FACT_LIST = ", ".join(FACT_COLUMNS)
_VIEW_LIST = ", ".join(VIEW_COLUMNS)


def order_details_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-column order-line fact with customer, employee and shipper attributes."""
    return model.order_details_fact(load(spark, source_dir))


ORDER_DETAILS_FACT_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT {_FACT_LIST} FROM sales"


def product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorized products with their category name and description."""
    return model.product_dim(load(spark, source_dir))


PRODUCT_DIM_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT * FROM product_dim ORDER BY product_id"


def suppliers_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.suppliers_dim(load(spark, source_dir))


SUPPLIERS_DIM_SQL = """
SELECT supplier_id, company_name, contact_name, contact_title, city, country
FROM suppliers ORDER BY supplier_id"""


def v_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 26-column sales view: the input of every sales report."""
    return model.sales_view(load(spark, source_dir))


V_ORDER_DETAILS_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT {_VIEW_LIST} FROM sales"


def filtered_view(spark: SparkSession, source_dir: str, flt: SalesFilter | None) -> DataFrame:
    """Sales-view rows matching every set slicer (None: all rows)."""
    view = model.sales_view(load(spark, source_dir))
    return flt.apply(view) if flt else view


def filter_category(spark: SparkSession, source_dir: str,
                    category: str | None = None) -> DataFrame:
    """Sales rows of one product category (exact match); all rows when unset."""
    return filtered_view(spark, source_dir, SalesFilter(category=category))


def filter_country(spark: SparkSession, source_dir: str,
                   country: str | None = None) -> DataFrame:
    """Sales rows of customers in one country (byte-exact match); all rows when unset."""
    return filtered_view(spark, source_dir, SalesFilter(country=country))


def filter_title(spark: SparkSession, source_dir: str, title: str | None = None) -> DataFrame:
    """Sales rows sold by employees with one title (exact match); all rows when unset."""
    return filtered_view(spark, source_dir, SalesFilter(title=title))


def filter_date_range(spark: SparkSession, source_dir: str,
                      start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
    """Sales rows with start <= order_date <= end; no date filter unless both are set."""
    return filtered_view(spark, source_dir, SalesFilter(start=start, end=end))


def filter_combined(spark: SparkSession, source_dir: str,
                    flt: SalesFilter | None = None) -> DataFrame:
    """Sales rows matching category, country, title and date range together."""
    flt = flt or SalesFilter()
    return filtered_view(spark, source_dir, flt.without("product", "city", "employee"))


def filter_hierarchy(spark: SparkSession, source_dir: str,
                     flt: SalesFilter | None = None) -> DataFrame:
    """Sales rows matching two-level slicers (category/product, country/city,
    title/employee first name) and the date range."""
    return filtered_view(spark, source_dir, flt)


FILTER_ALL_ROWS_SQL = V_ORDER_DETAILS_SQL


def slicer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values offered by the category, country and title slicers."""
    sales = model.order_rows(load(spark, source_dir), ["category_name", "country", "title"])
    return reports.slicer_values(sales)


SLICER_VALUES_SQL = f"""WITH {SALES_ROWS_SQL}
SELECT DISTINCT * FROM (
    SELECT 'category' AS slicer, category_name AS value FROM sales
    UNION ALL SELECT 'country', country FROM sales
    UNION ALL SELECT 'title', title FROM sales
) WHERE value IS NOT NULL ORDER BY slicer, value"""


def hierarchy_slicer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-level slicer values under each first-level value."""
    cols = ["category_name", "product_name", "country", "city", "title", "employee_name"]
    return reports.hierarchy_slicer_values(model.order_rows(load(spark, source_dir), cols))


HIERARCHY_SLICER_VALUES_SQL = f"""WITH {SALES_ROWS_SQL}
SELECT DISTINCT * FROM (
    SELECT 'category' AS slicer, category_name AS parent, product_name AS child FROM sales
    UNION ALL SELECT 'country', country, city FROM sales
    UNION ALL SELECT 'title', title, employee_name FROM sales
) WHERE parent IS NOT NULL AND child IS NOT NULL ORDER BY slicer, parent, child"""


def order_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date over all lines that have an order header."""
    return reports.order_date_bounds(model.order_rows(load(spark, source_dir), ["order_date"]))


ORDER_DATE_BOUNDS_SQL = """
SELECT MIN(o.order_date) AS min_order_date, MAX(o.order_date) AS max_order_date
FROM order_details od JOIN order_headers o ON od.order_id = o.order_id"""


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every order, shipped and hire date, one row per day."""
    return model.date_dimension(load(spark, source_dir))


DATE_DIMENSION_SQL = """
WITH bounds AS (
    SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
        SELECT order_date AS d FROM order_headers UNION ALL
        SELECT shipped_date FROM order_headers UNION ALL
        SELECT hire_date FROM employees)
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, strftime(day, '%Y-%m') AS month_label,
       CAST(day(day) AS INTEGER) AS day_of_month
FROM days ORDER BY day"""
