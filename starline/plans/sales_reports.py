"""Dashboard report jobs: each reads the source tables from a folder and returns one report.

Every job takes an optional ``SalesFilter`` (category, country, title and order-date
slicers; ``None`` everywhere means no filter) and builds only the joins its columns and
filter need. The ``*_SQL`` constants state the unfiltered result of each job in SQL over the
same source tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.functions import labels
from starline.functions.measures import net_revenue_col
from starline.operators import baskets, reports
from starline.operators.filters import SalesFilter
from starline.operators.model import product_dim
from starline.plans.common import (
    KPI_INPUTS,
    KPI_SELECT_SQL,
    PERFORMANCE_SELECT_SQL,
    filtered_sales,
    load,
    with_sales,
)

MONEY = ("gross_revenue", "discount_amount", "net_revenue")
PERF_INPUTS = ("order_id", *MONEY, "quantity")


def _sales(spark: SparkSession, source_dir: str, columns, flt: SalesFilter | None,
           lines: bool = False) -> DataFrame:
    return filtered_sales(load(spark, source_dir), columns, flt, lines)


# ---------------------------------------------------------------- KPIs


def kpi_overview(spark: SparkSession, source_dir: str,
                 flt: SalesFilter | None = None) -> DataFrame:
    """The six headline KPIs over the filtered sales rows, one row."""
    return reports.kpi_overview(_sales(spark, source_dir, KPI_INPUTS, flt))


KPI_OVERVIEW_SQL = with_sales(f"SELECT {KPI_SELECT_SQL} FROM sales")


def kpi_cards(spark: SparkSession, source_dir: str,
              flt: SalesFilter | None = None) -> DataFrame:
    """Display labels of the six KPI cards."""
    return labels.kpi_cards(kpi_overview(spark, source_dir, flt))


def _card_sql(col: str) -> str:
    return (f"CASE WHEN CAST({col} AS DOUBLE) >= 1000 "
            f"THEN printf('%.1fK', CAST({col} AS DOUBLE) / 1000) "
            f"ELSE printf('%.0f', CAST({col} AS DOUBLE)) END")


KPI_CARDS_SQL = with_sales(f"""
, k AS (SELECT {KPI_SELECT_SQL} FROM sales)
SELECT {_card_sql("gross_revenue")} AS gross_label,
       {_card_sql("discount_amount")} AS discount_label,
       {_card_sql("net_revenue")} AS net_label,
       format('{{:,}}', orders) AS orders_label,
       {_card_sql("quantity")} AS quantity_label,
       printf('%.2f', avg_days_to_ship) AS avg_days_label
FROM k""")


def kpi_trend(spark: SparkSession, source_dir: str,
              flt: SalesFilter | None = None) -> DataFrame:
    """The six KPIs per order month (``yyyy-MM``), the sparkline series."""
    return reports.kpi_trend(_sales(spark, source_dir, (*KPI_INPUTS, "order_date"), flt))


KPI_TREND_SQL = with_sales(f"""
SELECT strftime(order_date, '%Y-%m') AS month, {KPI_SELECT_SQL}
FROM sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")


def kpi_slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six KPIs for every category x country x title slicer setting ("All" = NULL)."""
    cols = (*KPI_INPUTS, "category_name", "country", "title")
    return reports.kpi_slicer_cube(_sales(spark, source_dir, cols, None))


KPI_SLICER_CUBE_SQL = with_sales(f"""
, cube AS (
    SELECT category_name, country, title, GROUPING(category_name) AS g_cat,
           GROUPING(country) AS g_cty, GROUPING(title) AS g_tit, {KPI_SELECT_SQL}
    FROM sales GROUP BY CUBE (category_name, country, title)
)
SELECT category_name, country, title, gross_revenue, discount_amount, net_revenue, orders,
       quantity, avg_days_to_ship
FROM cube
WHERE (g_cat = 1 OR category_name IS NOT NULL) AND (g_cty = 1 OR country IS NOT NULL)
  AND (g_tit = 1 OR title IS NOT NULL)""")


def kpi_year_over_year(spark: SparkSession, source_dir: str,
                       flt: SalesFilter | None = None) -> DataFrame:
    """Monthly gross, net, orders and quantity beside the same month a year earlier."""
    cols = ("order_id", "gross_revenue", "net_revenue", "quantity", "order_date")
    return reports.kpi_year_over_year(_sales(spark, source_dir, cols, flt))


KPI_YEAR_OVER_YEAR_SQL = with_sales("""
, m AS (
    SELECT date_trunc('month', order_date) AS m, COALESCE(SUM(gross_revenue), 0) AS g,
           COALESCE(SUM(net_revenue), 0) AS n, COUNT(DISTINCT order_id) AS o,
           CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS q
    FROM sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS month, a.g AS gross_revenue, a.n AS net_revenue,
       a.o AS orders, a.q AS quantity, b.g AS prev_gross_revenue, b.n AS prev_net_revenue,
       b.o AS prev_orders, b.q AS prev_quantity,
       CASE WHEN b.n IS NULL OR b.n = 0 THEN NULL
            ELSE (CAST(a.n AS DOUBLE) - CAST(b.n AS DOUBLE)) / abs(CAST(b.n AS DOUBLE)) END
           AS net_revenue_growth,
       CASE WHEN b.o IS NULL OR b.o = 0 THEN NULL
            ELSE (CAST(a.o AS DOUBLE) - CAST(b.o AS DOUBLE)) / abs(CAST(b.o AS DOUBLE)) END
           AS orders_growth
FROM m a LEFT JOIN m b ON b.m + INTERVAL 12 MONTH = a.m ORDER BY a.m""")


def monthly_kpis_by_country(spark: SparkSession, source_dir: str,
                            flt: SalesFilter | None = None) -> DataFrame:
    cols = (*KPI_INPUTS, "order_date", "country")
    return reports.monthly_kpis_by_country(_sales(spark, source_dir, cols, flt))


MONTHLY_KPIS_BY_COUNTRY_SQL = with_sales(f"""
SELECT country, strftime(order_date, '%Y-%m') AS month, {KPI_SELECT_SQL}
FROM sales WHERE country IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2""")


def monthly_kpis_by_category(spark: SparkSession, source_dir: str,
                             flt: SalesFilter | None = None) -> DataFrame:
    """Six KPIs per category and month; a category slicer would hide the other series."""
    flt = flt.without("category") if flt else None
    cols = (*KPI_INPUTS, "order_date", "category_name")
    return reports.monthly_kpis_by_category(_sales(spark, source_dir, cols, flt))


MONTHLY_KPIS_BY_CATEGORY_SQL = with_sales(f"""
SELECT category_name, strftime(order_date, '%Y-%m') AS month, {KPI_SELECT_SQL}
FROM sales WHERE category_name IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2""")


# ---------------------------------------------------------------- overview page


def revenue_by_geography(spark: SparkSession, source_dir: str,
                         flt: SalesFilter | None = None) -> DataFrame:
    cols = ("country", "city", "net_revenue")
    return reports.revenue_by_geography(_sales(spark, source_dir, cols, flt))


REVENUE_BY_GEOGRAPHY_SQL = with_sales("""
SELECT country, city, COALESCE(SUM(net_revenue), 0) AS net_revenue
FROM sales WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")


def monthly_orders_revenue(spark: SparkSession, source_dir: str,
                           flt: SalesFilter | None = None) -> DataFrame:
    cols = ("order_id", "order_date", "gross_revenue")
    return reports.monthly_orders_revenue(_sales(spark, source_dir, cols, flt))


MONTHLY_ORDERS_REVENUE_SQL = with_sales("""
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS orders,
       COALESCE(SUM(gross_revenue), 0) AS gross_revenue
FROM sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")


def shipping_days_by_company(spark: SparkSession, source_dir: str,
                             flt: SalesFilter | None = None) -> DataFrame:
    cols = ("shipping_company", "days_to_ship")
    return reports.shipping_days_by_company(_sales(spark, source_dir, cols, flt))


SHIPPING_DAYS_BY_COMPANY_SQL = with_sales("""
SELECT shipping_company, AVG(days_to_ship) AS avg_days_to_ship
FROM sales WHERE shipping_company IS NOT NULL GROUP BY 1
ORDER BY avg_days_to_ship ASC NULLS LAST, shipping_company""")


def days_to_ship_percentiles_by_shipper(spark: SparkSession, source_dir: str,
                                        flt: SalesFilter | None = None) -> DataFrame:
    cols = ("shipping_company", "days_to_ship")
    return reports.days_to_ship_percentiles(_sales(spark, source_dir, cols, flt))


# ---------------------------------------------------------------- product page


def orders_by_product(spark: SparkSession, source_dir: str,
                      flt: SalesFilter | None = None) -> DataFrame:
    return reports.orders_by_product(_sales(spark, source_dir, ("order_id", "product_name"), flt))


ORDERS_BY_PRODUCT_SQL = with_sales("""
SELECT product_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY 1""")


def top_products(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                 k: int = 5) -> DataFrame:
    return reports.top_products(_sales(spark, source_dir, ("order_id", "product_name"), flt), k)


TOP_PRODUCTS_SQL = with_sales("""
SELECT product_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY orders DESC, product_name
LIMIT 5""")


def products_bought_together(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                             k: int = 5) -> DataFrame:
    """For each product, the ``k`` others most often in the same orders, with share and lift."""
    return baskets.companions(_sales(spark, source_dir, ("order_id", "product_name"), flt), k)


PRODUCTS_BOUGHT_TOGETHER_SQL = with_sales("""
, baskets AS (SELECT DISTINCT order_id, product_name FROM sales WHERE product_name IS NOT NULL)
, n AS (SELECT product_name, COUNT(*) AS orders FROM baskets GROUP BY 1)
, pairs AS (
    SELECT a.product_name, b.product_name AS companion, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_name <> b.product_name
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY product_name ORDER BY orders_together DESC, companion) AS INTEGER) AS rank
    FROM pairs
)
SELECT r.product_name, rank, companion, orders_together, orders_together / p.orders AS share,
       orders_together / p.orders / (c.orders / (SELECT COUNT(DISTINCT order_id) FROM baskets))
           AS lift
FROM ranked r JOIN n p ON r.product_name = p.product_name JOIN n c ON r.companion = c.product_name
WHERE rank <= 5 ORDER BY r.product_name, rank""")


def bottom_products(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                    k: int = 5) -> DataFrame:
    return reports.bottom_products(_sales(spark, source_dir, ("order_id", "product_name"), flt),
                                   k)


BOTTOM_PRODUCTS_SQL = with_sales("""
SELECT product_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY orders ASC, product_name
LIMIT 5""")


def top_products_per_category(spark: SparkSession, source_dir: str,
                              flt: SalesFilter | None = None, k: int = 5) -> DataFrame:
    cols = ("order_id", "category_name", "product_name")
    return reports.top_k_per_group(_sales(spark, source_dir, cols, flt), "category_name",
                                   "product_name", k)


TOP_PRODUCTS_PER_CATEGORY_SQL = with_sales("""
, counts AS (
    SELECT category_name, product_name, COUNT(DISTINCT order_id) AS orders FROM sales
    WHERE category_name IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category_name
                                      ORDER BY orders DESC, product_name) AS INTEGER) AS rank
    FROM counts
)
SELECT category_name, rank, product_name, orders FROM ranked WHERE rank <= 5
ORDER BY category_name, rank""")


def category_performance(spark: SparkSession, source_dir: str,
                         flt: SalesFilter | None = None) -> DataFrame:
    cols = (*PERF_INPUTS, "category_name")
    return reports.category_performance(_sales(spark, source_dir, cols, flt))


CATEGORY_PERFORMANCE_SQL = with_sales(f"""
SELECT category_name, {PERFORMANCE_SELECT_SQL}
FROM sales WHERE category_name IS NOT NULL GROUP BY 1 ORDER BY 1""")


def stock_by_category(spark: SparkSession, source_dir: str,
                      flt: SalesFilter | None = None) -> DataFrame:
    """Stock per category from the product dimension; sales slicers do not apply."""
    return reports.stock_by_category(product_dim(load(spark, source_dir)))


STOCK_BY_CATEGORY_SQL = with_sales("""
SELECT category_name, CAST(COALESCE(SUM(units_in_stock), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(units_on_order), 0) AS BIGINT) AS units_on_order
FROM product_dim GROUP BY 1 ORDER BY 1""")


def category_product_rollup(spark: SparkSession, source_dir: str,
                            flt: SalesFilter | None = None) -> DataFrame:
    cols = (*PERF_INPUTS, "category_name", "product_name")
    return reports.category_product_rollup(_sales(spark, source_dir, cols, flt))


def _rollup_sql(outer: str, inner: str, levels: tuple[str, str, str]) -> str:
    total, top, leaf = levels
    return with_sales(f"""
SELECT CASE GROUPING({outer}, {inner}) WHEN 0 THEN '{leaf}' WHEN 1 THEN '{top}'
       ELSE '{total}' END AS level, {outer}, {inner}, {PERFORMANCE_SELECT_SQL}
FROM sales WHERE {outer} IS NOT NULL AND {inner} IS NOT NULL
GROUP BY ROLLUP ({outer}, {inner})
ORDER BY {outer} NULLS FIRST, {inner} NULLS FIRST""")


CATEGORY_PRODUCT_ROLLUP_SQL = _rollup_sql("category_name", "product_name",
                                          ("total", "category", "product"))


def stock_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_rollup(product_dim(load(spark, source_dir)))


STOCK_ROLLUP_SQL = with_sales("""
SELECT CASE GROUPING(category_name, product_name) WHEN 0 THEN 'product' WHEN 1 THEN 'category'
       ELSE 'total' END AS level, category_name, product_name,
       CAST(COALESCE(SUM(units_in_stock), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(units_on_order), 0) AS BIGINT) AS units_on_order
FROM product_dim WHERE category_name IS NOT NULL AND product_name IS NOT NULL
GROUP BY ROLLUP (category_name, product_name)
ORDER BY category_name NULLS FIRST, product_name NULLS FIRST""")


def approx_orders_by_product(spark: SparkSession, source_dir: str,
                             flt: SalesFilter | None = None) -> DataFrame:
    # Line rows: the sketch takes repeated orders as they are, so none are grouped before.
    return reports.approx_orders_by_product(
        _sales(spark, source_dir, ("order_id", "product_name"), flt, lines=True))


def approx_orders_by_month(spark: SparkSession, source_dir: str,
                           flt: SalesFilter | None = None) -> DataFrame:
    cols = ("order_id", "order_date", "gross_revenue")
    return reports.approx_orders_by_month(_sales(spark, source_dir, cols, flt))


# ---------------------------------------------------------------- employee page


def orders_by_employee(spark: SparkSession, source_dir: str,
                       flt: SalesFilter | None = None) -> DataFrame:
    return reports.orders_by_employee(
        _sales(spark, source_dir, ("order_id", "employee_name"), flt))


ORDERS_BY_EMPLOYEE_SQL = with_sales("""
SELECT employee_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE employee_name IS NOT NULL GROUP BY 1 ORDER BY 1""")


def top_employees(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                  k: int = 5) -> DataFrame:
    return reports.top_employees(_sales(spark, source_dir, ("order_id", "employee_name"), flt),
                                 k)


TOP_EMPLOYEES_SQL = with_sales("""
SELECT employee_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE employee_name IS NOT NULL GROUP BY 1 ORDER BY orders DESC, employee_name
LIMIT 5""")


def bottom_employees(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                     k: int = 5) -> DataFrame:
    return reports.bottom_employees(
        _sales(spark, source_dir, ("order_id", "employee_name"), flt), k)


BOTTOM_EMPLOYEES_SQL = with_sales("""
SELECT employee_name, COUNT(DISTINCT order_id) AS orders
FROM sales WHERE employee_name IS NOT NULL GROUP BY 1 ORDER BY orders ASC, employee_name
LIMIT 5""")


def top_employees_per_title(spark: SparkSession, source_dir: str,
                            flt: SalesFilter | None = None, k: int = 5) -> DataFrame:
    cols = ("order_id", "title", "employee_name")
    return reports.top_k_per_group(_sales(spark, source_dir, cols, flt), "title",
                                   "employee_name", k)


TOP_EMPLOYEES_PER_TITLE_SQL = with_sales("""
, counts AS (
    SELECT title, employee_name, COUNT(DISTINCT order_id) AS orders FROM sales
    WHERE title IS NOT NULL AND employee_name IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY title
                                      ORDER BY orders DESC, employee_name) AS INTEGER) AS rank
    FROM counts
)
SELECT title, rank, employee_name, orders FROM ranked WHERE rank <= 5 ORDER BY title, rank""")


def title_performance(spark: SparkSession, source_dir: str,
                      flt: SalesFilter | None = None) -> DataFrame:
    return reports.title_performance(_sales(spark, source_dir, (*PERF_INPUTS, "title"), flt))


TITLE_PERFORMANCE_SQL = with_sales(f"""
SELECT title, {PERFORMANCE_SELECT_SQL}
FROM sales WHERE title IS NOT NULL GROUP BY 1 ORDER BY 1""")


def net_revenue_by_title(spark: SparkSession, source_dir: str,
                         flt: SalesFilter | None = None) -> DataFrame:
    return reports.net_revenue_by_title(_sales(spark, source_dir, ("title", "net_revenue"), flt))


NET_REVENUE_BY_TITLE_SQL = with_sales("""
SELECT title, COALESCE(SUM(net_revenue), 0) AS net_revenue
FROM sales WHERE title IS NOT NULL GROUP BY 1 ORDER BY 1""")


def revenue_per_order_by_employee(spark: SparkSession, source_dir: str,
                                  flt: SalesFilter | None = None) -> DataFrame:
    cols = ("order_id", "employee_name", "net_revenue")
    return reports.revenue_per_order_by_employee(_sales(spark, source_dir, cols, flt))


REVENUE_PER_ORDER_BY_EMPLOYEE_SQL = with_sales("""
, per AS (
    SELECT employee_name, COALESCE(SUM(net_revenue), 0) AS net_revenue,
           COUNT(DISTINCT order_id) AS orders
    FROM sales WHERE employee_name IS NOT NULL GROUP BY 1
)
SELECT employee_name, net_revenue, orders,
       CAST(net_revenue AS DOUBLE) / orders AS revenue_per_order,
       CAST(round_even(CAST(net_revenue AS DOUBLE) / orders, 0) AS BIGINT)
           AS revenue_per_order_label
FROM per ORDER BY revenue_per_order DESC, employee_name""")


def title_employee_rollup(spark: SparkSession, source_dir: str,
                          flt: SalesFilter | None = None) -> DataFrame:
    cols = (*PERF_INPUTS, "title", "employee_name")
    return reports.title_employee_rollup(_sales(spark, source_dir, cols, flt))


TITLE_EMPLOYEE_ROLLUP_SQL = _rollup_sql("title", "employee_name", ("total", "title", "employee"))


def title_waterfall(spark: SparkSession, source_dir: str,
                    flt: SalesFilter | None = None) -> DataFrame:
    return reports.title_waterfall(_sales(spark, source_dir, ("title", "net_revenue"), flt))


TITLE_WATERFALL_SQL = with_sales("""
, per AS (
    SELECT title, COALESCE(SUM(net_revenue), 0) AS delta FROM sales
    WHERE title IS NOT NULL GROUP BY 1
), run AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY delta DESC, title) AS INTEGER) AS step, title,
           delta, SUM(delta) OVER (ORDER BY delta DESC, title
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "end"
    FROM per
)
SELECT step, title, delta, "end" - delta AS start, "end",
       CASE WHEN delta >= 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM run ORDER BY step""")


def country_city_rollup(spark: SparkSession, source_dir: str,
                        flt: SalesFilter | None = None) -> DataFrame:
    cols = (*PERF_INPUTS, "country", "city")
    return reports.country_city_rollup(_sales(spark, source_dir, cols, flt))


COUNTRY_CITY_ROLLUP_SQL = _rollup_sql("country", "city", ("total", "country", "city"))


# ---------------------------------------------------------------- other views


def sales_by_date_role(spark: SparkSession, source_dir: str, role: str = "order",
                       flt: SalesFilter | None = None) -> DataFrame:
    """Six measures by year, quarter and month of the order, shipped or hire date."""
    date_col = reports.DATE_ROLES[role]
    cols = (*KPI_INPUTS, date_col)
    return reports.sales_by_date_role(_sales(spark, source_dir, cols, flt), role)


SALES_BY_DATE_ROLE_SQL = with_sales(f"""
SELECT 'order' AS role, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, {KPI_SELECT_SQL}
FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 2, 4""")


def sales_by_supplier(spark: SparkSession, source_dir: str,
                      flt: SalesFilter | None = None) -> DataFrame:
    src = load(spark, source_dir)
    sales = filtered_sales(src, (*PERF_INPUTS, "supplier_id"), flt)
    return reports.sales_by_supplier(sales, src.suppliers)


SALES_BY_SUPPLIER_SQL = with_sales(f"""
, per AS (
    SELECT supplier_id, {PERFORMANCE_SELECT_SQL} FROM sales
    WHERE supplier_id IS NOT NULL GROUP BY 1
)
SELECT per.supplier_id, s.company_name AS supplier_name, s.country AS supplier_country,
       orders, quantity, gross_revenue, discount_amount, net_revenue
FROM per LEFT JOIN suppliers s ON per.supplier_id = s.supplier_id ORDER BY 1""")


# ---------------------------------------------------------------- customers and shipping


def customer_ranking(spark: SparkSession, source_dir: str,
                     flt: SalesFilter | None = None, k: int = 5) -> DataFrame:
    """Net revenue, orders and revenue per order of each company, with the top and bottom k."""
    cols = ("order_id", "net_revenue", "company_name")
    return reports.customer_ranking(_sales(spark, source_dir, cols, flt), k)


CUSTOMER_RANKING_SQL = with_sales("""
, per AS (
    SELECT company_name, COALESCE(SUM(net_revenue), 0) AS net_revenue,
           COUNT(DISTINCT order_id) AS orders
    FROM sales WHERE company_name IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY net_revenue DESC, company_name) AS t,
           ROW_NUMBER() OVER (ORDER BY net_revenue, company_name) AS b
    FROM per
)
SELECT company_name, net_revenue, orders,
       CAST(net_revenue AS DOUBLE) / orders AS revenue_per_order,
       CASE WHEN t <= 5 THEN CAST(t AS INTEGER) END AS top_rank,
       CASE WHEN b <= 5 THEN CAST(b AS INTEGER) END AS bottom_rank
FROM ranked ORDER BY net_revenue DESC, company_name""")


def late_shipments_by_shipper(spark: SparkSession, source_dir: str,
                              flt: SalesFilter | None = None,
                              late_after: int = 14) -> DataFrame:
    """Lines and orders shipped late and orders not shipped yet, per shipping company."""
    cols = ("order_id", "shipping_company", "shipped_date", "days_to_ship")
    return reports.late_shipments(_sales(spark, source_dir, cols, flt), late_after)


LATE_SHIPMENTS_BY_SHIPPER_SQL = with_sales("""
SELECT shipping_company, COUNT(*) FILTER (days_to_ship > 14) AS late_lines,
       COUNT(DISTINCT order_id) FILTER (days_to_ship > 14) AS late_orders,
       COUNT(DISTINCT order_id) FILTER (shipped_date IS NULL) AS unshipped_orders
FROM sales WHERE shipping_company IS NOT NULL GROUP BY 1 ORDER BY 1""")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers keep ordering, and for how much, after the month of their first order."""
    src = load(spark, source_dir)
    sums = src.order_details.groupBy("order_id").agg(F.sum(net_revenue_col()).alias("net_revenue"))
    headers = src.order_headers.where("order_date IS NOT NULL").select("order_id", "customer_id", "order_date")
    known = headers.join(src.customers.select("customer_id"), "customer_id", "left_semi")
    return reports.customer_cohort_retention(sums.join(known, "order_id"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (
    SELECT o.customer_id, date_trunc('month', o.order_date) AS m,
           od.unit_price * od.quantity - od.unit_price * od.quantity * od.discount AS net
    FROM order_details od JOIN order_headers o ON od.order_id = o.order_id
    WHERE o.order_date IS NOT NULL AND o.customer_id IN (SELECT customer_id FROM customers)
), cohort AS (
    SELECT customer_id, MIN(m) AS c FROM s GROUP BY 1
), sizes AS (
    SELECT c, COUNT(*) AS cohort_size FROM cohort GROUP BY 1
)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS months_since,
       cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / cohort_size AS retention, COALESCE(SUM(net), 0) AS net_revenue
FROM s JOIN cohort USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m, cohort_size ORDER BY 1, 2"""


def stock_cover_by_product(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """How long the stock of each product lasts at its recent rate of sale."""
    src = load(spark, source_dir)
    lines = src.order_details.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    dated = lines.join(src.order_headers.select("order_id", "order_date"), "order_id")
    return reports.stock_cover(product_dim(src), dated, days)


STOCK_COVER_BY_PRODUCT_SQL = with_sales("""
, recent AS (
    SELECT product_id, SUM(quantity) AS n FROM sales
    WHERE order_date > (SELECT MAX(order_date) FROM sales) - 90 GROUP BY 1
)
SELECT p.product_id, p.product_name, p.category_name, p.units_in_stock, p.units_on_order,
       CAST(COALESCE(n, 0) AS BIGINT) AS units_sold,
       CASE WHEN n > 0 THEN p.units_in_stock * 90 / n END AS days_of_cover
FROM product_dim p LEFT JOIN recent r ON p.product_id = r.product_id ORDER BY 1""")
