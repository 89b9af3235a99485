"""Jobs on open orders, stored order summaries, and changes and forecasts of revenue.

Each takes a source folder. The ``*_SQL`` constants state the same results over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starline.operators import forecasts, open_orders, order_summaries, revenue_changes
from starline.operators.model import order_rows, sales_rows
from starline.plans.common import with_sales
from starline.sources import catalog
from starline.sources.tables import read_sources

SUMMARY_TABLE = "monthly_order_summaries"


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every day, the orders that waited to be shipped and what they were worth."""
    return open_orders.backlog_by_day(read_sources(spark, source_dir))


def allocate_stock_to_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every unshipped order and product, what stock and units on order can serve."""
    return open_orders.allocate_stock(read_sources(spark, source_dir))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's yearly change in net revenue by volume, price, discount and range.

    Lines without a price or discount are left out, as their net revenue is unknown. Orders are
    not counted, so lines are summed per product and year without being summed per order first.
    """
    src = read_sources(spark, source_dir)
    priced = src.replace(order_details=src.order_details.where("unit_price is not null and discount is not null"))
    columns = ["product_id", "category_name", "order_date", "quantity", "gross_revenue", "discount_amount"]
    return revenue_changes.change_drivers(sales_rows(priced, columns))


def forecast_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's net revenue in the next six months, with a test on the last six."""
    return forecasts.monthly_revenue(order_rows(read_sources(spark, source_dir), ["order_date", "category_name", "net_revenue"]))


def approx_orders_from_summaries(spark: SparkSession, source_dir: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Store monthly order summaries and answer yearly order counts from them alone.

    ``catalog.replace_months`` adds further months to the stored table.
    """
    summaries = order_summaries.monthly_summaries(read_sources(spark, source_dir))
    catalog.publish_table(summaries, database, SUMMARY_TABLE, catalog.PARTITION_COLUMN)
    return order_summaries.yearly_orders(spark.table(catalog.qualified(database, SUMMARY_TABLE)))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH line_values AS (
    SELECT order_id, COALESCE(SUM(unit_price * quantity - unit_price * quantity * discount), 0) AS net
    FROM order_details GROUP BY order_id
), orders AS (
    SELECT order_date, shipped_date, net FROM order_headers JOIN line_values USING (order_id)
    WHERE order_date IS NOT NULL AND (shipped_date IS NULL OR shipped_date > order_date)
), days AS (
    SELECT CAST(UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM orders
)
SELECT day, COUNT(*) FILTER (order_date = day) AS opened_orders,
       COUNT(*) FILTER (shipped_date = day) AS closed_orders,
       COUNT(*) FILTER (order_date <= day AND (shipped_date IS NULL OR shipped_date > day)) AS open_orders,
       COALESCE(SUM(net) FILTER (shipped_date IS NULL OR shipped_date > day), 0) AS open_net_revenue
FROM days LEFT JOIN orders ON order_date <= day AND (shipped_date IS NULL OR shipped_date >= day)
GROUP BY day ORDER BY day"""

ALLOCATE_STOCK_TO_OPEN_ORDERS_SQL = """
WITH demand AS (
    SELECT order_id, product_id, ANY_VALUE(order_date) AS order_date, SUM(quantity) AS ordered,
           ANY_VALUE(GREATEST(COALESCE(units_in_stock, 0), 0)) AS stock,
           ANY_VALUE(GREATEST(COALESCE(units_on_order, 0), 0)) AS coming
    FROM order_details JOIN order_headers USING (order_id) JOIN products USING (product_id)
    WHERE shipped_date IS NULL GROUP BY order_id, product_id HAVING SUM(quantity) > 0
), queued AS (
    SELECT *, SUM(ordered) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id) - ordered AS earlier
    FROM demand
), served AS (
    SELECT *, LEAST(ordered, GREATEST(stock - earlier, 0)) AS from_stock FROM queued
), supplied AS (
    SELECT *, LEAST(ordered - from_stock, GREATEST(coming - GREATEST(earlier - stock, 0), 0)) AS from_on_order FROM served
)
SELECT order_id, product_id, ordered, from_stock, from_on_order, ordered - from_stock - from_on_order AS short
FROM supplied"""

REVENUE_CHANGE_DRIVERS_SQL = with_sales("""
, yearly AS (
    SELECT category_name, product_id, year(order_date) AS year, CAST(SUM(quantity) AS DOUBLE) AS q,
           CAST(SUM(gross_revenue) AS DOUBLE) AS g, CAST(SUM(discount_amount) AS DOUBLE) AS d
    FROM sales
    WHERE unit_price IS NOT NULL AND discount IS NOT NULL AND order_date IS NOT NULL AND category_name IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT COALESCE(a.category_name, b.category_name) AS category_name, COALESCE(b.year, a.year + 1) AS year,
           COALESCE(a.q, 0) AS q0, COALESCE(a.g, 0) AS g0, COALESCE(a.d, 0) AS d0, g0 - d0 AS n0,
           COALESCE(b.q, 0) AS q1, COALESCE(b.g, 0) AS g1, COALESCE(b.d, 0) AS d1, g1 - d1 AS n1,
           q0 > 0 AND q1 > 0 AND g0 > 0 AND g1 > 0 AS in_both
    FROM yearly a FULL JOIN yearly b
      ON a.product_id = b.product_id AND a.category_name = b.category_name AND a.year + 1 = b.year
)
SELECT category_name, CAST(year AS INTEGER) AS year, ROUND(SUM(n1 - n0), 2) AS change,
       ROUND(SUM(CASE WHEN in_both THEN (q1 - q0) * n0 / q0 ELSE 0 END), 2) AS volume_effect,
       ROUND(SUM(CASE WHEN in_both THEN (g1 / q1 - g0 / q0) * q1 * n0 / g0 ELSE 0 END), 2) AS price_effect,
       ROUND(SUM(CASE WHEN in_both THEN (d0 / g0 - d1 / g1) * g1 ELSE 0 END), 2) AS discount_effect,
       ROUND(SUM(CASE WHEN in_both THEN 0 ELSE n1 - n0 END), 2) AS range_effect
FROM pairs
WHERE year > (SELECT MIN(year) FROM yearly) AND year <= (SELECT MAX(year) FROM yearly)
GROUP BY ALL ORDER BY category_name, year""")
