"""The three dashboard pages for one filter setting, as named sets of report DataFrames.

``*_page`` functions return {panel name: DataFrame} for an application to render. All panels
of a page are built from one sales-row plan with the columns the page needs, so identical
scan and join stages are shared when the panels run together. ``page_table`` stacks a page
into one long DataFrame (panel, position, item, metric, value, label) for export or tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.functions import labels
from starline.operators import reports
from starline.operators.filters import NO_FILTER, SalesFilter
from starline.operators.model import product_dim
from starline.plans.common import filtered_sales, load
from starline.plans.publishing import run_refresh
from starline.sources import catalog
from starline.sources.tables import Sources

MONEY = ("gross_revenue", "discount_amount", "net_revenue")
_KPI_INPUTS = ("order_id", *MONEY, "quantity", "days_to_ship", "order_date")

Page = dict[str, DataFrame]

UNRANKED = ("revenue_by_geography", "stock_rollup")
# Order of the rows of each panel that its report doesn't sort by its first column.
RANKING = {
    "shipping_days_by_company": ("avg_days_to_ship IS NULL", "avg_days_to_ship", "shipping_company"),
    "top_products": ("-orders", "product_name"),
    "bottom_products": ("orders", "product_name"),
    "top_employees": ("-orders", "employee_name"),
    "bottom_employees": ("orders", "employee_name"),
    "revenue_per_order_by_employee": ("-revenue_per_order", "employee_name"),
}


def overview_page(src: Sources, flt: SalesFilter | None = None) -> Page:
    """KPI cards with their trend, net revenue map, monthly orders, shipping days."""
    sales = filtered_sales(src, (*_KPI_INPUTS, "country", "city", "shipping_company"), flt)
    kpis = reports.kpi_overview(sales)
    trend = reports.kpi_trend(sales)
    return {
        "kpi_overview": kpis,
        "kpi_cards": labels.kpi_cards(kpis),
        "kpi_trend": trend,
        "revenue_by_geography": reports.revenue_by_geography(sales),
        # Same months and measures as the trend, so it is a projection, not a second pass.
        "monthly_orders_revenue": trend.select("month", "orders", "gross_revenue"),
        "shipping_days_by_company": reports.shipping_days_by_company(sales),
    }


def products_page(src: Sources, flt: SalesFilter | None = None) -> Page:
    """Top and bottom products, category performance, stock by category and product."""
    sales = filtered_sales(src, (*_KPI_INPUTS, "category_name", "product_name"), flt)
    products = product_dim(src)
    return {
        "top_products": reports.top_products(sales),
        "bottom_products": reports.bottom_products(sales),
        "category_performance": reports.category_performance(sales),
        "stock_by_category": reports.stock_by_category(products),
        "stock_rollup": reports.stock_rollup(products),
    }


def employees_page(src: Sources, flt: SalesFilter | None = None) -> Page:
    """Top and bottom employees, title performance and waterfall, revenue per order."""
    sales = filtered_sales(src, (*_KPI_INPUTS, "title", "employee_name"), flt)
    return {
        "top_employees": reports.top_employees(sales),
        "bottom_employees": reports.bottom_employees(sales),
        "title_performance": reports.title_performance(sales),
        "title_waterfall": reports.title_waterfall(sales),
        "revenue_per_order_by_employee": reports.revenue_per_order_by_employee(sales),
    }


def _panel_rows(panel: str, df: DataFrame) -> DataFrame:
    """One row per (report row, measure): text keys joined as the item, numbers as values.

    Positions follow the order of the report. The map and the stock table have none: they
    have a row per city or product, and no ranking to keep. All other panels are short.
    """
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("decimal", "long", "integer", "double")]
    keys = [f.name for f in df.schema.fields if f.name not in numeric]
    item: Column = (F.concat_ws(" / ", *[F.coalesce(F.col(k).cast("string"), F.lit("All"))
                                          for k in keys]) if keys and numeric else F.lit(""))
    metrics = numeric or keys
    rank = None if panel in UNRANKED else RANKING.get(panel, tuple(df.columns[:1]))
    place = F.row_number().over(Window.orderBy(*map(F.expr, rank))) if rank else F.lit(None)
    ordered = df.withColumn("_pos", place.cast("int"))
    stacked = ordered.select(
        "_pos",
        item.alias("item"),
        F.explode(F.array(*[
            F.struct(
                F.lit(m).alias("metric"),
                (F.col(m).cast("double") if m in numeric else F.lit(None).cast("double")
                 ).alias("value"),
                F.col(m).cast("string").alias("label"),
            )
            for m in metrics
        ])).alias("_m"),
    )
    return stacked.select(F.lit(panel).alias("panel"), F.col("_pos").alias(
        "position"), "item", "_m.metric", "_m.value", "_m.label")


def page_table(page: Page) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [_panel_rows(name, df) for name, df in page.items()])


def dashboard_overview_page(spark: SparkSession, source_dir: str,
                            flt: SalesFilter | None = None) -> DataFrame:
    return page_table(overview_page(load(spark, source_dir), flt))


def dashboard_products_page(spark: SparkSession, source_dir: str,
                            flt: SalesFilter | None = None) -> DataFrame:
    return page_table(products_page(load(spark, source_dir), flt))


def dashboard_employees_page(spark: SparkSession, source_dir: str,
                             flt: SalesFilter | None = None) -> DataFrame:
    return page_table(employees_page(load(spark, source_dir), flt))


def published_figures(sales: DataFrame, products: DataFrame) -> DataFrame:
    """(report, key, subkey, metric, value): every figure of the pages, from published rows."""
    shown = {
        "kpi_overview": reports.kpi_overview(sales),
        "revenue_by_geography": reports.revenue_by_geography(sales),
        "monthly_orders_revenue": reports.monthly_orders_revenue(sales),
        "shipping_days_by_company": reports.shipping_days_by_company(sales),
        "orders_by_product": reports.orders_by_product(sales),
        "category_performance": reports.category_performance(sales),
        "stock_by_category": reports.stock_by_category(products),
        "orders_by_employee": reports.orders_by_employee(sales),
        "title_performance": reports.title_performance(sales),
        "revenue_per_order_by_employee": reports.revenue_per_order_by_employee(sales).drop(
            "revenue_per_order_label"),
    }

    def figures(name: str, df: DataFrame) -> DataFrame:
        keys = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        key, subkey = [F.col(k) for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        values = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                  for c in df.columns if c not in keys]
        return df.select(F.lit(name).alias("report"), key.alias("key"), subkey.alias("subkey"),
                         F.inline(F.array(*values)))

    return reduce(DataFrame.unionByName, [figures(name, df) for name, df in shown.items()])


def dashboard_from_published_view(spark: SparkSession, source_dir: str, flt: SalesFilter | None = None,
                                  database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Publishes the sources, then computes the pages' figures from the published tables alone."""
    run_refresh(load(spark, source_dir), database)
    sales = catalog.read_sales_view(spark, flt or NO_FILTER, database)
    return published_figures(sales, catalog.read_products(spark, database))
