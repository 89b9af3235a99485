"""Cases that once went wrong: large lines, republished tables, times of day, rankings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sales_data import data_dir, rows_of
from starline.operators import reports
from starline.operators.filters import SalesFilter
from starline.plans import dashboard, model_jobs, publishing, sales_reports
from starline.plans.common import filtered_sales
from starline.sources import catalog
from starline.sources.tables import read_sources


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_line_worth_billions_counts_in_full(spark, ansi):
    src = read_sources(spark, data_dir("sf0.001"))
    first = src.order_details.join(src.order_headers, "order_id", "left_semi").limit(1)
    line = first.withColumn("unit_price", F.lit(Decimal("9000000.00")).cast("decimal(12,2)")).withColumn(
        "quantity", F.lit(2000)).withColumn("discount", F.lit(Decimal("0")).cast("decimal(5,4)"))
    src = src.replace(order_details=line)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cols = sales_reports.KPI_INPUTS
        kpi = reports.kpi_overview(filtered_sales(src, cols)).first()
        assert kpi.gross_revenue == Decimal("18000000000.00")
        assert kpi.net_revenue == Decimal("18000000000")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_published_view_reads_only_the_months_of_a_range(spark):
    folder, db = data_dir("sf0.001"), "month_tests"
    publishing.refresh_star_schema(spark, folder, db).collect()
    flt = SalesFilter(start="2021-02-10", end="2021-04-20")
    rows = catalog.read_sales_view(spark, flt, db)
    months = {f.split("order_month=")[1][:7] for f in rows.inputFiles() if "order_month=" in f}
    assert months <= {"2021-02", "2021-03", "2021-04"}
    assert rows_of(reports.kpi_overview(rows)) == rows_of(sales_reports.kpi_overview(spark, folder, flt))


def test_times_of_day_do_not_narrow_a_date_range(spark):
    day = dt.date(2021, 1, 4)
    timed = SalesFilter(start=dt.datetime(2021, 1, 4, 15), end=dt.datetime(2021, 1, 4, 18))
    assert timed == SalesFilter(start=day, end=day)


def test_equality_filters_compare_case_and_blanks(spark):
    folder = data_dir("sf0.01")
    every = model_jobs.v_order_details(spark, folder)
    for country in ("Germany", "germany", "Germany "):
        kept = model_jobs.filter_country(spark, folder, country)
        assert kept.count() == every.where(F.col("country") == country).count()


@pytest.mark.parametrize(("page", "panel", "report"), [
    (dashboard.dashboard_products_page, "top_products", sales_reports.top_products),
    (dashboard.dashboard_overview_page, "shipping_days_by_company", sales_reports.shipping_days_by_company),
    (dashboard.dashboard_employees_page, "revenue_per_order_by_employee", sales_reports.revenue_per_order_by_employee),
])
def test_pages_keep_the_order_of_their_reports(spark, page, panel, report):
    folder = data_dir("sf0.001")
    rows = page(spark, folder).where(F.col("panel") == panel).select("position", "item").distinct().collect()
    assert [r.item for r in sorted(rows)] == [r[0] for r in report(spark, folder).collect()]


def _orders(spark, rows):
    schema = "order_id long, company_name string, net_revenue decimal(20,6)"
    return spark.createDataFrame([(i, n, Decimal(v)) for i, n, v in rows], schema)


def test_customer_ranking_breaks_ties_by_name(spark):
    sales = _orders(spark, [(1, "B", 5), (2, "A", 5), (3, "C", 9), (3, "C", 1), (4, None, 99)])
    assert [(r.company_name, r.orders, r.revenue_per_order, r.top_rank, r.bottom_rank)
            for r in reports.customer_ranking(sales, k=2).collect()] == [
        ("C", 1, 10.0, 1, None), ("A", 1, 5.0, 2, 1), ("B", 1, 5.0, None, 2)]


def test_late_means_more_than_the_threshold(spark):
    d = dt.date
    rows = [(1, "Fast", d(2024, 1, 15), 14, 2), (2, "Fast", d(2024, 1, 16), 15, 3),
            (3, "Fast", None, None, 1), (4, None, None, None, 1)]
    orders = spark.createDataFrame(
        rows, "order_id long, shipping_company string, shipped_date date, days_to_ship int, line_count long")
    assert [tuple(r) for r in reports.late_shipments(orders).collect()] == [("Fast", 3, 1, 1)]


def test_a_publish_stopped_midway_leaves_the_old_table(spark, monkeypatch):
    db, name = "stopped_tests", "numbers"
    rows = lambda n: spark.range(n).withColumn("part", F.lit("a"))
    catalog.publish_table(rows(3), db, name, "part")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.catalog), "recoverPartitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            catalog.publish_table(rows(5), db, name, "part")
    assert spark.table(f"{db}.{name}").count() == 3
    catalog.publish_table(rows(7), db, name, "part")
    assert spark.table(f"{db}.{name}").count() == 7


def test_figures_of_the_published_view_equal_those_of_the_sources(spark):
    folder, flt = data_dir("sf0.001"), SalesFilter(start="2021-02-10", end="2022-04-20")
    found = dashboard.dashboard_from_published_view(spark, folder, flt, "figure_tests")
    catalog.publish_table(spark.range(1), "figure_tests", catalog.PRODUCT_TABLE)
    values = {(r.report, r.key, r.subkey, r.metric): r.value for r in found.collect()}
    kpis = sales_reports.kpi_overview(spark, folder, flt).first().asDict()
    assert {k[3]: v for k, v in values.items() if k[0] == "kpi_overview"} == pytest.approx(
        {k: float(v) for k, v in kpis.items()})
    for r in sales_reports.revenue_by_geography(spark, folder, flt).collect():
        assert values["revenue_by_geography", r.country, r.city, "net_revenue"] == float(r.net_revenue)
    for r in sales_reports.stock_by_category(spark, folder).collect():
        assert values["stock_by_category", r.category_name, None, "units_in_stock"] == r.units_in_stock
