"""Sales stored for slicers, repaired source texts and revenue forecasts."""

from __future__ import annotations

import datetime as dt

import pytest

from sales_data import assert_same_rows, data_dir, duck, rows_of
from starline.operators import forecasts, model, text_repairs
from starline.operators.filters import SalesFilter
from starline.plans import order_jobs, publishing
from starline.plans.common import with_sales
from starline.sources import catalog
from starline.sources.tables import read_sources


def rows_scanned(df) -> int:
    """Rows that the Parquet reader handed on, after leaving out parts that can't match."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_a_selection_reads_few_of_the_stored_rows(spark):
    view = model.sales_view(read_sources(spark, data_dir("odd")))
    small_pages = {"parquet.page.row.count.limit": "20"}
    catalog.ensure_database(spark, "sliced")
    total = catalog.publish_for_slicers(view, "sliced", small_pages)
    whole = catalog.read_for_slicers(spark, database="sliced")
    assert total == view.count() and whole.exceptAll(view).isEmpty() and view.exceptAll(whole).isEmpty()
    category, country = view.where("category_name is not null and country is not null").select("category_name", "country").first()
    for flt in (SalesFilter(category=category), SalesFilter(country=country), SalesFilter(start=dt.date(2024, 2, 10), end=dt.date(2024, 3, 9))):
        stored, plain = catalog.read_for_slicers(spark, flt, "sliced"), flt.apply(view)
        assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
        assert stored.count() > 0 and rows_scanned(stored) < total / 2


def test_slicer_parts_count_every_row_once_a_slicer(spark):
    folder = data_dir("odd")
    parts = publishing.publish_sales_for_slicers(spark, folder, "sliced").collect()
    total = duck(folder).execute(with_sales("SELECT COUNT(*) FROM sales")).fetchone()[0]
    for slicer in (*catalog.SLICERS, catalog.PARTITION_COLUMN):
        assert sum(r.row_count for r in parts if r.slicer == slicer) == total
    assert all(0 < r.files_with_value <= r.all_files for r in parts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_corrections_match_their_sql_and_leave_nothing_to_correct(spark, folder):
    folder = data_dir(folder)
    assert_same_rows(publishing.clean_source_texts(spark, folder, "cleaned"), publishing.CLEAN_SOURCE_TEXTS_SQL, duck(folder))
    src = read_sources(spark, folder)
    names = ("customers", "employees", "order_headers")
    clean = src.replace(**{name: spark.table(f"cleaned.{name}") for name in names})
    assert text_repairs.corrections(clean).isEmpty()
    for name in names:
        touched = [c for t, c in (*text_repairs.NAME_COLUMNS, ("order_headers", "customer_id")) if t == name]
        before, after = src.table(name).drop(*touched), clean.table(name).drop(*touched)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_made_up_spellings(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    people = [("A-1", "Malaga", "USA"), ("a-2", "Málaga", "usa"), ("A-2", "Málaga ", "USA "), ("A-3", None, "uSA")]
    made_up = src.replace(
        customers=spark.createDataFrame(people, "customer_id string, city string, country string"),
        employees=src.employees.limit(0),
        order_headers=spark.createDataFrame([(" a-1",), ("A-1",), ("A-2 ",), ("x",), (None,), ("a-3",), ("a-3",)], "customer_id string"),
    )
    assert sorted(tuple(r)[1:] for r in text_repairs.corrections(made_up).collect()) == [
        ("city", "Málaga", "Málaga", 1), ("city", "Málaga ", "Málaga", 1),
        ("country", "USA ", "USA", 1), ("country", "uSA", "USA", 1), ("country", "usa", "USA", 1),
        ("customer_id", " a-1", "A-1", 1), ("customer_id", "a-3", "A-3", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecasts_beat_last_years_figures(spark, folder):
    rows = order_jobs.forecast_monthly_revenue(spark, data_dir(folder)).collect()
    monthly = {r[:2]: r[2] for r in duck(data_dir(folder)).execute(with_sales("""
        SELECT category_name, strftime(order_date, '%Y-%m'), COALESCE(SUM(net_revenue), 0) FROM sales
        WHERE order_date IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL""")).fetchall()}
    assert len(rows) == 12 * len({c for c, _ in monthly})
    tests = [r for r in rows if r.phase == "test"]
    assert max(r.month for r in tests) == max(m for _, m in monthly)
    for r in rows:
        year, month = r.month.split("-")
        assert r.last_year == monthly.get((r.category_name, f"{int(year) - 1}-{month}"), 0)
        assert r.actual == (monthly.get((r.category_name, r.month), 0) if r.phase == "test" else None)
    error = lambda column: sum(abs(float(r.actual) - float(r[column])) for r in tests)
    assert error("forecast") < error("last_year")


def test_forecast_of_a_seasonal_trend_and_of_a_new_category(spark):
    months = [(dt.date(2020 + t // 12, t % 12 + 1, 5), "steady", (100 + t) * (2 if t % 12 == 11 else 1)) for t in range(60)]
    sales = spark.createDataFrame([*months, (dt.date(2024, 12, 1), "new", 7), (None, "steady", 9)], "order_date date, category_name string, net_revenue int")
    rows = {(r.category_name, r.month): r for r in forecasts.monthly_revenue(sales).collect()}
    assert rows["steady", "2024-12"].forecast == pytest.approx(318, rel=0.1)
    assert rows["steady", "2025-03"].forecast == pytest.approx(162, rel=0.1)
    assert rows["new", "2024-12"].forecast == 0 and len(rows) == 24
    alone = forecasts.monthly_revenue(sales.where("category_name = 'new'")).collect()
    assert len(alone) == 12 and all(r.forecast >= 0 for r in alone)
