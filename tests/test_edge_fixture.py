"""A hand-made order set covering join misses, NULLs, ties and window edges, with the
expected reports written out by hand (row order included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from starline.functions.measures import MONEY_NAMES
from starline.operators import model, reports
from starline.operators.filters import SalesFilter
from starline.plans.common import filtered_sales
from starline.schemas import SOURCE_SCHEMAS
from starline.sources.tables import Sources

D = dt.date
WINDOW = SalesFilter(start="1996-11-10", end="1997-12-27")


@pytest.fixture(scope="module")
def src(spark) -> Sources:
    rows = {
        "order_headers": [
            (1, "C1", 1, D(1996, 11, 10), D(1996, 11, 12), 1),  # first day, 3 lines
            (2, "C2", 2, D(1997, 12, 27), D(1998, 1, 6), 1),  # last day of the window
            (3, "C3", 3, D(1997, 1, 15), None, 2),  # unshipped, customer without city
            (4, "CX", None, D(1997, 1, 31), D(1997, 2, 4), None),  # misses every lookup
            (5, "C1", 1, D(1996, 10, 11), D(1996, 10, 12), 1),  # before the window
            (6, "C1", 3, D(1997, 12, 28), D(1997, 12, 30), 1),  # one day too late
            (7, "C2", 1, D(1997, 6, 1), None, 3),  # no lines
        ],
        "order_details": [
            (1, 1, Decimal("10.00"), 10, Decimal("0")),
            (1, 2, Decimal("4.00"), 5, Decimal("0.25")),
            (1, 3, Decimal("8.00"), 1, Decimal("0")),
            (2, 1, Decimal("12.00"), 100, Decimal("0.10")),
            (3, 2, Decimal("4.00"), 10, Decimal("0")),
            (4, 4, Decimal("5.00"), 2, Decimal("0.50")),
            (5, 3, Decimal("8.00"), 2, Decimal("0")),
            (6, 1, Decimal("10.00"), 1, Decimal("0")),
            (99, 1, Decimal("10.00"), 1, Decimal("0")),  # no order header
        ],
        "customers": [
            ("C1", "Corner Shop", "Ada", "Owner", "London", "UK"),
            ("C2", "Feinkost", "Ben", "Buyer", "Köln", "Germany"),
            ("C3", "Hill Store", "Cy", "NA", None, "UK"),
        ],
        "employees": [
            (1, "Smith", "Ann", "Rep", D(1990, 1, 1), "Leeds"),
            (2, "Jones", "Ann", "Manager", D(1991, 1, 1), "York"),
            (3, "Brown", "Bo", "Rep", None, None),
        ],
        "shippers": [(1, "Fast"), (2, "Slow"), (3, "Idle")],
        "categories": [(1, "Drinks", "Tea, coffee"), (2, "Snacks", 'Nuts "and" crisps')],
        "products": [
            (1, "Tea", None, 1, Decimal("9.00"), 5, 0),
            (2, "Chips", None, 2, Decimal("3.00"), 0, 20),
            (3, "Nuts", None, 2, Decimal("7.50"), 7, 3),
            (4, "Stray", None, None, Decimal("1.00"), 9, 9),  # uncategorized
            (5, "Unsold", None, 1, None, 1, 0),
        ],
        "suppliers": [(1, "Maker", "Dee", None, "Oslo", "Norway")],
    }
    frames = {name: spark.createDataFrame(rows[name], SOURCE_SCHEMAS[name]) for name in rows}
    return Sources(**frames)


def kpis(src, flt=None):
    cols = ("order_id", "gross_revenue", "discount_amount", "net_revenue", "quantity",
            "days_to_ship")
    return reports.kpi_overview(filtered_sales(src, cols, flt)).first()


def as_tuple(row):
    return (float(row.gross_revenue), float(row.discount_amount), float(row.net_revenue),
            row.orders, row.quantity, row.avg_days_to_ship)


@pytest.mark.parametrize(
    "flt, expected",
    [
        (None, (1404, 130, 1274, 6, 131, 23 / 7)),
        (WINDOW, (1378, 130, 1248, 4, 128, 4.0)),
        (SalesFilter(start="1996-10-11", end="1997-12-27"), (1394, 130, 1264, 5, 130, 3.5)),
        (SalesFilter(start="1996-11-10", end="1997-12-27", country="UK", category="Snacks"),
         (68, 5, 63, 2, 16, 2.0)),
        (SalesFilter(country="Nowhere"), (0, 0, 0, 0, 0, None)),
        # A half-set range filters nothing, so it equals no filter at all.
        (SalesFilter(start="1997-01-01"), (1404, 130, 1274, 6, 131, 23 / 7)),
    ],
)
def test_kpis(src, flt, expected):
    got = as_tuple(kpis(src, flt))
    assert got[:5] == expected[:5]
    if expected[5] is None:
        assert got[5] is None
    else:
        assert got[5] == pytest.approx(expected[5])


def report(src, fn, cols, flt=WINDOW):
    return fn(filtered_sales(src, cols, flt))


def plain(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_geography_drops_null_keys(src):
    df = report(src, reports.revenue_by_geography, ("country", "city", "net_revenue"))
    assert plain(df) == [("Germany", "Köln", 1080.0), ("UK", "London", 123.0)]


def test_monthly_orders(src):
    df = report(src, reports.monthly_orders_revenue, ("order_id", "order_date", "gross_revenue"))
    assert plain(df) == [("1996-11", 1, 128.0), ("1997-01", 2, 50.0), ("1997-12", 1, 1200.0)]


def test_shipping_days_nulls_last(src):
    df = report(src, reports.shipping_days_by_company, ("shipping_company", "days_to_ship"))
    assert plain(df) == [("Fast", 4.0), ("Slow", None)]


def test_top_and_bottom_products_break_ties_by_name(src):
    cols = ("order_id", "product_name")
    assert plain(report(src, reports.top_products, cols)) == [
        ("Chips", 2), ("Tea", 2), ("Nuts", 1)]
    assert plain(report(src, reports.bottom_products, cols)) == [
        ("Nuts", 1), ("Chips", 2), ("Tea", 2)]


def test_category_performance_and_rollup_recount_orders(src):
    cols = ("order_id", "gross_revenue", "discount_amount", "net_revenue", "quantity",
            "category_name", "product_name")
    assert plain(report(src, reports.category_performance, cols)) == [
        ("Drinks", 2, 110, 1300.0, 120.0, 1180.0), ("Snacks", 2, 16, 68.0, 5.0, 63.0)]
    rollup = plain(report(src, reports.category_product_rollup, cols))
    total = [r for r in rollup if r[0] == "total"]
    assert total == [("total", None, None, 3, 126, 1368.0, 125.0, 1243.0)]


def test_stock_ignores_sales_filters(src):
    assert plain(reports.stock_by_category(model.product_dim(src))) == [
        ("Drinks", 6, 0), ("Snacks", 7, 23)]


def test_employee_reports(src):
    assert plain(report(src, reports.orders_by_employee, ("order_id", "employee_name"))) == [
        ("Ann", 2), ("Bo", 1)]
    cols = ("order_id", "gross_revenue", "discount_amount", "net_revenue", "quantity", "title")
    assert plain(report(src, reports.title_performance, cols)) == [
        ("Manager", 1, 100, 1200.0, 120.0, 1080.0), ("Rep", 2, 26, 168.0, 5.0, 163.0)]
    ratio = plain(report(src, reports.revenue_per_order_by_employee,
                         ("order_id", "employee_name", "net_revenue")))
    assert ratio == [("Ann", 1203.0, 2, 601.5, 602), ("Bo", 40.0, 1, 40.0, 40)]


def test_waterfall_runs_to_the_total(src):
    df = report(src, reports.title_waterfall, ("title", "net_revenue"))
    assert plain(df) == [(1, "Manager", 1080.0, 0.0, 1080.0, "increase"),
                         (2, "Rep", 163.0, 1080.0, 1243.0, "increase")]


def test_view_keeps_every_fact_line(src):
    assert model.order_details_fact(src).count() == model.sales_view(src).count() == 8


def test_hierarchy_filter_second_level(src):
    view = model.sales_view(src)
    ann = SalesFilter(employee="Ann").apply(view)
    assert sorted(r.order_id for r in ann.select("order_id").distinct().collect()) == [1, 2, 5]
    london_tea = SalesFilter(country="UK", city="London", product="Tea").apply(view)
    assert sorted(r.order_id for r in london_tea.collect()) == [1, 6]


GRAIN_CASES = [
    (reports.kpi_overview, ("order_id", "gross_revenue", "discount_amount", "net_revenue",
                            "quantity", "days_to_ship")),
    (reports.kpi_trend, ("order_id", "gross_revenue", "discount_amount", "net_revenue",
                         "quantity", "days_to_ship", "order_date")),
    (reports.revenue_by_geography, ("country", "city", "net_revenue")),
    (reports.shipping_days_by_company, ("shipping_company", "days_to_ship")),
    (reports.title_employee_rollup, ("order_id", "gross_revenue", "discount_amount",
                                     "net_revenue", "quantity", "title", "employee_name")),
    (reports.country_city_rollup, ("order_id", "gross_revenue", "discount_amount",
                                   "net_revenue", "quantity", "country", "city")),
    (reports.revenue_per_order_by_employee, ("order_id", "employee_name", "net_revenue")),
    (reports.title_waterfall, ("title", "net_revenue")),
    (reports.approx_orders_by_month, ("order_id", "order_date", "gross_revenue")),
    (lambda s: reports.sales_by_date_role(s, "hire"),
     ("order_id", "gross_revenue", "discount_amount", "net_revenue", "quantity",
      "days_to_ship", "hire_date")),
]


@pytest.mark.parametrize("fn, cols", GRAIN_CASES)
def test_order_grain_equals_line_grain(spark, src, fn, cols):
    from sales_data import data_dir, rows_of
    from starline.sources.tables import read_sources
    for source in (src, read_sources(spark, data_dir("odd"))):
        by_order = fn(filtered_sales(source, cols))
        by_line = fn(filtered_sales(source, cols, lines=True))
        assert "line_count" not in by_line.columns
        assert by_order.schema == by_line.schema
        assert rows_of(by_order) == rows_of(by_line)


def test_overview_page_monthly_panel_equals_its_report(spark):
    from sales_data import data_dir, rows_of
    from starline.plans import dashboard
    from starline.sources.tables import read_sources
    src = read_sources(spark, data_dir("odd"))
    page = dashboard.overview_page(src, WINDOW.without("start", "end"))
    cols = ("order_id", "order_date", "gross_revenue")
    assert rows_of(page["monthly_orders_revenue"]) == rows_of(
        reports.monthly_orders_revenue(filtered_sales(src, cols)))


PRODUCT_CASES = [
    (reports.category_performance, ("order_id", "gross_revenue", "discount_amount",
                                    "net_revenue", "quantity", "category_name")),
    (reports.category_product_rollup, ("order_id", "gross_revenue", "discount_amount",
                                       "net_revenue", "quantity", "category_name",
                                       "product_name")),
    (reports.kpi_slicer_cube, ("order_id", "gross_revenue", "discount_amount", "net_revenue",
                               "quantity", "days_to_ship", "category_name", "country",
                               "title")),
    (lambda s: reports.top_k_per_group(s, "category_name", "product_name"),
     ("order_id", "category_name", "product_name")),
    (reports.monthly_kpis_by_category, ("order_id", "gross_revenue", "discount_amount",
                                        "net_revenue", "quantity", "days_to_ship",
                                        "order_date", "category_name")),
    (reports.orders_by_product, ("order_id", "product_name")),
]

PRODUCT_FILTERS = [
    None,
    SalesFilter(category="Snacks"),
    SalesFilter(product="Tea", country="UK"),
    SalesFilter(category="Drinks", start="1996-11-10", end="1997-12-27", title="Rep"),
]


@pytest.mark.parametrize("flt", PRODUCT_FILTERS)
@pytest.mark.parametrize("fn, cols", PRODUCT_CASES)
def test_product_keyed_order_rows_equal_line_rows(spark, src, fn, cols, flt):
    from sales_data import data_dir, rows_of
    from starline.sources.tables import read_sources
    for source in (src, read_sources(spark, data_dir("odd"))):
        by_order = fn(filtered_sales(source, cols, flt))
        by_line = fn(filtered_sales(source, cols, flt, lines=True))
        assert by_order.schema == by_line.schema
        assert sorted(rows_of(by_order), key=str) == sorted(rows_of(by_line), key=str)


# Reports whose keys are fixed per order, or are all the product keys of their rows.
SUMMED_ONCE = [
    (reports.kpi_slicer_cube, ("category_name", "country", "title")),
    (reports.title_employee_rollup, ("title", "employee_name")),
    (reports.country_city_rollup, ("country", "city")),
    (reports.net_revenue_by_title, ("title",)),
    (reports.title_waterfall, ("title",)),
    (lambda s: reports.sales_by_supplier(s, s.sparkSession.createDataFrame([], SOURCE_SCHEMAS["suppliers"])), ("supplier_id",)),
    (reports.revenue_per_order_by_employee, ("employee_name",)),
    (reports.shipping_days_by_company, ("shipping_company",)),
    (reports.monthly_kpis_by_category, ("order_date", "category_name")),
    (lambda s: reports.top_k_per_group(s, "title", "employee_name"), ("title", "employee_name")),
]


@pytest.mark.parametrize("fn, keys", SUMMED_ONCE)
def test_lines_are_summed_per_order_only_once(src, capsys, fn, keys):
    fn(filtered_sales(src, ("order_id", *MONEY_NAMES, "quantity", "days_to_ship", *keys))).explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    grouped_by = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert len([keys for keys in grouped_by if "order_id#" in keys]) == 1, plan


def test_employee_page_sums_lines_per_order_once_in_each_panel(src, capsys):
    from starline.plans import dashboard
    for name, panel in dashboard.employees_page(src).items():
        panel.explain(extended=True)
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        grouped_by = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
        assert len([keys for keys in grouped_by if "order_id#" in keys]) == 1, name


def test_cube_counts_an_order_of_several_categories_once(src):
    cols = ("order_id", *MONEY_NAMES, "quantity", "days_to_ship", "category_name", "country", "title")
    cube = {(r.category_name, r.country, r.title): r for r in reports.kpi_slicer_cube(filtered_sales(src, cols)).collect()}
    lines = filtered_sales(src, cols, lines=True)
    everything = cube[None, None, None]
    assert everything.orders == lines.select("order_id").distinct().count()
    assert everything.orders < lines.select("order_id", "category_name").distinct().count()
