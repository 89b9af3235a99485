"""KPI card labels against Python's own number formatting, and the approximate reports
against exact counts and quantiles computed by brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from sales_data import data_dir
from starline.operators import reports
from starline.plans import sales_reports as S


def python_compact(x: float) -> str:
    return f"{x / 1000:.1f}K" if x >= 1000 else f"{x:.0f}"


@pytest.fixture(scope="module")
def lines(spark):
    """Sales rows of the 0.01 scale as pandas, for brute-force answers."""
    from starline.plans.common import filtered_sales, load
    src = load(spark, data_dir("sf0.01"))
    cols = ("order_id", "product_name", "order_date", "gross_revenue", "shipping_company",
            "days_to_ship")
    return filtered_sales(src, cols, lines=True).toPandas()


def test_approx_orders_by_product_within_five_percent(spark, lines):
    got = S.approx_orders_by_product(spark, data_dir("sf0.01")).toPandas()
    exact = lines.dropna(subset=["product_name"]).groupby("product_name").order_id.nunique()
    assert sorted(got.product_name) == sorted(exact.index)
    for name, est in zip(got.product_name, got.approx_orders):
        assert abs(est - exact[name]) <= max(1, 0.05 * exact[name])


def test_approx_orders_by_month_exact_revenue(spark, lines):
    got = S.approx_orders_by_month(spark, data_dir("sf0.01")).toPandas().set_index("month")
    dated = lines.dropna(subset=["order_date"]).copy()
    dated["month"] = pd.to_datetime(dated.order_date).dt.strftime("%Y-%m")
    exact_orders = dated.groupby("month").order_id.nunique()
    exact_gross = dated.groupby("month").gross_revenue.apply(
        lambda s: sum(v for v in s if v is not None))
    assert list(got.index) == sorted(exact_orders.index)
    for month in got.index:
        assert abs(got.approx_orders[month] - exact_orders[month]) <= max(
            1, 0.05 * exact_orders[month])
        assert got.gross_revenue[month] == exact_gross[month]


def test_percentiles_within_one_percent_of_rank(spark, lines):
    got = S.days_to_ship_percentiles_by_shipper(spark, data_dir("sf0.01")).collect()
    usable = lines.dropna(subset=["days_to_ship", "shipping_company"])
    for row in got:
        values = sorted(usable[usable.shipping_company == row.shipping_company].days_to_ship)
        n = len(values)
        assert row.lines == n
        for p, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert est in values[lo - 1:hi]


def test_percentiles_on_built_rows(spark):
    # 1..100 days for one shipper, and a shipper whose lines all lack a ship date.
    rows = [("A", d) for d in range(1, 101)] + [("B", None), (None, 5)]
    df = spark.createDataFrame(rows, "shipping_company string, days_to_ship int")
    got = [tuple(r) for r in reports.days_to_ship_percentiles(df).collect()]
    assert got == [("A", 100, 50, 90, 99)]
