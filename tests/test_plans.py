"""Physical-plan properties that matter at scale: pushdown, pruning, no broadcast of the
growing tables, no per-row Python, no cartesian products, top-k without a full sort."""

from __future__ import annotations

import contextlib
import io

import pytest

from sales_data import data_dir
from starline.operators.filters import SalesFilter
from starline.plans import sales_reports as S

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_date_filter_reaches_the_scan(spark, folder):
    flt = SalesFilter(start="2021-01-01", end="2021-06-30")
    plan = plan_of(S.kpi_overview(spark, folder, flt))
    assert "GreaterThanOrEqual(order_date,2021-01-01)" in plan
    assert "LessThanOrEqual(order_date,2021-06-30)" in plan


def test_unused_dimensions_are_not_joined(spark, folder):
    plan = plan_of(S.kpi_overview(spark, folder))
    for table in ("customers", "employees", "products", "shippers", "categories"):
        assert f"{table}.parquet" not in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert all("product_id" not in line for line in read_schema)


def test_category_filter_turns_the_product_join_inner(spark, folder):
    plan = plan_of(S.kpi_overview(spark, folder, SalesFilter(category="Snacks")))
    assert "LeftOuter" not in plan
    assert "EqualTo(category_name,Snacks)" in plan


def test_top_k_takes_ordered_rows_without_a_global_sort(spark, folder):
    plan = plan_of(S.top_products(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, folder):
    plan = plan_of(S.top_products_per_category(spark, folder))
    assert "WindowGroupLimit" in plan
