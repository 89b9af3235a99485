"""Backlog, stock allocation, drivers of revenue and stored order summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from sales_data import assert_same_rows, data_dir, duck, rows_of
from starline.operators import open_orders, order_summaries
from starline.plans import order_jobs as J
from starline.plans.common import with_sales
from starline.sources import catalog
from starline.sources.tables import read_sources

CASES = {
    "order_backlog_by_day": (J.order_backlog_by_day, J.ORDER_BACKLOG_BY_DAY_SQL, True),
    "allocate_stock_to_open_orders": (J.allocate_stock_to_open_orders, J.ALLOCATE_STOCK_TO_OPEN_ORDERS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), sql, duck(data_dir(folder)), ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_match_their_sql_to_the_cent_and_add_up(spark, folder):
    # Sums of doubles may round to neighbouring cents, depending on their order.
    got = rows_of(J.revenue_change_drivers(spark, data_dir(folder)))
    expected = duck(data_dir(folder)).execute(J.REVENUE_CHANGE_DRIVERS_SQL).fetchall()
    assert [r[:2] for r in got] == [r[:2] for r in expected] and got
    for row, other in zip(got, expected):
        assert row[2:] == pytest.approx(other[2:], abs=0.011)
        assert sum(row[3:]) == pytest.approx(row[2], abs=0.03)


def test_drivers_are_summed_without_a_row_per_order(spark, capsys):
    J.revenue_change_drivers(spark, data_dir("odd")).explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    grouped_by = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped_by and not [keys for keys in grouped_by if "order_id#" in keys], plan


def test_small_blocks_serve_orders_in_the_same_way(spark):
    src = read_sources(spark, data_dir("odd"))
    whole, split = (sorted(open_orders.allocate_stock(src, block).collect()) for block in (open_orders.BLOCK, 7))
    assert whole == split and whole


def test_stock_goes_to_the_earliest_order_and_undated_ones_come_last(spark):
    src = read_sources(spark, data_dir("odd"))
    day = dt.date(2024, 1, 1)
    headers = [(1, None, None), (2, day, None), (3, day, None), (4, day, day), (9, dt.date(2023, 1, 1), None)]
    lines = [(1, 5, 4), (2, 5, 3), (2, 5, 3), (3, 5, 5), (4, 5, 50), (9, 5, 2), (9, 6, 1), (3, 6, -1), (3, 7, 1)]
    made_up = src.replace(
        order_headers=spark.createDataFrame(headers, "order_id long, order_date date, shipped_date date"),
        order_details=spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        products=spark.createDataFrame([(5, 6, 4), (6, -3, None)], "product_id long, units_in_stock int, units_on_order int"),
    )
    assert sorted(map(tuple, open_orders.allocate_stock(made_up).collect())) == [
        (1, 5, 4, 0, 0, 4), (2, 5, 6, 4, 2, 0), (3, 5, 5, 0, 2, 3), (9, 5, 2, 2, 0, 0), (9, 6, 1, 0, 0, 1)]
    assert open_orders.backlog_by_day(src.replace(order_headers=src.order_headers.limit(0))).collect() == []


EXACT_ORDERS = with_sales("""
, dated AS (SELECT sales.*, year(order_date) AS year, su.company_name AS supplier
    FROM sales LEFT JOIN suppliers su ON sales.supplier_id = su.supplier_id WHERE order_date IS NOT NULL)
SELECT 'total', NULL, year, COUNT(DISTINCT order_id), COALESCE(SUM(net_revenue), 0) FROM dated GROUP BY year
UNION ALL SELECT 'category', category_name, year, COUNT(DISTINCT order_id), COALESCE(SUM(net_revenue), 0)
    FROM dated WHERE category_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'supplier', supplier, year, COUNT(DISTINCT order_id), COALESCE(SUM(net_revenue), 0)
    FROM dated WHERE supplier IS NOT NULL GROUP BY ALL""")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_summaries_count_orders_within_five_percent(spark, folder):
    got = {r[:3]: r[3:] for r in rows_of(J.approx_orders_from_summaries(spark, data_dir(folder), "summed"))}
    exact = {r[:3]: r[3:] for r in duck(data_dir(folder)).execute(EXACT_ORDERS).fetchall()}
    assert got.keys() == exact.keys()
    for key, (orders, revenue) in exact.items():
        assert got[key][0] == pytest.approx(orders, rel=0.05) and got[key][1] == pytest.approx(float(revenue))


def test_further_months_join_the_stored_summaries(spark):
    src = read_sources(spark, data_dir("odd"))
    whole = order_summaries.monthly_summaries(src)
    catalog.ensure_database(spark, "growing")
    catalog.publish_table(whole.where("order_month < '2024-01'"), "growing", J.SUMMARY_TABLE, catalog.PARTITION_COLUMN)
    stored = spark.table(f"growing.{J.SUMMARY_TABLE}")
    files = set(stored.inputFiles())
    for _ in range(2):  # adding the same months again changes nothing
        assert catalog.replace_months(whole.where("order_month >= '2024-01'"), "growing", J.SUMMARY_TABLE) > 1
    stored = spark.table(f"growing.{J.SUMMARY_TABLE}")
    assert files < set(stored.inputFiles())
    for row, other in zip(rows_of(order_summaries.yearly_orders(stored)), rows_of(order_summaries.yearly_orders(whole)), strict=True):
        # Estimates depend a little on the order in which sketches are merged.
        assert row[:3] == other[:3] and row[4] == other[4] and row[3] == pytest.approx(other[3], rel=0.03)
