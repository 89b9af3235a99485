"""Publishing: reruns converge, views follow republished tables, merges equal rebuilds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sales_data import data_dir, rows_of
from starline.operators import model
from starline.plans import publishing as P
from starline.sources import catalog
from starline.sources.tables import read_sources

DB = "publish_tests"


def sorted_rows(df):
    return sorted(rows_of(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_twice_gives_one_clean_result(spark):
    folder = data_dir("sf0.001")
    first = {r.object_name: (r.kind, r.row_count) for r in
             P.refresh_star_schema(spark, folder, DB).collect()}
    second = {r.object_name: (r.kind, r.row_count) for r in
              P.refresh_star_schema(spark, folder, DB).collect()}
    assert first == second
    assert first["order_details_fact"][1] == first["v_order_details"][1]
    src = read_sources(spark, folder)
    assert sorted_rows(spark.table(f"{DB}.v_order_details")) == sorted_rows(
        model.sales_view(src))


def test_views_show_republished_data(spark):
    small, odd = data_dir("sf0.001"), data_dir("odd")
    P.product_view(spark, small, DB)
    view = f"{DB}.v_product"
    before = spark.table(view).count()
    P.product_view(spark, odd, DB)
    after = spark.table(view).count()
    assert after == model.product_dim(read_sources(spark, odd)).count()
    assert before == model.product_dim(read_sources(spark, small)).count()


def test_load_job_publishes_the_staged_rows(spark, tmp_path):
    folder = data_dir("odd")
    staged = str(tmp_path / "staged")
    run = P.run_extract(read_sources(spark, folder), staged)
    loaded = P.run_load(spark, staged, DB)
    assert loaded.rows == run.rows
    assert loaded.control_totals == {k: v for k, v in run.summary.items() if k != "fact_rows"}
    src = read_sources(spark, folder)
    assert sorted_rows(catalog.read_fact(spark, DB)) == sorted_rows(model.order_details_fact(src))
    assert sorted_rows(spark.table(f"{DB}.v_suppliers")) == sorted_rows(model.suppliers_dim(src))


def test_ordered_fact_moves_rows_before_they_get_names_of_staff(spark):
    src = read_sources(spark, data_dir("odd"))
    fact = model.ordered_fact(src)
    assert sorted_rows(fact) == sorted_rows(model.order_details_fact(src))
    keys = [(r.order_id, r.product_id) for r in fact.collect()]
    assert keys == sorted(keys)
    node = fact._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().apply(0)
    moved = node.output().mkString(" ")
    assert "employee_id" in moved
    assert not any(c in moved for c in ("employee_city", "shipping_company", "net_revenue"))


def moved_columns(fact, kind):
    """The columns of the rows that the topmost node of ``kind`` moves."""
    node = fact._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != kind:
        node = node.children().apply(0)
    return node.output().mkString(" ")


def test_fact_by_month_moves_rows_before_they_get_names_of_staff(spark):
    src = read_sources(spark, data_dir("odd"))
    fact = model.fact_by_month(src)
    assert sorted_rows(fact) == sorted_rows(model.sales_rows(src, fact.columns))
    moved = moved_columns(fact, "RebalancePartitions")
    assert "employee_id" in moved
    assert not any(c in moved for c in ("employee_city", "shipping_company", "net_revenue"))


def test_slices_by_slicer_move_rows_before_they_get_names_of_products_and_staff(spark):
    src = read_sources(spark, data_dir("odd"))
    view = model.view_by_slicers(src)
    assert sorted_rows(view) == sorted_rows(model.sales_view(src))
    moved = moved_columns(view, "RepartitionByExpression")
    assert "product_id" in moved
    assert not any(c in moved for c in ("product_name", "employee_city", "net_revenue"))


def test_order_details_fact_joins_staff_after_lines_met_their_orders(spark):
    src = read_sources(spark, data_dir("odd"))
    fact = model.order_details_fact(src)
    assert sorted_rows(fact) == sorted_rows(model.sales_rows(src, fact.columns))
    node = fact._jdf.queryExecution().optimizedPlan()
    while not (node.nodeName() == "Join" and "order_id" in node.condition().toString()):
        node = node.children().apply(0)
    assert "shipping_company" not in node.output().mkString(" ")


def _batches(spark: SparkSession, folder: str):
    src = read_sources(spark, folder)
    early = F.col("order_date") < F.lit(dt.date(2023, 1, 1))
    first = model.order_details_fact(src.replace(order_headers=src.order_headers.where(early)))
    return src, first, model.order_details_fact(src)


def test_merge_equals_full_rebuild(spark):
    src, first, full = _batches(spark, data_dir("odd"))
    db = "merge_tests"
    catalog.ensure_database(spark, db)
    catalog.publish_fact(first, db)
    catalog.merge_fact_orders(full, db)
    assert sorted_rows(catalog.read_fact(spark, db)) == sorted_rows(full)
    # Rerunning the same merge changes nothing.
    catalog.merge_fact_orders(full, db)
    assert sorted_rows(catalog.read_fact(spark, db)) == sorted_rows(full)


def test_merge_replaces_an_order_that_moved_month(spark):
    src, first, full = _batches(spark, data_dir("sf0.001"))
    db = "merge_move_tests"
    catalog.ensure_database(spark, db)
    catalog.publish_fact(full, db)
    moved_id = full.where(F.col("order_date").isNotNull()).first().order_id
    moved = full.where(F.col("order_id") == moved_id).withColumn(
        "order_date", F.date_add("order_date", 400)).limit(1)
    catalog.merge_fact_orders(moved, db)
    after = catalog.read_fact(spark, db)
    assert after.where(F.col("order_id") == moved_id).count() == 1
    assert after.count() == full.count() - full.where(F.col("order_id") == moved_id).count() + 1


def test_interrupted_merge_converges_on_rerun(spark, monkeypatch):
    src, first, full = _batches(spark, data_dir("sf0.001"))
    db = "merge_stop_tests"
    catalog.ensure_database(spark, db)
    catalog.publish_fact(first, db)

    original = SparkSession.sql
    calls = {"alter": 0}

    def stopping_sql(self, query, *args, **kwargs):
        if query.startswith("ALTER TABLE") and "SET LOCATION" in query:
            calls["alter"] += 1
            if calls["alter"] > 3:
                raise RuntimeError("stopped")
        return original(self, query, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", stopping_sql)
    with pytest.raises(RuntimeError):
        catalog.merge_fact_orders(full, db)
    monkeypatch.setattr(SparkSession, "sql", original)
    spark.catalog.refreshTable(f"{db}.{catalog.FACT_TABLE}")
    catalog.merge_fact_orders(full, db)
    assert sorted_rows(catalog.read_fact(spark, db)) == sorted_rows(full)
