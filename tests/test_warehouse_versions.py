"""Versions of the warehouse, row-level checks, screening and product companions on small rows."""

from __future__ import annotations

import itertools
import os

import pytest

from sales_data import data_dir
from starline.operators import model
from starline.operators.baskets import companions
from starline.plans import publishing
from starline.sources import catalog
from starline.sources.tables import read_sources


def values(tables):
    return {name: sorted(r.x for r in rows.collect()) for name, rows in tables.items()}


def test_sound_and_faulty_lines_add_up_to_all(spark):
    folder = data_dir("odd")
    for _ in range(2):
        faulty = publishing.split_faulty_order_lines(spark, folder, database="screened")
    tables = [spark.table(f"screened.{name}") for name in (publishing.SOUND_LINES, publishing.FAULTY_LINES)]
    lines = read_sources(spark, folder).order_details
    both = tables[0].unionByName(tables[1].drop("reasons"))
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()
    assert faulty.count() == tables[1].count() > 0


def test_lines_without_any_fault(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    lines = publishing.screen_order_lines(src).where("reasons is null")
    assert catalog.publish_split(lines, "screened", "all_sound", "none_faulty", "reasons").isEmpty()
    assert spark.table("screened.none_faulty").isEmpty() and not spark.table("screened.all_sound").isEmpty()


def test_companions_of_an_order_spread_over_blocks(spark):
    rows = [(1, f"p{i}") for i in range(9)] + [(2, "p1"), (2, "p1"), (2, "p2"), (3, "p1"), (3, None), (4, "alone")]
    sales = spark.createDataFrame(rows, "order_id long, product_name string")
    whole, split = companions(sales, 20).collect(), companions(sales, 20, block=2).collect()
    assert whole == split and len(whole) == 9 * 8
    first = whole[8]
    assert (first.product_name, first["rank"], first.companion, first.orders_together) == ("p1", 1, "p2", 2)
    assert (first.share, first.lift) == (2 / 3, 2 * 4 / (3 * 2))
