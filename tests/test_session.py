"""Session settings follow the size of the tables that a job reads."""

from __future__ import annotations

from sales_data import data_dir
from starline.session import PART_SETTINGS, SHUFFLE_PARTS, fit_parts
from starline.sources import tables


def test_larger_tables_get_more_parts(spark):
    session = spark.newSession()
    fit_parts(session, 800 << 20)
    assert int(session.conf.get(SHUFFLE_PARTS)) == 100
    fit_parts(session, 4800 << 20)
    assert int(session.conf.get(SHUFFLE_PARTS)) == 600
    fit_parts(session, 80 << 20)  # a report of the larger tables may still have to run
    assert int(session.conf.get(SHUFFLE_PARTS)) == 600
    assert {name: session.conf.get(name) for name in PART_SETTINGS} == PART_SETTINGS


def test_small_tables_and_own_settings_change_nothing(spark):
    session = spark.newSession()
    fit_parts(session, 1 << 20)
    assert session.conf.get(SHUFFLE_PARTS, None) is None
    own = "spark.sql.files.maxPartitionBytes"
    session.conf.set(own, "3m")
    fit_parts(session, 800 << 20)
    assert session.conf.get(own) == "3m"


def test_reading_sources_fits_the_session_to_them(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(tables, "fit_parts", lambda session, size: seen.append(size))
    tables.read_sources(spark, data_dir("sf0.001"))
    tables.read_sources(spark, data_dir("sf0.01"))
    assert 0 < seen[0] < seen[1]
