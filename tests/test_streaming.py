"""Streamed KPIs equal the batch KPIs, across several micro-batches and a restart."""

from __future__ import annotations

import pytest

from sales_data import data_dir, rows_of
from starline.plans import sales_reports as S
from starline.streaming import kpis as K
from starline.sources.tables import read_sources


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The order lines of the odd copy split into four Parquet files."""
    out = tmp_path_factory.mktemp("line-parts")
    lines = read_sources(spark, data_dir("odd")).order_details
    lines.repartition(4).write.parquet(str(out / "all"))
    return sorted(p for p in (out / "all").iterdir() if p.name.endswith(".parquet"))


def test_stream_resumes_without_loss_or_double_count(spark, parts, tmp_path):
    folder = data_dir("odd")
    static = read_sources(spark, folder)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    log = K.SalesLog.under(str(tmp_path / "stream"))

    def run():
        query = K.start_sales_log(K.line_stream(spark, str(incoming), 1), static, log)
        query.awaitTermination()

    for p in parts[:2]:
        (incoming / p.name).write_bytes(p.read_bytes())
    run()
    partial = rows_of(K.kpis_from_log(spark, log))
    for p in parts[2:]:
        (incoming / p.name).write_bytes(p.read_bytes())
    run()
    run()  # nothing new: a rerun must not count anything twice
    batch = S.kpi_overview(spark, folder)
    assert rows_of(K.kpis_from_log(spark, log)) == rows_of(batch)
    assert partial != rows_of(batch)
    assert rows_of(K.monthly_from_log(spark, log)) == rows_of(S.monthly_orders_revenue(spark,
                                                                                     folder))


def test_streaming_jobs_equal_batch_reports(spark):
    folder = data_dir("sf0.001")
    assert rows_of(K.streaming_kpi_overview(spark, folder)) == rows_of(
        S.kpi_overview(spark, folder))
    assert rows_of(K.streaming_monthly_orders_revenue(spark, folder)) == rows_of(
        S.monthly_orders_revenue(spark, folder))
