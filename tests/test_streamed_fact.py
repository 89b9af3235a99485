"""Headers and lines that arrive in any order, and loads that stop anywhere, give the batch fact."""

from __future__ import annotations

import pytest

from sales_data import assert_same_rows, data_dir, duck
from starline.plans.model_jobs import ORDER_DETAILS_FACT_SQL
from starline.sources.tables import read_sources
from starline.streaming import fact_load
from starline.streaming.fact_load import StreamedFact, table_stream

WAITING_SQL = "SELECT * FROM order_details WHERE order_id NOT IN (SELECT order_id FROM order_headers)"


@pytest.fixture(scope="module")
def incoming(spark, tmp_path_factory):
    """Source tables as folders that fill up: lines of some orders come before their headers."""
    out, src = tmp_path_factory.mktemp("incoming"), read_sources(spark, data_dir("odd"))

    def arrive(name: str, part: str) -> None:
        src.table(name).where(part).coalesce(1).write.mode("append").parquet(str(out / f"{name}.parquet"))

    return str(out), arrive


def test_arrivals_in_any_order_with_stops_between_any_two_steps(spark, incoming, tmp_path, monkeypatch):
    folder, arrive = incoming
    static = read_sources(spark, data_dir("odd"))
    write, stops = StreamedFact._write, []

    def run() -> StreamedFact:
        load = StreamedFact(spark, str(tmp_path / "load"), "streamed")
        load.start(table_stream(spark, folder, "order_details", 1), table_stream(spark, folder, "order_headers", 1), static).awaitTermination()
        return load

    def stopping(self, rows, path, name):
        if name in stops:
            stops.remove(name)
            raise RuntimeError("stopped for the test")
        return write(self, rows, path, name)

    monkeypatch.setattr(StreamedFact, "_write", stopping)
    arrive("order_details", "order_id % 2 = 0")
    arrive("order_headers", "order_id % 3 = 0")
    first = run()
    lines = static.order_details.where("order_id % 2 = 0").count()
    assert first.fact().count() + first.waiting_lines().count() == lines and first.fact().count() > 0
    arrive("order_details", "order_id % 2 = 1")
    arrive("order_headers", "order_id % 3 > 0")
    for name in (fact_load.HEADERS, fact_load.WAITING, fact_load.FACT):
        stops.append(name)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    load = run()
    assert_same_rows(load.fact(), ORDER_DETAILS_FACT_SQL, duck(data_dir("odd")))
    assert_same_rows(load.waiting_lines(), WAITING_SQL, duck(data_dir("odd")))
    assert spark.table(f"streamed.{fact_load.WAITING}").count() == load.waiting_lines().count() > 0
    # The last batch comes again, as after a stop before Spark noted its end.
    last = max(load._batches(fact_load.FACT))
    load.add_batch(spark.createDataFrame([], "line struct<order_id: long>, header struct<order_id: long>"), last, static)
    assert_same_rows(run().fact(), ORDER_DETAILS_FACT_SQL, duck(data_dir("odd")))


def test_a_fresh_load_starts_with_empty_tables(spark):
    for folder in ("odd", "sf0.001"):
        fact = fact_load.streaming_fact_load(spark, data_dir(folder), database="streamed_anew")
        assert_same_rows(fact, ORDER_DETAILS_FACT_SQL, duck(data_dir(folder)))
