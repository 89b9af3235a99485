"""The published fact kept current while order headers and order lines both arrive as streams.

A line enters the fact once its order's header is known, whichever of the two comes first. Until
then it stands in a table of waiting lines. Both streams feed one query, so one checkpoint tells
what has been read.

Each batch writes its fact rows, its headers and all lines that still wait to fresh folders, and
then adds these as partitions of three tables, the fact last. That last step makes the batch count:
a batch that stopped before it is done again from the state the batch before left, and one that
stopped after it is skipped. So no line is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starline.operators.model import order_details_fact
from starline.schemas import FACT_COLUMNS, ORDER_DETAILS, ORDER_DETAILS_FACT, SOURCE_SCHEMAS
from starline.session import run_dir
from starline.sources.catalog import ensure_database, qualified, quote
from starline.sources.tables import Sources, read_sources, source_path

ORDER_HEADERS = SOURCE_SCHEMAS["order_headers"]
FACT, HEADERS, WAITING = "streamed_order_details_fact", "streamed_order_headers", "waiting_order_lines"
SCHEMAS = {HEADERS: ORDER_HEADERS, WAITING: ORDER_DETAILS, FACT: ORDER_DETAILS_FACT}
BATCH = "load_batch"


class StreamedFact:
    """The three tables of one streamed load, in ``database``, and its files below ``folder``.

    A load is continued by naming the same folder and database again. With another folder the
    tables start empty; the files of the earlier load stay.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str) -> None:
        self.spark, self.folder, self.database = spark, folder.rstrip("/"), database
        ensure_database(spark, database)
        for name, schema in SCHEMAS.items():
            table, root = qualified(database, name), f"{self.folder}/{name}"
            if spark.catalog.tableExists(f"{quote(database)}.{quote(name)}"):
                known = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
                if known.endswith(root.split(":", 1)[-1]):
                    continue
                spark.sql(f"DROP TABLE {table}")  # its files lie outside the catalog and stay
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"CREATE TABLE {table} ({columns}, {BATCH} BIGINT) USING parquet PARTITIONED BY ({BATCH}) LOCATION '{root}'")

    def fact(self) -> DataFrame:
        """The fact as of the last finished batch."""
        return self._table(FACT).select(*FACT_COLUMNS)

    def waiting_lines(self) -> DataFrame:
        """Order lines whose header had not come by the last finished batch."""
        last = max(self._batches(FACT), default=-1)
        return self._table(WAITING).where(F.col(BATCH) == last).drop(BATCH)

    def start(self, lines: DataFrame, headers: DataFrame, static: Sources, available_now: bool = True) -> StreamingQuery:
        """Start the load from both streams; ``static`` holds customers, employees and shippers.

        With ``available_now`` it reads what is there and stops, otherwise it keeps running.
        """
        line, header = F.struct(*ORDER_DETAILS.names), F.struct(*ORDER_HEADERS.names)
        arrivals = lines.select(line.alias("line"), F.lit(None).cast(ORDER_HEADERS).alias("header")).union(
            headers.select(F.lit(None).cast(ORDER_DETAILS), header))
        writer = arrivals.writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.foreachBatch(lambda rows, batch: self.add_batch(rows, batch, static)).start()

    def add_batch(self, arrivals: DataFrame, batch: int, static: Sources) -> None:
        """Add one batch of lines and headers; a batch that is in the fact already is left out."""
        if batch not in self._batches(FACT):
            path = f"{self.folder}/data/{batch}-{uuid.uuid4().hex[:12]}"
            new_headers = self._write(arrivals.where("header is not null").select("header.*"), path, HEADERS)
            known = self._table(HEADERS).where(F.col(BATCH) < batch).drop(BATCH).unionByName(new_headers)
            earlier = self._table(WAITING).where(F.col(BATCH) == batch - 1).drop(BATCH)
            lines = earlier.unionByName(arrivals.where("line is not null").select("line.*"))
            self._write(lines.join(known.select("order_id"), "order_id", "left_anti").select(*ORDER_DETAILS.names), path, WAITING)
            self._write(order_details_fact(static.replace(order_details=lines, order_headers=known)), path, FACT)
            for name in SCHEMAS:  # the fact comes last
                part = f"PARTITION ({BATCH} = {batch})"
                self.spark.sql(f"ALTER TABLE {qualified(self.database, name)} ADD IF NOT EXISTS {part} LOCATION '{path}/{name}'")
                self.spark.sql(f"ALTER TABLE {qualified(self.database, name)} {part} SET LOCATION '{path}/{name}'")
        for old in self._batches(WAITING):
            if old < batch:
                self.spark.sql(f"ALTER TABLE {qualified(self.database, WAITING)} DROP IF EXISTS PARTITION ({BATCH} = {old})")

    def _table(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(qualified(self.database, name))
        return self.spark.table(qualified(self.database, name))

    def _batches(self, name: str) -> set[int]:
        parts = self.spark.sql(f"SHOW PARTITIONS {qualified(self.database, name)}").collect()  # one row a batch
        return {int(r.partition.split("=")[1]) for r in parts}

    def _write(self, rows: DataFrame, path: str, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")


def table_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table as a stream of its Parquet files, be it one file or a folder of them."""
    path = source_path(source_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source takes a single file only as a pattern, here with one letter in brackets.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def streaming_fact_load(spark: SparkSession, source_dir: str, folder: str | None = None,
                        database: str = "sales_mart_streamed") -> DataFrame:
    """Stream all order headers and lines of ``source_dir`` into the fact and return it.

    Naming the ``folder`` of an earlier run continues it with the files that are new since.
    """
    load = StreamedFact(spark, folder or run_dir(spark, "fact-stream"), database)
    streams = (table_stream(spark, source_dir, name) for name in ("order_details", "order_headers"))
    load.start(*streams, read_sources(spark, source_dir)).awaitTermination()
    return load.fact()
