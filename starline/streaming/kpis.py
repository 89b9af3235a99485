"""Headline KPIs and monthly orders kept current while order lines arrive as a stream.

Order lines are read as a file stream; order headers and the dimensions are static tables
joined to each micro-batch (stream-static joins). Each joined line is appended, reduced to
the columns the measures need, to a sales log through Spark's Parquet file sink. The sink
and the query checkpoint together give exactly-once output: a restarted query resumes
from its last committed batch and a replayed batch is never committed twice, so lines are
neither lost nor double-counted. Late lines for old orders simply land in a later batch.

The reports are the ordinary batch measures evaluated over the log, read through the
sink's commit log so that files of an unfinished batch are never seen. Distinct orders
stay exact because the log keeps ``order_id``; the other measures are plain sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starline.operators import reports
from starline.plans.sales_reports import KPI_OVERVIEW_SQL, MONTHLY_ORDERS_REVENUE_SQL
from starline.operators.model import sales_rows
from starline.schemas import ORDER_DETAILS
from starline.session import run_dir
from starline.sources.tables import Sources, read_sources, source_path

LOG_COLUMNS = (
    "order_id",
    "order_date",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "quantity",
    "days_to_ship",
)


@dataclass(frozen=True)
class SalesLog:
    """Where a streamed sales log and its checkpoint live."""

    path: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "SalesLog":
        return cls(f"{folder}/log", f"{folder}/checkpoint")


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Order lines as a stream of new Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(ORDER_DETAILS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_sales_log(lines: DataFrame, static: Sources, log: SalesLog,
                    available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends joined, reduced sales lines to ``log``.

    With ``available_now`` the query processes everything present and stops; otherwise it
    keeps running and picks up new files as they arrive.
    """
    sales = sales_rows(static.replace(order_details=lines), LOG_COLUMNS)
    writer = (
        sales.writeStream.format("parquet")
        .option("path", log.path)
        .option("checkpointLocation", log.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_log(spark: SparkSession, log: SalesLog) -> DataFrame:
    return spark.read.parquet(log.path)


def kpis_from_log(spark: SparkSession, log: SalesLog) -> DataFrame:
    return reports.kpi_overview(read_log(spark, log))


def monthly_from_log(spark: SparkSession, log: SalesLog) -> DataFrame:
    return reports.monthly_orders_revenue(read_log(spark, log))


def run_sales_log(spark: SparkSession, source_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> SalesLog:
    """Process every order-line file currently under the sources into a sales log.

    Static tables come from ``source_dir``; order lines are streamed from the
    ``order_details`` table there. Without ``folder`` a fresh folder is taken below the
    session's working folder; rerunning with the same ``folder`` resumes from its
    checkpoint and only processes files not yet committed.
    """
    log = SalesLog.under(folder or run_dir(spark, "sales-stream"))
    static = read_sources(spark, source_dir)
    # A one-entry character class turns the table path into a glob, which the file
    # source accepts whether the table is a single file or a folder of parts.
    table = source_path(source_dir, "order_details")
    glob = f"{table[:-1]}[{table[-1]}]"
    query = start_sales_log(line_stream(spark, glob, max_files_per_trigger), static, log)
    query.awaitTermination()
    return log


def streaming_kpi_overview(spark: SparkSession, source_dir: str,
                           folder: str | None = None) -> DataFrame:
    """The six KPIs after streaming all order lines of ``source_dir`` (no filter)."""
    return kpis_from_log(spark, run_sales_log(spark, source_dir, folder))


def streaming_monthly_orders_revenue(spark: SparkSession, source_dir: str,
                                     folder: str | None = None) -> DataFrame:
    """Monthly distinct orders and gross revenue after streaming all order lines."""
    return monthly_from_log(spark, run_sales_log(spark, source_dir, folder))



# After all lines are processed the streamed results equal the batch reports without a
# filter, so their SQL statement is the batch one.
STREAMING_KPI_OVERVIEW_SQL = KPI_OVERVIEW_SQL
STREAMING_MONTHLY_ORDERS_REVENUE_SQL = MONTHLY_ORDERS_REVENUE_SQL
