"""Reading the eight source tables straight from the relational source over JDBC.

Each table is one JDBC scan. Large tables are read in parallel by splitting a numeric key
range into ``num_partitions`` slices, one query per slice; small lookup tables are read in
a single query. Joins, derivations and aggregation all run in Spark afterwards, so the
source database only serves plain range scans. The JDBC driver of the source database
must be on the Spark classpath; credentials come in ``properties``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starline.schemas import SOURCE_SCHEMAS
from starline.sources.tables import Sources, sources_from_frames


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read of a table by ranges of a numeric column."""

    column: str
    lower: int
    upper: int
    num_partitions: int


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str],
                    split: RangeSplit | None = None, fetch_size: int = 10000) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetch_size))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split is not None:
        reader = (reader.option("partitionColumn", split.column)
                  .option("lowerBound", str(split.lower))
                  .option("upperBound", str(split.upper))
                  .option("numPartitions", str(split.num_partitions)))
    return reader.load()


def read_sources_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                      splits: Mapping[str, RangeSplit] | None = None,
                      table_names: Mapping[str, str] | None = None) -> Sources:
    """The eight source tables over JDBC, cast to their declared schemas.

    ``splits`` gives the parallel range read per table (tables without one are read in
    one query); ``table_names`` maps a source table to its name in the database when they
    differ (for example ``{"order_headers": "orders"}``).
    """
    splits = splits or {}
    names = dict(table_names or {})
    frames = {
        name: read_jdbc_table(spark, url, names.get(name, name), properties, splits.get(name))
        for name in SOURCE_SCHEMAS
    }
    return sources_from_frames(frames)
