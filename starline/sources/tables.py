"""The eight relational source tables of the sales model, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starline.schemas import SOURCE_SCHEMAS
from starline.session import fit_parts


@dataclass(frozen=True)
class Sources:
    """One lazy DataFrame per source table; nothing is read until an action runs."""

    order_details: DataFrame
    order_headers: DataFrame
    customers: DataFrame
    employees: DataFrame
    shippers: DataFrame
    products: DataFrame
    categories: DataFrame
    suppliers: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in SOURCE_SCHEMAS]

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped, e.g. a micro-batch of order lines."""
        current = {name: df for name, df in self.items()}
        current.update(tables)
        return Sources(**current)


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema.

    A declared schema skips inference and makes the scan fail on a type change instead of
    coercing values. Column pruning and filters still reach the Parquet reader.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).format(fmt).load(source_path(folder, name, fmt))


def read_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sources:
    """Read the eight source tables stored as ``<folder>/<table>.<fmt>``.

    The session's scans and shuffles are fitted to their size (see ``starline.session.fit_parts``).
    """
    sources = Sources(**{name: read_source(spark, folder, name, fmt) for name in SOURCE_SCHEMAS})
    fit_parts(spark, sum(stored_bytes(spark, source_path(folder, name, fmt)) for name in SOURCE_SCHEMAS))
    return sources


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already loaded DataFrames (e.g. a JDBC scan), projecting each onto its schema."""
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        df = frames[name]
        out[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Sources(**out)
