"""Publishing the star schema as catalog tables and views.

Every publish writes a complete new version folder below the database location first and
only then points the catalog at it, so a job stopped mid-write leaves the previous version
readable and a rerun simply writes another version. Old version folders are left in place;
removing them is a retention decision for the table's owner.

The fact table is partitioned by ``order_month`` (``yyyy-MM`` of the order date, or
``undated``). ``read_sales_view`` reads only the months of a date range, and an incremental merge rewrites
only the months its orders touch: new month folders are written next to the old ones and
each partition is re-pointed with one catalog update.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starline.operators.filters import NO_FILTER, SalesFilter
from starline.operators.model import view_over
from starline.schemas import FACT_COLUMNS, PRODUCT_DIM, SUPPLIERS_DIM, VIEW_COLUMNS, VIEW_PRODUCT_COLUMNS

DEFAULT_DATABASE = "sales_mart"
FACT_TABLE = "order_details_fact"
PRODUCT_TABLE = "product_dim"
SUPPLIER_TABLE = "suppliers_dim"
SALES_VIEW = "v_order_details"
PRODUCT_VIEW = "v_product"
SUPPLIER_VIEW = "v_suppliers"
SLICER_TABLE = "sales_by_slicer"
SLICERS = ("category_name", "country", "title")
PARTITION_COLUMN = "order_month"
UNDATED = "undated"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, name: str) -> str:
    return f"{quote(database)}.{quote(name)}"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the target namespace if absent; return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def order_month(date_col: str = "order_date") -> Column:
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(UNDATED))


def _new_version(spark: SparkSession, database: str, name: str) -> str:
    root = ensure_database(spark, database)
    return f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"


def _write_counted(df: DataFrame, path: str, partition_by: str | None,
                   options: Mapping[str, str] | None = None) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def _register(spark: SparkSession, database: str, name: str, path: str, df: DataFrame,
              partition_by: str | None) -> None:
    """Point ``database.name`` at the files in ``path``.

    The new table is complete under a name of its own before it takes the old one's place,
    so a job stopped on the way leaves the old table as it was.
    """
    fresh = f"{name}_{uuid.uuid4().hex[:12]}"
    ddl_cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    part = f" PARTITIONED BY ({quote(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {qualified(database, fresh)} ({ddl_cols}) USING parquet{part} "
        f"LOCATION '{path}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{fresh}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    spark.sql(f"ALTER TABLE {qualified(database, fresh)} RENAME TO {qualified(database, name)}")


def publish_table(df: DataFrame, database: str, name: str,
                  partition_by: str | None = None, gathered: bool = False) -> int:
    """Replace table ``database.name`` with the rows of ``df``; return the row count.

    ``gathered`` says that the rows of each ``partition_by`` value are in few tasks already.
    """
    spark = df.sparkSession
    path = _new_version(spark, database, name)
    if partition_by and not gathered:  # each value's rows meet in few tasks, so files follow the data's size
        df = df.hint("rebalance", partition_by)
    rows = _write_counted(df, path, partition_by)
    _register(spark, database, name, path, df, partition_by)
    return rows


def publish_split(rows: DataFrame, database: str, without: str, having: str, reason: str) -> DataFrame:
    """Replace two tables in one pass: rows whose ``reason`` is NULL, without that column, and the others.

    Returns the rows that have a reason, as written.
    """
    spark = rows.sparkSession
    path = _new_version(spark, database, having)
    rows.withColumn("_has_reason", F.col(reason).isNotNull()).write.partitionBy("_has_reason").parquet(path)
    plain = rows.drop(reason)
    _register(spark, database, without, f"{path}/_has_reason=false", plain, None)
    _register(spark, database, having, f"{path}/_has_reason=true", rows, None)
    # Reads the whole folder, so that it is there even if no row has a reason.
    return spark.read.schema(f"{', '.join(f'{quote(f.name)} {f.dataType.simpleString()}' for f in rows.schema)}, _has_reason boolean").parquet(
        path).where("_has_reason").drop("_has_reason")


def publish_for_slicers(view: DataFrame, database: str = DEFAULT_DATABASE,
                        options: Mapping[str, str] | None = None, gathered: bool = False) -> int:
    """Store the sales view so that a slicer selection reads only parts that can match.

    Rows are kept by order month, and within a month in order of category, country and title. So
    each value fills a few stretches, and Parquet's statistics and dictionaries let a reader pass
    over the rest. Names too varied for a dictionary get Bloom filters. ``options`` go to the
    Parquet writer. ``gathered`` says that the view comes in slices of that order (see
    ``view_by_slicers``). Returns the row count.
    """
    spark = view.sparkSession
    path = _new_version(spark, database, SLICER_TABLE)
    rows = view.select(*VIEW_COLUMNS, order_month().alias(PARTITION_COLUMN))
    # The order id spreads one hot combination over several tasks.
    order = [PARTITION_COLUMN, *SLICERS, "order_id"]
    bloom = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("product_name", "city", "employee_name")}
    slices = rows if gathered else rows.repartitionByRange(*order)
    count = _write_counted(slices.sortWithinPartitions(*order), path, PARTITION_COLUMN,
                           {**bloom, **(options or {})})
    _register(spark, database, SLICER_TABLE, path, rows, PARTITION_COLUMN)
    return count


def read_for_slicers(spark: SparkSession, flt: SalesFilter = NO_FILTER, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The sales rows that ``flt`` keeps, from the table that ``publish_for_slicers`` stored."""
    table = spark.table(qualified(database, SLICER_TABLE))
    if flt.date_range_set:
        table = table.where(F.col(PARTITION_COLUMN).between(flt.start.strftime("%Y-%m"), flt.end.strftime("%Y-%m")))
    return flt.apply(table).select(*VIEW_COLUMNS)


def slicer_parts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """For each slicer value its rows, and how many of the stored files hold any of them."""
    table = spark.table(qualified(database, SLICER_TABLE))
    values = F.array(*(F.struct(F.lit(c).alias("slicer"), F.col(c).alias("value")) for c in (*SLICERS, PARTITION_COLUMN)))
    per_file = table.select(F.col("_metadata.file_path").alias("file"), F.inline(values)).groupBy("slicer", "value", "file").agg(F.count("*").alias("rows"))
    files = per_file.where(F.col("slicer") == PARTITION_COLUMN).agg(F.count_distinct("file")).scalar()
    return (
        per_file.groupBy("slicer", "value").agg(F.sum("rows").alias("row_count"), F.count("*").alias("files_with_value"))
        .withColumn("all_files", files).orderBy("slicer", "value")
    )


def fact_with_partition(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS, order_month().alias(PARTITION_COLUMN))


def publish_fact(fact: DataFrame, database: str = DEFAULT_DATABASE, gathered: bool = False) -> int:
    """Replace the published fact; ``gathered`` if it comes by month (see ``fact_by_month``)."""
    return publish_table(fact_with_partition(fact), database, FACT_TABLE, PARTITION_COLUMN, gathered)


def _as_published(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of a published table as they are now, whatever is published later.

    A table name is looked up when a query runs, so the result reads the folders of the
    current version instead; versions are never deleted here.
    """
    wanted = table.select(*columns)
    folders = sorted({unquote(dirname(f)) for f in table.inputFiles()})
    if not folders:
        return wanted.limit(0)
    return table.sparkSession.read.schema(wanted.schema).parquet(*folders)


def read_fact(spark: SparkSession, database: str = DEFAULT_DATABASE,
              months: tuple[str, str] | None = None) -> DataFrame:
    """The 22 fact columns of the fact as published now.

    ``months`` (first and last ``yyyy-MM``) leaves all other months' folders unread.
    """
    table = spark.table(qualified(database, FACT_TABLE))
    if months:
        table = table.where(F.col(PARTITION_COLUMN).between(*months))
    return _as_published(table, FACT_COLUMNS)


def read_products(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The product dimension as published now."""
    return _as_published(spark.table(qualified(database, PRODUCT_TABLE)), PRODUCT_DIM.fieldNames())


def read_sales_view(spark: SparkSession, flt: SalesFilter = NO_FILTER,
                    database: str = DEFAULT_DATABASE) -> DataFrame:
    """The published sales rows that ``flt`` keeps; a date range reads only its months."""
    months = None
    if flt.date_range_set:
        months = flt.start.strftime("%Y-%m"), flt.end.strftime("%Y-%m")
    return flt.apply(view_over(read_fact(spark, database, months), read_products(spark, database)))


def create_sales_view(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create or replace ``v_order_details``: the fact plus four product columns."""
    fact_cols = ", ".join(f"o.{quote(c)}" for c in FACT_COLUMNS)
    prod_cols = ", ".join(f"p.{quote(c)}" for c in VIEW_PRODUCT_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, SALES_VIEW)} AS "
        f"SELECT {fact_cols}, {prod_cols} "
        f"FROM {qualified(database, FACT_TABLE)} o "
        f"LEFT JOIN {qualified(database, PRODUCT_TABLE)} p ON o.product_id = p.product_id"
    )


def create_product_view(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, PRODUCT_VIEW)} AS SELECT "
        + ", ".join(quote(c) for c in PRODUCT_DIM.fieldNames())
        + f" FROM {qualified(database, PRODUCT_TABLE)}"
    )


def create_supplier_view(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, SUPPLIER_VIEW)} AS SELECT "
        + ", ".join(quote(c) for c in SUPPLIERS_DIM.fieldNames())
        + f" FROM {qualified(database, SUPPLIER_TABLE)}"
    )


def create_views(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create or replace the sales, product and supplier views over the published tables."""
    create_sales_view(spark, database)
    create_product_view(spark, database)
    create_supplier_view(spark, database)


def publish_product_dim(products: DataFrame, database: str = DEFAULT_DATABASE) -> int:
    rows = publish_table(products.select(*PRODUCT_DIM.fieldNames()), database, PRODUCT_TABLE)
    create_product_view(products.sparkSession, database)
    return rows


def publish_suppliers_dim(suppliers: DataFrame, database: str = DEFAULT_DATABASE) -> int:
    rows = publish_table(suppliers.select(*SUPPLIERS_DIM.fieldNames()), database, SUPPLIER_TABLE)
    create_supplier_view(suppliers.sparkSession, database)
    return rows


@dataclass(frozen=True)
class Published:
    """Row counts of one publish run, by table name."""

    rows: dict[str, int]


def publish_star_schema(fact: DataFrame, products: DataFrame, suppliers: DataFrame,
                        database: str = DEFAULT_DATABASE, gathered: bool = False) -> Published:
    """Overwrite the three tables, then (re)create the three views over them."""
    spark = fact.sparkSession
    rows = {
        FACT_TABLE: publish_fact(fact, database, gathered),
        PRODUCT_TABLE: publish_table(products.select(*PRODUCT_DIM.fieldNames()), database,
                                     PRODUCT_TABLE),
        SUPPLIER_TABLE: publish_table(suppliers.select(*SUPPLIERS_DIM.fieldNames()), database,
                                      SUPPLIER_TABLE),
    }
    create_views(spark, database)
    return Published(rows)


def merge_fact_orders(batch: DataFrame, database: str = DEFAULT_DATABASE) -> int:
    """Merge a batch of changed orders into the published fact, keyed by ``order_id``.

    ``batch`` holds the complete new set of fact rows of every order it names (an order's
    lines have no key of their own, so an order is replaced as a whole). Only months that
    hold an old or a new row of those orders are rewritten. Each rewritten month is written
    to a fresh folder and then swapped in with one catalog update; a merge stopped midway
    and rerun recomputes from the current table and converges to the same result.
    Returns the number of months swapped.
    """
    spark = batch.sparkSession
    table = qualified(database, FACT_TABLE)
    current = spark.table(table)
    new_rows = fact_with_partition(batch)
    keys = batch.select("order_id").distinct()
    old_months = current.join(keys, "order_id", "left_semi").select(PARTITION_COLUMN)
    touched_df = old_months.union(new_rows.select(PARTITION_COLUMN)).distinct()
    # Partition values only: at most one per calendar month of the data.
    touched = sorted(r[0] for r in touched_df.collect())
    if not touched:
        return 0
    kept = current.where(F.col(PARTITION_COLUMN).isin(touched)).join(keys, "order_id", "left_anti")
    _swap_months(kept.select(*new_rows.columns).unionByName(new_rows), database, FACT_TABLE, touched)
    return len(touched)


def replace_months(rows: DataFrame, database: str, name: str) -> int:
    """Replace the months that ``rows`` hold in a published table; all others stay as they are.

    Returns the number of months.
    """
    # Partition values only: at most one per calendar month of the data.
    months = sorted(r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect())
    if months:
        _swap_months(rows, database, name, months)
    return len(months)


def _swap_months(rows: DataFrame, database: str, name: str, months: list[str]) -> None:
    """Write ``rows`` to a new folder and point each of ``months`` there, or drop it if it has none."""
    spark, table = rows.sparkSession, qualified(database, name)
    path = f"{ensure_database(spark, database)}/{name}/m-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    written = {r[0] for r in spark.read.parquet(path).select(PARTITION_COLUMN).distinct().collect()}
    for month in months:
        spec = f"PARTITION ({quote(PARTITION_COLUMN)} = '{month}')"
        if month in written:
            location = f"{path}/{PARTITION_COLUMN}={month}"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(table)
