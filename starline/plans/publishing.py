"""Extract, load and refresh jobs: stage the star schema as CSV, publish it as tables and views.

* ``run_extract`` builds the fact and the two dimensions from the sources and stages each
  as a headed CSV folder (labels as the relational extract names them), ordered by key.
* ``run_load`` reads staged folders with explicit schemas (failing on malformed rows),
  publishes the three tables, recreates the three views and recomputes control totals.
* ``run_refresh`` publishes straight from the sources, skipping the CSV hop.

Staged files go to a fresh folder below the session's shared working folder unless a
folder is given; tables go to the database's location (see ``starline.sources.catalog``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starline.functions.labels import control_total_labels
from starline.operators import checks, model, text_repairs
from starline.operators.screening import screen_order_lines
from starline.plans.common import KPI_INPUTS, KPI_SELECT_SQL, SALES_ROWS_SQL, filtered_sales
from starline.schemas import (
    FACT_EXTRACT_LABELS,
    ORDER_DETAILS_FACT,
    PRODUCT_DIM,
    PRODUCT_EXTRACT_LABELS,
    SUPPLIER_EXTRACT_LABELS,
    SUPPLIERS_DIM,
)
from starline.session import run_dir
from starline.sources import catalog
from starline.sources.csv import read_csv, read_staged_fact_csv, write_csv
from starline.sources.tables import Sources, read_sources

log = logging.getLogger(__name__)

SOUND_LINES, FAULTY_LINES = "sound_order_lines", "faulty_order_lines"
CLEAN_DATABASE, CORRECTIONS = "clean_sources", "text_corrections"
EXTRACTS = (catalog.FACT_TABLE, catalog.PRODUCT_TABLE, catalog.SUPPLIER_TABLE)


def _count_rows(spark: SparkSession, name_col: str, value_col: str,
                rows: dict[str, int]) -> DataFrame:
    schema = StructType([StructField(name_col, StringType(), False),
                         StructField(value_col, LongType(), False)])
    return spark.createDataFrame([(k, int(v)) for k, v in rows.items()], schema)


def _write_counted_csv(df: DataFrame, path: str) -> int:
    obs = Observation()
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


# ---------------------------------------------------------------- extract


@dataclass(frozen=True)
class ExtractRun:
    folder: str
    rows: dict[str, int]
    summary: dict[str, object]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def run_extract(src: Sources, folder: str, report: bool = True) -> ExtractRun:
    """Build the three extracts, stage each as a headed CSV folder, report control totals.

    Fact rows are ordered by (order_id, product_id) and dimensions by id, as the staged
    files of the relational extract are; the range-partitioned sort writes each file as one
    ordered slice.
    """
    extracts = {
        catalog.FACT_TABLE: model.ordered_fact(src).toDF(*FACT_EXTRACT_LABELS),
        catalog.PRODUCT_TABLE: model.product_dim(src).orderBy("product_id").toDF(
            *PRODUCT_EXTRACT_LABELS),
        catalog.SUPPLIER_TABLE: model.suppliers_dim(src).orderBy("supplier_id").toDF(
            *SUPPLIER_EXTRACT_LABELS),
    }
    rows = {name: _write_counted_csv(df, f"{folder}/{name}") for name, df in extracts.items()}
    summary: dict[str, object] = {}
    if report:
        summary = checks.control_totals(model.order_details_fact(src)).first().asDict()
        log.info("extract control totals: %s", summary)
    return ExtractRun(folder, rows, summary)


def extract_star_schema(spark: SparkSession, source_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stage the three extracts as CSV; one row per extract with the rows written."""
    folder = out_dir or run_dir(spark, "extract")
    run = run_extract(read_sources(spark, source_dir), folder)
    return _count_rows(spark, "table_name", "rows_written", run.rows)


# ---------------------------------------------------------------- load


def read_staged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three staged extracts, typed by position with the declared schemas."""
    return {
        catalog.FACT_TABLE: read_staged_fact_csv(spark, f"{folder}/{catalog.FACT_TABLE}"),
        catalog.PRODUCT_TABLE: read_csv(spark, f"{folder}/{catalog.PRODUCT_TABLE}",
                                        _labelled(PRODUCT_DIM, PRODUCT_EXTRACT_LABELS)).toDF(
            *PRODUCT_DIM.fieldNames()),
        catalog.SUPPLIER_TABLE: read_csv(spark, f"{folder}/{catalog.SUPPLIER_TABLE}",
                                         _labelled(SUPPLIERS_DIM, SUPPLIER_EXTRACT_LABELS)).toDF(
            *SUPPLIERS_DIM.fieldNames()),
    }


def _labelled(schema: StructType, labels: tuple[str, ...]) -> StructType:
    return StructType([StructField(lab, f.dataType, True) for lab, f in zip(labels, schema.fields)])


@dataclass(frozen=True)
class LoadRun:
    rows: dict[str, int]
    control_totals: dict[str, object]


def run_load(spark: SparkSession, staged_folder: str,
             database: str = catalog.DEFAULT_DATABASE) -> LoadRun:
    """Publish the staged extracts (namespace, three tables, three views), then verify."""
    staged = read_staged(spark, staged_folder)
    catalog.ensure_database(spark, database)
    published = catalog.publish_star_schema(
        staged[catalog.FACT_TABLE], staged[catalog.PRODUCT_TABLE],
        staged[catalog.SUPPLIER_TABLE], database)
    totals = published_control_totals(spark, database).first().asDict()
    log.info("load control totals: %s", totals)
    return LoadRun(published.rows, totals)


def published_control_totals(spark: SparkSession,
                             database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """The six control totals recomputed on the published fact table."""
    return checks.control_totals(catalog.read_fact(spark, database), with_rows=False)


def load_star_schema(spark: SparkSession, source_dir: str, staged_dir: str | None = None,
                     database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Load staged extracts (staging them from the sources first when no folder is
    given); one row per published table with its row count."""
    folder = staged_dir
    if folder is None:
        folder = run_dir(spark, "extract")
        run_extract(read_sources(spark, source_dir), folder, report=False)
    run = run_load(spark, folder, database)
    return _count_rows(spark, "table_name", "rows_loaded", run.rows)


# ---------------------------------------------------------------- refresh


def run_refresh(src: Sources, database: str = catalog.DEFAULT_DATABASE) -> dict[str, tuple[str, int]]:
    """Rebuild and publish the tables and views straight from the sources.

    Returns {object name: (kind, row count)}. View counts are counted on the views.
    """
    spark = src.order_details.sparkSession
    published = catalog.publish_star_schema(
        model.fact_by_month(src), model.product_dim(src), model.suppliers_dim(src),
        database, gathered=True)
    out: dict[str, tuple[str, int]] = {n: ("table", c) for n, c in published.rows.items()}
    for view in (catalog.SALES_VIEW, catalog.PRODUCT_VIEW, catalog.SUPPLIER_VIEW):
        out[view] = ("view", spark.table(catalog.qualified(database, view)).count())
    return out


REFRESH_SCHEMA = StructType([
    StructField("object_name", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("row_count", LongType(), False),
])


def refresh_star_schema(spark: SparkSession, source_dir: str,
                        database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Full refresh from the sources; one row per published table or view."""
    result = run_refresh(read_sources(spark, source_dir), database)
    rows = [(name, kind, int(count)) for name, (kind, count) in result.items()]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def migrate_warehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """The whole migration: stage the extracts, load them, report both sides' control totals.

    One row per stage (``extract``, ``load``) and metric, with the total as printed text.
    """
    src, folder = read_sources(spark, source_dir), out_dir or run_dir(spark, "extract")
    run_extract(src, folder, report=False)
    run_load(spark, folder, database)
    extracted = checks.control_totals(filtered_sales(src, KPI_INPUTS), with_rows=False)
    stages = {"extract": extracted, "load": published_control_totals(spark, database)}
    return checks.union_all([
        control_total_labels(totals).select(F.lit(stage).alias("stage"), "metric", "label")
        for stage, totals in stages.items()
    ])


def split_faulty_order_lines(spark: SparkSession, source_dir: str,
                             database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Store sound and faulty order lines as two tables; return the faulty ones with reasons.

    One pass writes both tables. A rerun replaces them.
    """
    lines = screen_order_lines(read_sources(spark, source_dir))
    return catalog.publish_split(lines, database, SOUND_LINES, FAULTY_LINES, "reasons")


def publish_sales_for_slicers(spark: SparkSession, source_dir: str,
                              database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Store the sales view clustered for slicers; report how many files hold each value.

    ``catalog.read_for_slicers`` reads a selection from the stored table.
    """
    catalog.publish_for_slicers(model.view_by_slicers(read_sources(spark, source_dir)), database, gathered=True)
    return catalog.slicer_parts(spark, database)


def clean_source_texts(spark: SparkSession, source_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Store corrected customers, employees and order headers; return every correction made."""
    src = read_sources(spark, source_dir)
    catalog.ensure_database(spark, database)
    catalog.publish_table(text_repairs.corrections(src), database, CORRECTIONS)
    made = spark.table(catalog.qualified(database, CORRECTIONS))
    for name, table in text_repairs.corrected_tables(src, made).items():
        catalog.publish_table(table, database, name)
    return made


def load_control_totals(spark: SparkSession, source_dir: str,
                        database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Publish the fact from the sources, then recompute the totals on the table."""
    src = read_sources(spark, source_dir)
    catalog.ensure_database(spark, database)
    catalog.publish_fact(model.fact_by_month(src), database, gathered=True)
    return published_control_totals(spark, database)


def extract_load_reconciliation(spark: SparkSession, source_dir: str,
                                database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Extract totals beside the totals of the freshly published fact, per metric."""
    src = read_sources(spark, source_dir)
    catalog.ensure_database(spark, database)
    catalog.publish_fact(model.fact_by_month(src), database, gathered=True)
    return checks.extract_load_reconciliation(
        model.order_details_fact(src), catalog.read_fact(spark, database))


def product_view(spark: SparkSession, source_dir: str,
                 database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Publish the product dimension, (re)create ``v_product`` over it and read the view."""
    catalog.ensure_database(spark, database)
    catalog.publish_product_dim(model.product_dim(read_sources(spark, source_dir)), database)
    return spark.table(catalog.qualified(database, catalog.PRODUCT_VIEW))


def suppliers_view(spark: SparkSession, source_dir: str,
                   database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Publish the supplier dimension, (re)create ``v_suppliers`` over it and read the view."""
    catalog.ensure_database(spark, database)
    catalog.publish_suppliers_dim(model.suppliers_dim(read_sources(spark, source_dir)), database)
    return spark.table(catalog.qualified(database, catalog.SUPPLIER_VIEW))


# ---------------------------------------------------------------- CSV round trip


def csv_roundtrip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact as headed CSV and read it back with the declared fact schema."""
    folder = out_dir or run_dir(spark, "csv-roundtrip")
    fact = model.order_details_fact(read_sources(spark, source_dir))
    write_csv(fact, folder)
    return read_csv(spark, folder, ORDER_DETAILS_FACT)


# SQL (DuckDB dialect) over the source tables stating the results of these jobs.
_COUNTS_SQL = """WITH {sales}
SELECT * FROM (
    SELECT 'order_details_fact' AS table_name, COUNT(*) AS {col} FROM sales
    UNION ALL SELECT 'product_dim', COUNT(*) FROM product_dim
    UNION ALL SELECT 'suppliers_dim', COUNT(*) FROM suppliers
) ORDER BY table_name"""

EXTRACT_STAR_SCHEMA_SQL = _COUNTS_SQL.format(sales=SALES_ROWS_SQL, col="rows_written")
LOAD_STAR_SCHEMA_SQL = _COUNTS_SQL.format(sales=SALES_ROWS_SQL, col="rows_loaded")

REFRESH_STAR_SCHEMA_SQL = f"""WITH {SALES_ROWS_SQL}
SELECT * FROM (
    SELECT 'order_details_fact' AS object_name, 'table' AS kind, COUNT(*) AS row_count
        FROM sales
    UNION ALL SELECT 'product_dim', 'table', COUNT(*) FROM product_dim
    UNION ALL SELECT 'suppliers_dim', 'table', COUNT(*) FROM suppliers
    UNION ALL SELECT 'v_order_details', 'view', COUNT(*) FROM sales
    UNION ALL SELECT 'v_product', 'view', COUNT(*) FROM product_dim
    UNION ALL SELECT 'v_suppliers', 'view', COUNT(*) FROM suppliers
) ORDER BY object_name"""

LOAD_CONTROL_TOTALS_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT {KPI_SELECT_SQL} FROM sales"

EXTRACT_LOAD_RECONCILIATION_SQL = f"""WITH {SALES_ROWS_SQL}
, t AS (SELECT COUNT(*) AS n, {KPI_SELECT_SQL} FROM sales)
SELECT metric, v AS extracted, v AS loaded, TRUE AS equal FROM (
    SELECT 1 AS pos, 'rows' AS metric, CAST(n AS DOUBLE) AS v FROM t
    UNION ALL SELECT 2, 'gross_revenue', CAST(ROUND(gross_revenue, 2) AS DOUBLE) FROM t
    UNION ALL SELECT 3, 'discount_amount', CAST(ROUND(discount_amount, 2) AS DOUBLE) FROM t
    UNION ALL SELECT 4, 'net_revenue', CAST(ROUND(net_revenue, 2) AS DOUBLE) FROM t
    UNION ALL SELECT 5, 'orders', CAST(orders AS DOUBLE) FROM t
    UNION ALL SELECT 6, 'quantity', CAST(quantity AS DOUBLE) FROM t
    UNION ALL SELECT 7, 'avg_days_to_ship', avg_days_to_ship FROM t
) ORDER BY pos"""

CSV_ROUNDTRIP_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT " + ", ".join(
    ORDER_DETAILS_FACT.fieldNames()) + " FROM sales"

PRODUCT_VIEW_SQL = f"WITH {SALES_ROWS_SQL}\nSELECT * FROM product_dim ORDER BY product_id"

SUPPLIERS_VIEW_SQL = """
SELECT supplier_id, company_name, contact_name, contact_title, city, country
FROM suppliers ORDER BY supplier_id"""


MIGRATE_WAREHOUSE_SQL = f"""WITH {SALES_ROWS_SQL}
, t AS (SELECT {KPI_SELECT_SQL} FROM sales)
, labels AS (
    SELECT 'orders' AS metric, CAST(orders AS VARCHAR) AS label FROM t
    UNION ALL SELECT 'gross_revenue', format('{{:,.2f}}', CAST(gross_revenue AS DOUBLE)) FROM t
    UNION ALL SELECT 'discount_amount', format('{{:,.2f}}', CAST(discount_amount AS DOUBLE)) FROM t
    UNION ALL SELECT 'net_revenue', format('{{:,.2f}}', CAST(net_revenue AS DOUBLE)) FROM t
    UNION ALL SELECT 'quantity', format('{{:,}}', quantity) FROM t
    UNION ALL SELECT 'avg_days_to_ship', format('{{:.2f}}', avg_days_to_ship) FROM t
)
SELECT stage, metric, label FROM labels, (VALUES ('extract'), ('load')) AS s(stage)"""

SPLIT_FAULTY_ORDER_LINES_SQL = """
SELECT * FROM (
    SELECT od.*, concat_ws(',',
        CASE WHEN od.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
        CASE WHEN od.product_id NOT IN (
            SELECT p.product_id FROM products p JOIN categories c ON p.category_id = c.category_id
        ) THEN 'unknown_product' END,
        CASE WHEN od.unit_price IS NULL THEN 'missing_price' END,
        CASE WHEN od.discount IS NULL THEN 'missing_discount' END) AS reasons
    FROM order_details od
) WHERE reasons <> ''"""


_SPELLINGS_SQL = """
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS old_value, COUNT(*) AS n,
       nfc_normalize(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) AS tidy
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""

CLEAN_SOURCE_TEXTS_SQL = f"""
WITH found AS ({" UNION ALL ".join(_SPELLINGS_SQL.format(table=t, column=c) for t, c in text_repairs.NAME_COLUMNS)}),
totals AS (SELECT *, SUM(n) OVER (PARTITION BY table_name, column_name, tidy) AS total FROM found),
spelled AS (
    SELECT *, FIRST_VALUE(tidy) OVER (PARTITION BY table_name, column_name, lower(tidy) ORDER BY total DESC, tidy) AS new_value
    FROM totals
), codes AS (
    SELECT lower(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS code, MIN(customer_id) AS customer_id
    FROM customers GROUP BY 1 HAVING COUNT(DISTINCT customer_id) = 1
)
SELECT table_name, column_name, old_value, new_value, n AS rows_changed FROM spelled WHERE old_value <> new_value
UNION ALL
SELECT 'order_headers', 'customer_id', o.customer_id, c.customer_id, COUNT(*)
FROM order_headers o JOIN codes c ON lower(regexp_replace(o.customer_id, '^\\s+|\\s+$', '', 'g')) = c.code
WHERE o.customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY ALL"""
