"""Repairs of source texts that split slicer values or cut orders off from their customer."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.operators.checks import union_all
from starline.sources.tables import Sources

# Names whose spelling is made uniform. Each becomes a slicer value or a label of the reports.
NAME_COLUMNS = (("customers", "city"), ("customers", "country"), ("employees", "title"))


def without_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def composed(text: Column) -> Column:
    """``text`` with letters and separate accents joined (Unicode NFC), which Spark has no function for."""
    return F.udf(lambda t: unicodedata.normalize("NFC", t), "string", useArrow=True)(text)


def _spellings(src: Sources, table: str, column: str) -> DataFrame:
    """New spellings of one column's values, worked out on its distinct values."""
    values = src.table(table).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count("*").alias("rows_changed"))
    tidy = values.withColumn("tidy", composed(without_outer_space(F.col("old_value"))))
    rows = tidy.groupBy("tidy").agg(F.sum("rows_changed").alias("rows"))
    # Of spellings that differ in letter case only, the most frequent one wins, then the first.
    best = rows.groupBy(F.lower("tidy").alias("letters")).agg(F.min_by("tidy", F.struct(-F.col("rows"), "tidy")).alias("new_value"))
    return tidy.withColumn("letters", F.lower("tidy")).join(best, "letters")


def _customer_codes(src: Sources) -> DataFrame:
    """Unknown customer codes of orders that fit exactly one customer but for case and outer space."""
    plain = F.lower(without_outer_space(F.col("customer_id"))).alias("plain")
    known = src.customers.select("customer_id")
    fitting = known.groupBy(plain).agg(F.min("customer_id").alias("new_value"), F.max("customer_id").alias("last")).where("new_value = last")
    used = src.order_headers.groupBy("customer_id").agg(F.count("*").alias("rows_changed")).join(known, "customer_id", "left_anti")
    return used.select(F.col("customer_id").alias("old_value"), "rows_changed", plain).join(fitting, "plain")


def corrections(src: Sources) -> DataFrame:
    """Every value to correct, by table and column, with its new value and the rows that hold it.

    City, country and job title lose outer white space, get composed accents and take their most
    frequent spelling in upper and lower case. Accents stay. Repeating this on corrected tables
    finds nothing.
    """
    found = [(t, c, _spellings(src, t, c)) for t, c in NAME_COLUMNS] + [("order_headers", "customer_id", _customer_codes(src))]
    return union_all([
        rows.where("old_value <> new_value").select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "rows_changed")
        for table, column, rows in found
    ])


def corrected_tables(src: Sources, made: DataFrame) -> dict[str, DataFrame]:
    """The source tables that ``made``, a result of ``corrections``, changes; all else stays as it is."""
    tables = {"customers": src.customers, "employees": src.employees, "order_headers": src.order_headers}
    for name, column in (*NAME_COLUMNS, ("order_headers", "customer_id")):
        table = tables[name]
        changed = made.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(F.col("old_value").alias(column), "new_value")
        fixed = table.join(changed, column, "left").withColumn(column, F.coalesce("new_value", column))
        tables[name] = fixed.select(*table.columns)
    return tables
