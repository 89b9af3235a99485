"""Places of rows in a total order, and joins of rows to facts about their group.

Both are safe where one group holds much of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import written

# A group with more than one in so many of all rows is joined by broadcast: there are fewer such
# groups than this number, however large the table.
LARGE_GROUP = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row for each ``key`` (null is one too).

    ``size`` is the column of ``groups`` with their numbers of rows, and ``n_rows`` the number of
    all rows. Only small groups are shuffled by their key. The columns must differ but for ``key``.
    """
    groups = groups.withColumnRenamed(key, "_group")
    is_large = F.col(size) * LARGE_GROUP > n_rows
    large, others = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    same = F.col(key).eqNullSafe(F.col("_group"))
    return rows.join(large, same).unionByName(rows.join(large, same, "left_anti").join(others, same)).drop("_group")


def numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Adds ``place``: each row's number, from 0 without gaps, in the given order (nulls first).

    Rows are sorted in ranges and written once, so that ties keep their places. A row's place is
    that in its range plus all rows of earlier ranges. No task sees more than one range.
    """
    ranges = written(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-rows")
    in_range = F.shiftright("place", 33)
    # One row for each sorted task: the one table here that is ordered in one piece.
    counts = ranges.groupBy(in_range.alias("range")).agg(F.count("*").alias("n_range"))
    before = F.sum("n_range").over(Window.orderBy("range")) - F.col("n_range")
    return (
        ranges.withColumn("range", in_range)
        .join(F.broadcast(counts.select("range", before.alias("before"))), "range")
        .withColumn("place", F.col("place") - F.shiftleft("range", 33) + F.col("before"))
        .drop("range", "before")
    )
