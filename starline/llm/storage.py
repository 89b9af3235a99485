"""Tables and files that a run keeps in the shared working folder."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starline.session import run_dir

_made: set[str] = set()
# Tables written on the way to the result that this thread is computing, if it is to stand alone.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once, written as Parquet to the shared folder and reread.

    This cuts the lineage: later stages read files, so a lost executor costs a reread and
    not the whole computation.
    """
    spark = df.sparkSession
    folder = run_dir(spark, purpose)
    df.write.parquet(folder)
    _made.add(folder)
    if (tables := _on_the_way.get()) is not None:
        tables.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def written_alone(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Like ``written`` for the result of ``make``, and removes the tables written on the way to it."""
    tables: list[str] = []
    token = _on_the_way.set(tables)
    try:
        rows = make()
    finally:
        _on_the_way.reset(token)
    result = written(rows, purpose)
    _remove(spark, tables)
    return result


def discard(table: DataFrame) -> None:
    """Removes the files of a table that ``written`` made in this run; no query may need them any more."""
    folders = {f.rpartition("/")[0].rpartition("/")[2] for f in table.inputFiles()}
    _remove(table.sparkSession, [folder for folder in _made if folder.rpartition("/")[2] in folders])


def _remove(spark: SparkSession, folders: Iterable[str]) -> None:
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in _made.intersection(folders):
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(settings).delete(path, True)
        _made.discard(folder)


def shared_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """``folder``, or a fresh one for ``purpose``, with the file system that Spark takes it to be on.

    A path without a scheme lies on the cluster's default file system, which tasks can't know.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or run_dir(spark, purpose))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, for tasks that write or read binary files.

    Works for every scheme that Arrow knows (local and mounted folders, HDFS, S3, GCS).
    """
    uri = uri.replace("s3a://", "s3://", 1)
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:/") and not uri.startswith("file:///"):
            uri = "file:///" + uri[len("file:/"):].lstrip("/")
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), posixpath.abspath(uri)
