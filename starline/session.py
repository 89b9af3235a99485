"""Session settings and the shared working folder of jobs that stage files.

Jobs that stage CSV extracts, keep streaming checkpoints or cut lineage write below the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster). A job
never picks a machine-local temporary folder; each run takes a fresh subfolder so that two
runs never share or remove each other's files.

``fit_parts`` keeps the share of one task small, however large the tables are.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones (hot customer, hot product).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins sort and can spill; a partition is hashed instead only where it was measured small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# A sales row takes a few bytes in a compressed file and hundreds in the memory of a task that sums or sorts.
PART_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PART_BYTES = 8 << 20  # of source files for each part of a shuffle


def fit_parts(spark: SparkSession, source_bytes: int) -> None:
    """Lets the session cut scans and shuffles over ``source_bytes`` of sales files into small parts.

    The number of parts follows the tables, so a task's memory doesn't, and nothing has to spill.
    Adaptive execution joins parts that turn out small. Sizes that the session sets itself stay, and a
    number of parts is only ever raised, because a report of larger tables may still have to run.
    """
    parts = math.ceil(source_bytes / PART_BYTES)
    if parts < 2:
        return
    own = spark.conf.getAll
    for name, value in PART_SETTINGS.items():
        if name not in own:
            spark.conf.set(name, value)
    if parts > int(own.get(SHUFFLE_PARTS) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_PARTS, parts)


def build_session(
    master: str | None = None,
    app_name: str = "starline",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged files: the session's ``spark.checkpoint.dir``.

    If the session names none, the folder ``_work`` under the SQL warehouse directory is
    used (the warehouse is where managed tables live, so it is shared storage wherever
    tables can be published) and registered as the checkpoint folder for later calls.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_work"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh subfolder of the working folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
