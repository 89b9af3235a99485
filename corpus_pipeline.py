"""From raw documents to a sharded training mix.

Each stage takes the documents that the one before kept and returns those that it keeps, with
the same columns; the last adds the shard. Texts that are null or empty are kept but for the mix,
which takes words and so leaves them out. Of repeated texts one stays. Further columns of any name are
handed on, and an empty table stays empty. Between stages the documents are written as Parquet
to the shared working folder, so a stage never computes an earlier one again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm import decontamination, mixing, ngram_join, sharding, toxicity
from starline.llm.storage import written, written_alone
from starline.sources.catalog import quote


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    # Columns that the classifier doesn't read keep out of its way, whatever their names.
    named = docs.toDF(*(c if c in ("doc_id", "text", "lang") else f"column{i}" for i, c in enumerate(docs.columns)))
    kept = toxicity.score_toxicity(named, model).where(~F.col("toxic_text"))
    return kept.drop("toxicity", "toxic_text").toDF(*docs.columns)


def _without(docs: DataFrame, found: Callable[[], DataFrame]) -> DataFrame:
    """The documents that aren't among those found.

    Their ids are written first. Spark then knows the size of that table, and moves the texts
    only if the ids are too many to broadcast. What the search itself wrote isn't needed any more.
    """
    ids = written_alone(docs.sparkSession, lambda: found().select("doc_id"), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*map(quote, docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return _without(docs, lambda: ngram_join.near_texts(docs).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda: decontamination.phrase_matches(docs, benchmark).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that each source has its target share; some come twice, some are cut."""
    return mixing.mixed_texts(docs, shards=sharding.SHARDS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return sharding.add_shard(docs, sharding.build_slot_map(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of a source folder."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
