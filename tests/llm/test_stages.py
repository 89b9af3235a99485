"""The pipeline's stages on odd rows and column names, and what the methods add to results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starline.llm import decontamination, mixing, ngram_join, vector_join
from starline.llm.storage import shared_folder

# Made-up rows: nulls, an empty text, near copies and a benchmark passage.
LONG = " ".join(f"word{i}" for i in range(60))
PASSAGE = " ".join(f"item{i}" for i in range(12))
ROWS = [(1, LONG, "a"), (2, LONG + " more", "a"), (3, None, None), (4, "", "b"), (5, f"Here stands {PASSAGE}, copied", "b"), (6, "one two three", "b")]
ODD_NAMES = ["_id", "_size", "meta.url", "toxicity", "toxic_text", "shard", "place", "row", "doc", "text`s"]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, rows=ROWS):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *(F.col("doc_id").alias(name) for name in ODD_NAMES))


KEPT = {"toxicity": {1, 2, 3, 4, 5, 6}, "near copies": {1, 3, 4, 5, 6}, "benchmark passages": {1, 2, 3, 4, 6}, "source mix": {1, 2, 5, 6}, "sharding": {1, 2, 3, 4, 5, 6}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_clean_rows_and_all_columns(spark, folder, name, stage):
    docs = documents(spark)
    result = stage(spark, docs, folder)
    assert [c for c in result.columns if c not in ("virtual_slot", "shard")] == [c for c in docs.columns if c != "shard"] or result.columns == docs.columns
    rows = result.collect()
    assert {r.doc_id for r in rows} == KEPT[name]
    assert all(r["meta.url"] == r["_id"] == r["text`s"] == r.doc_id for r in rows)
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_long_benchmark_item(spark):
    item = [f"w{i * i % 9973}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, " ".join(["x", *item[40_000:40_011], "y"])), (2, "x y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("long", " ".join(item))], "item_id string, text string")
    assert {(r.doc_id, r.n_hit) for r in decontamination.phrase_matches(docs, benchmark).collect()} == {(1, 11), (2, 0)}


def test_number_of_hashes_follows_from_the_similarity():
    assert [ngram_join.smallest_hashes(p) for p in (50, 80, 100)] == [56, 24, 1]


def test_small_labels_have_several_pivots(spark):
    rows = spark.range(200).select("id", F.lit(1).alias("space"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("v"))
    assert len(vector_join._pivots(rows)) == 4


def test_written_mix_has_the_planned_texts_by_shard(spark, tmp_path):
    docs = documents(spark)
    mixing.write_mix(docs, f"{tmp_path}/mix", shards=3)
    written = spark.read.parquet(f"{tmp_path}/mix")
    pieces = mixing.plan_mix(docs, shards=3)[1]
    of = lambda rows, shard: sorted((r[shard], r.doc_id) for r in rows.collect())
    assert of(written, "_shard") == of(pieces, "shard")


def test_folders_get_the_file_system_that_spark_uses(spark, tmp_path):
    assert shared_folder(spark, str(tmp_path), "x") == f"file:{tmp_path}"
