"""Mixing sources to target weights.

Each source has a target number of words. The mix cuts it into blocks and deals the blocks to
output shards with a splitting tree: half of the shards get half of the blocks, with the
source counts drawn from a multivariate hypergeometric distribution, and so on down to single
shards. The counts add up exactly, so every source meets its target, while each shard is a
fair draw. The texts of a source lie in random order along a line of words, and each shard
takes disjoint stretches of it. A source with a target above its size is gone through again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import written
from starline.llm.words import spaced_words

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix, as a share of all words
MAX_REPEAT = 2  # times that a source is gone through at most
SHARDS = 64
BLOCKS = 200_000  # in the whole mix; their size follows from it
SOURCES_A_GROUP = 4096
DOCS_A_BUCKET = 4096
FILES_A_SHARD = 16
SEED = 17


def split_blocks(blocks: np.ndarray, shards: int, seed: int | Sequence[int] = SEED, totals: np.ndarray | None = None) -> np.ndarray:
    """Blocks of each source for each shard, as a matrix (shards, sources) of exact quotas.

    ``totals`` are the blocks that each shard gets in all, by default equal but for one.
    """
    draw = np.random.default_rng(seed)
    blocks = np.asarray(blocks, dtype=np.int64)
    if totals is None:
        totals = np.diff(int(blocks.sum()) * np.arange(shards + 1) // shards)
    quotas = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(counts: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            quotas[first] = counts
            return
        middle = (first + last) // 2
        wanted = int(totals[first:middle].sum())
        left = draw.multivariate_hypergeometric(counts, wanted, method="marginals") if len(counts) else counts
        split(left, first, middle)
        split(counts - left, middle, last)

    split(blocks, 0, shards)
    return quotas


def _ranked_sources(sized: DataFrame) -> DataFrame:
    """Each source with its words, its documents and its rank by name, null last.

    Ranks are counted within ranges of names, and ranges are then added up, so that no task orders all sources.
    """
    by_name = F.col("source").asc_nulls_last()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    ranges = written(sources.repartitionByRange(by_name).withColumn("range", F.spark_partition_id()), "source-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    return written(ranges.join(starts, "range").select("source", "source_size", "docs", rank.alias("rank")), "ranked-sources")


def _words_a_weight(sources: DataFrame, total: float) -> float:
    """Words for each unit of ``weight`` if the mix has ``total`` words and no source more than its ``limit``.

    What a full source can't take is shared out again among the others, by weight.
    """
    words, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(words) > F.col("limit")
        taken, open_weight, now_full = sources.agg(
            F.sum(F.when(is_full, F.col("limit"))), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)
        ).first()
        if not open_weight:
            return math.inf
        if now_full == full:
            return words
        words, full = (total - (taken or 0.0)) / open_weight, now_full


def _plan_sources(sources: DataFrame, weights: Sequence[float], share: float, most: float, shards: int, seed: int, total: int) -> DataFrame:
    """Each source's target, and where each shard's stretch ends on the source's line of words.

    The splitting tree first deals the blocks of whole groups of sources to the shards. Then each
    group deals its own, given those totals, which is the same draw as one tree over all sources.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
    target = F.least("limit", F.col("weight") * F.lit(_words_a_weight(sources, share * total)))
    block = max(1, int(min(share, most) * total) // BLOCKS)
    planned = (
        sources.withColumn("target", target)
        .withColumn("words", F.rint("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("words") / block))
        .withColumn("group", F.floor(F.col("rank") / SOURCES_A_GROUP))
    )
    groups = planned.groupBy("group").agg(F.sum("blocks").alias("blocks")).orderBy("group").collect()  # a row for thousands of sources
    totals = split_blocks(np.array([g["blocks"] for g in groups], dtype=np.int64), shards, seed)
    dealt = sources.sparkSession.createDataFrame(
        [(g["group"], row) for g, row in zip(groups, totals.T.tolist(), strict=True)], "group long, totals array<long>"
    )

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        quotas = split_blocks(rows["blocks"].to_numpy(), shards, [seed, int(rows["group"].iloc[0])], np.asarray(rows["totals"].iloc[0]))
        ends = np.minimum(np.cumsum(quotas, axis=0) * block, rows["words"].to_numpy())
        return rows[["name", "source_size", "target", "words"]].assign(ends=list(ends.T))

    columns = planned.select(F.col("source").alias("name"), "source_size", "target", "words", "blocks", "rank", "group")
    return written(
        columns.join(dealt, "group").groupBy("group").applyInPandas(deal, "name string, source_size long, target double, words long, ends array<long>"),
        "source-plan",
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MAX_REPEAT,
    shards: int = SHARDS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces of them that the mix takes.

    Words are runs of anything but ASCII white space. Sources take the ``weights`` in turn, in
    order of their names by code point, null last. The first table has doc_id, size,
    source_size and target for every row of ``docs``. The second has doc_id, shard, from_word,
    n_words, size and place (a random order within the shard) for every piece: mostly whole
    documents, cut only where a shard's stretch or the target ends. Reruns give the same mix.
    Null and blank texts have size 0 and are never taken. A doc_id must not repeat. There may be
    any number of sources.
    """
    sized = written(
        docs.select("doc_id", "source", F.size(spaced_words(F.col("text"))).cast("long").alias("size")), "document-sizes"
    )
    sources = _ranked_sources(sized)
    total, count = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("docs"), F.lit(0))).first()
    plan = _plan_sources(sources, weights, share, most, shards, seed, total)
    buckets = max(1, -(-count // DOCS_A_BUCKET))
    # Spark broadcasts the plan while its files are small, and splits a hot source otherwise.
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = _on_line(rows.where("size > 0"), buckets, seed)
    return rows.select("doc_id", "size", "source_size", "target"), _pieces(placed, seed)


def _on_line(rows: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Adds ``start``: where a document begins on its source's line of words, in random order.

    Sums run within buckets of a few thousand documents and then over the buckets, so no task
    orders a whole source.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = rows.withColumn("key", key).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = (
        keyed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("n"))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.withColumn("upto", F.sum("size").over(inside))
        .join(bucket_starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
    )


def _pieces(placed: DataFrame, seed: int) -> DataFrame:
    """The stretches of each document that lie before the end of its source's target, by shard."""
    rounds = F.ceil(F.col("words") / F.col("source_size"))
    shard_at = lambda word: F.size(F.filter("ends", lambda end: end <= word))
    return (
        placed.where("words > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), rounds - 1)))
        .withColumn("low", F.col("round") * F.col("source_size") + F.col("start"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("words")))
        .where("low < high")
        .withColumn("shard", F.explode(F.sequence(shard_at(F.col("low")), shard_at(F.col("high") - 1))))
        .withColumn("a", F.greatest("low", F.coalesce(F.get("ends", F.col("shard") - 1), F.lit(0))))
        .withColumn("b", F.least("high", F.get("ends", "shard")))
        .where("a < b")
        .select(
            "doc_id",
            "shard",
            (F.col("a") - F.col("low")).alias("from_word"),
            (F.col("b") - F.col("a")).alias("n_words"),
            "size",
            F.xxhash64(F.lit(seed), "doc_id", "round", "shard").alias("place"),
        )
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each piece, with its text cut where the piece is.

    Takes the options of :func:`plan_mix`. ``n_chars`` is set to the new length where the
    column exists; all other columns stay. Documents that the mix takes twice come twice.
    """
    return _cut(docs, plan_mix(docs, **options)[1]).select("doc.*")


def write_mix(docs: DataFrame, folder: str, **options) -> None:
    """Writes the mix as Parquet, a folder for each shard, with the texts of a file in random order."""
    pieces = plan_mix(docs, **options)[1]
    texts = _cut(docs, pieces).select("shard", "place", "doc")
    texts.repartition("shard", F.pmod("place", F.lit(FILES_A_SHARD))).sortWithinPartitions("shard", "place").select(
        F.col("shard").alias("_shard"), "doc.*"
    ).write.partitionBy("_shard").parquet(folder)


def _cut(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces with ``doc``: their row of ``docs``, its text cut where the piece is."""
    part = F.array_join(F.slice(spaced_words(F.col("doc.text")), F.col("from_word").cast("int") + 1, F.col("n_words").cast("int")), " ")
    whole = F.col("n_words") == F.col("size")
    doc = F.col("doc").withField("text", F.when(whole, F.col("doc.text")).otherwise(part))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(whole, F.col("doc.n_chars")).otherwise(F.length(part).cast(docs.schema["n_chars"].dataType)))
    return docs.select("doc_id", F.struct("*").alias("doc")).join(pieces, "doc_id").withColumn("doc", doc)
