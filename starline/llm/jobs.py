"""Corpus jobs: each applies one operator to a whole table of a source folder.

All take (spark, folder) and return a lazy DataFrame with one row per row of the table. They
add ids, counts and digests to what the operator finds, so two runs can be compared without
moving any text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm import decontamination, exact_copies, licenses, mixing, ngram_join, personal_data, sharding, token_files, toxicity, vector_join, warc
from starline.llm.words import plain_words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as its record in the WARC archives says, after writing and rereading them."""
    records = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")), payloads=False)
    number = lambda uri: F.regexp_extract(uri, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target.

    ``pieces`` lists the shard, random place there and words of each piece taken.
    """
    sized, pieces = mixing.plan_mix(_table(spark, folder, "documents"))
    piece = F.concat_ws(":", "shard", "place", "n_words")  # a document has a few at most
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.array_join(F.array_sort(F.collect_list(piece)), ",").alias("pieces"))
    return sized.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of each embedding, within its label."""
    return vector_join.near_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the component of near copies it belongs to."""
    return ngram_join.near_texts(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    kinds = ("email", "ip", "card", "phone")
    of = lambda *wanted: F.filter("pii", lambda s: s["kind"].isin(*wanted))
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(personal_data.span_list(of(*kinds)), 256).alias("base_sha256"),
        personal_data.span_list(F.col("pii")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document and its place there; shards hold nearly equal bytes."""
    docs = _table(spark, folder, "documents")
    return sharding.shard_rows(docs, sharding.build_slot_map(docs)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read from the token files."""
    docs = _table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, token_files.vocabulary()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a classifier that never saw the held-out fifth's labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), model)
    score = F.col("toxicity")
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxic_text"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and the items."""
    found = decontamination.phrase_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), near=True)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases of each document: how many, where, of which licenses, and how sure."""
    docs = _table(spark, folder, "documents")
    base = F.col("exact")
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = licenses.license_spans(docs).groupBy("id").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("score").alias("score"),
    )
    sized = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def exact_text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for each document, among texts equal but for their white space."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))
