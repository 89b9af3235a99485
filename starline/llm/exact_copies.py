"""Exact copies of texts, found by two passes over a Bloom filter.

Most texts of a corpus occur once, and nothing has to be grouped or moved to know that. So the
texts are reduced to digests where they are read, and two passes over the digests' hashes tell
which of them may be repeated:

1. Each row hits two bits of a Bloom filter. The filter keeps the bits that were hit more than
   once, so both bits of a repeated hash are in it.
2. Each row looks up its bits. A row that misses one is unique and passes straight through.

Only the remaining digests are shuffled and grouped, and their full SHA-256 decides. A false
hit costs a little work and never changes the result. Texts themselves are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.llm.groups import join_groups
from starline.llm.storage import written

SPACES = " \t\n\x0b\f\r"
BITS_PER_ROW = 8  # lets about one unique row in twenty through to the grouping
BLOCK_BITS = 32_768  # what one bitmap of Spark's bitmap functions holds
# Rows that share one filter, which bounds its size to 256 MB. More rows than that are taken in
# rounds by ranges of their hash, each with a filter of its own.
ROWS_PER_FILTER = 1 << 28


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; empty for a null text."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def exact_copies(docs: DataFrame, rows_per_filter: int = ROWS_PER_FILTER) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical without their ASCII white space; null, empty and
    blank texts equal each other. Of equal texts the row with the longest original text stays,
    then that with the smallest id, a null id last. Of rows that repeat both id and text, one
    stays. ``text_sha256`` is the digest of the text without white space. Columns other than
    doc_id and text are ignored, and an empty table gives an empty result.
    """
    digest = F.sha2(without_spaces(F.col("text")), 256)
    digests = written(
        docs.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            F.unhex(digest).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("hash", F.xxhash64("digest")),
        "text-digests",
    )
    n_rows = digests.count()
    rounds = max(1, -(-n_rows // rows_per_filter))
    tested = reduce(
        DataFrame.unionByName,
        (
            _tested(digests.where(F.pmod("hash", F.lit(rounds)) == k), -(-n_rows // rounds))
            for k in range(rounds)
        ),
    )
    alone = tested.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return alone.unionByName(_grouped(tested.where("repeated"), n_rows)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def _tested(digests: DataFrame, n_rows: int) -> DataFrame:
    """The digests with ``repeated``: whether another row may have the same hash."""
    blocks = max(1, -(-n_rows * BITS_PER_ROW // BLOCK_BITS))
    bit = lambda seed: F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(BLOCK_BITS)).cast("int")
    placed = digests.withColumn("block", F.pmod(F.xxhash64("hash"), F.lit(blocks)).cast("int"))
    seen_twice = (
        placed.select("block", F.explode(F.array(bit(1), bit(2))).alias("bit"))
        .groupBy("block", "bit")
        .agg(F.count("*").alias("hits"))
        .where("hits > 1")
        .repartition("block")  # so that each bitmap is made in one place, not in parts
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = lambda b: F.conv(F.hex(F.substring("bits", F.shiftright(b, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = lambda b: F.getbit(byte(b), b.bitwiseAND(7)) == 1
    return written(
        placed.join(F.broadcast(seen_twice), "block", "left")
        .withColumn("repeated", F.coalesce(is_set(bit(1)) & is_set(bit(2)), F.lit(False)))
        .drop("block", "bits"),
        "tested-digests",
    )


def _grouped(digests: DataFrame, n_rows: int) -> DataFrame:
    """Each digest's group and the row that stays."""
    first = F.min(F.struct((-F.col("length")).alias("shortness"), F.isnull("doc_id").alias("no_id"), "doc_id", "row"))
    groups = written(
        digests.groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first")).select(
            "digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")
        ),
        "text-groups",
    )
    return join_groups(digests, groups, "digest", "group_size", n_rows).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )
