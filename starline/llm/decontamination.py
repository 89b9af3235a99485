"""Benchmark passages inside training texts, found with a positional inverted index.

The index holds where each term of the test items stands in the training texts. A passage can
only occur where its rarest term does, so only the postings of that term are read for it.
Shifted by the term's place in the passage they give the places where it may begin, and the
words of the text there decide. The same lists, compared with each other instead of with the
text, give looser proximity matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import discard, written
from starline.llm.words import plain_words

WINDOW = 10
STRETCH = 16  # words of an item that are looked for together in near matches
TERMS = 6  # rarest terms of a stretch that vote for a place
VOTES = 4  # of them that must agree
SLACK = 5  # offsets that differ by less agree


def _item_windows(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(item_id, length, code, anchor, term): every window of every item, with its rarest term.

    ``code`` is a hash of the window's words and ``anchor`` the place of the term in it.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("uses"))
    by_item = (
        items.select("item_id", F.posexplode("words").alias("at", "word"))
        .withColumn("term", F.xxhash64("word"))
        .join(frequency, "term", "left")
        .groupBy("item_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses"), "term", "word"))).alias("w"))
        .withColumn("length", F.least(F.lit(window), F.size("w")))
        # Each window gets only its own words, so a long item costs no more than its windows.
        .select("item_id", "length", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("w") - F.col("length")), lambda first: F.slice("w", first + 1, F.col("length"))
        )).alias("words"))
    )
    words = F.col("words")
    rarest = F.array_min(F.transform(words, lambda x: F.struct(x["uses"], x["at"], x["term"])))
    return (
        by_item.withColumn("rarest", rarest)
        .where("rarest.uses > 0")
        .select(
            "item_id",
            "length",
            F.xxhash64(F.transform(words, lambda x: x["word"])).alias("code"),
            (F.col("rarest.at") - words[0]["at"]).alias("anchor"),
            F.col("rarest.term").alias("term"),
        )
    )


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(term, doc_id, at): all places in ``docs`` of the terms that ``items`` use.

    Both have an array ``words``. The index is written to the shared folder; terms are hashes.
    """
    terms = items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    places = docs.select("doc_id", F.posexplode("words").alias("at", "word"))
    return written(places.select(F.xxhash64("word").alias("term"), "doc_id", "at").join(terms, "term"), "postings")


def with_words(rows: DataFrame, *others: str) -> DataFrame:
    """The plain words of each text, beside other columns."""
    return rows.select(*others, plain_words(F.col("text")).alias("words"))


def _items(benchmark: DataFrame) -> DataFrame:
    """(item_id, words) of items with words. Those that share an id stay apart by their text."""
    return (
        with_words(benchmark, "item_id")
        .where(F.size("words") > 0)
        .select(F.struct("item_id", F.xxhash64("words").alias("text")).alias("item_id"), "words")
        .distinct()
    )


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: bool = False) -> DataFrame:
    """(doc_id, n_words, n_hit, items): one row per row of ``docs``.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not
    none, is one window. ``n_hit`` counts the words of the text that lie inside any occurrence
    of a window, and ``items`` lists the distinct ids of the items that occur, as sorted text.
    Null and blank texts have no words and match nothing. A doc_id must not repeat; items that
    share an id count as one. Columns other than the id and ``text`` are ignored. With ``near``,
    ``near_items`` lists the items that :func:`proximity_matches` finds, from the same index.
    """
    words = with_words(docs, "doc_id")
    items = _items(benchmark)
    index = build_index(words, items)
    windows = written(_item_windows(items, index, window), "item-windows")
    places = windows.select("term", "anchor", "length", "code").distinct()
    candidates = (
        index.join(places, "term")
        .where("at >= anchor")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("anchor")).alias("start"), "length", "code")).alias("c"))
    )
    same = lambda c: F.xxhash64(F.slice("words", c["start"] + 1, c["length"])) == c["code"]
    # The text travels to its candidates, not its words: it packs better.
    found = (
        with_words(docs.select("doc_id", "text").join(candidates, "doc_id", "left"), "doc_id", "c")
        .select("doc_id", F.size("words").alias("n_words"), F.array_sort(F.filter("c", same)).alias("found"))
    )
    found = written(found.select("doc_id", "n_words", _covered("found").alias("n_hit"), F.col("found.code").alias("codes")), "phrases")
    if near:
        close = _near_places(index, items).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_items"))
        close = written(close, "near-passages")
    discard(index)
    of_item = windows.select("code", F.col("item_id.item_id").cast("string").alias("item")).distinct()
    items_found = (
        found.select("doc_id", F.explode(F.array_distinct("codes")).alias("code"))
        .join(of_item, "code")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    lists = ["items"]
    matches = found.join(items_found, "doc_id", "left")
    if near:
        lists.append("near_items")
        matches = matches.join(close, "doc_id", "left")
    return matches.select("doc_id", "n_words", "n_hit", *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists))


def _covered(spans: str):
    """Number of words inside the union of sorted spans (start, length)."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen, s):
        end = F.greatest(seen["end"], (s["start"] + s["length"]).cast("long"))
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], s["start"].cast("long"))).alias("n"))

    return F.coalesce(F.aggregate(spans, zero, add, lambda seen: seen["n"]), F.lit(0).cast("long"))


def proximity_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start): places where rare terms of an item stand nearly as in the item.

    An item is cut into stretches of STRETCH words or more, so that a copied part of it is found
    too. The TERMS rarest distinct terms of a stretch vote, leaving out those that no text has.
    VOTES of them must occur with offsets that differ by less than SLACK words from those in
    the item, so a passage with some words added, dropped or changed is still found. ``start``
    is where the item would begin. Stretches with fewer such terms match nothing. Null and
    blank texts and items are ignored.
    """
    items = _items(benchmark)
    return _near_places(build_index(with_words(docs, "doc_id"), items), items)


def _near_places(index: DataFrame, items: DataFrame) -> DataFrame:
    uses = index.groupBy("term").agg(F.count("*").alias("uses"))
    last = F.greatest(F.floor(F.col("n") / STRETCH), F.lit(1)) - 1  # takes what remains of the item
    rare = (
        items.select("item_id", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
        .groupBy("item_id", F.least(F.floor(F.col("place") / STRETCH), last).alias("stretch"), F.xxhash64("word").alias("term"))
        .agg(F.min("place").alias("place"))
        .join(uses, "term")
        .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "stretch").orderBy("uses", "term")))
        .where(F.col("rank") <= TERMS)
    )
    diagonal = F.col("at") - F.col("place")
    # Overlapping buckets of twice the slack: offsets within the slack share at least one.
    bucket = F.floor(diagonal / SLACK)
    votes = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("rank"))))
    return (
        index.join(written(rare, "rare-terms").drop("uses"), "term")
        .select("doc_id", "item_id", "stretch", "rank", diagonal.alias("start"), F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
        .groupBy("doc_id", "item_id", "stretch", "bucket")
        .agg(votes.alias("votes"), F.min("start").alias("start"))
        .where(F.col("votes") >= VOTES)
        .select("doc_id", F.col("item_id.item_id").alias("item_id"), F.greatest("start", F.lit(0)).alias("start"))
        .distinct()
    )
