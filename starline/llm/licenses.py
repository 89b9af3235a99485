"""License notices in texts, found by diagonal voting.

A notice in a text is a stretch of words that a license template has too. If word i of the
text and word j of the template begin the same k words, the pair votes for the diagonal i - j.
A copied notice puts all its votes on one diagonal, or on neighbouring ones where a word was
added or left out. Votes are gathered by text, template and diagonal, and neighbours are merged.
A span counts when enough of its template's grams stand in it, each once and in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.words import plain_words

K = 2  # words in one gram; the shortest template has two
SLIP = 3  # diagonals this close belong to the same notice
MIN_SHARE = 0.8  # of a template's grams that must stand in a span
LONG = 5  # grams from which on a template may have one changed word, which costs K grams

# (label, exact, words). Exact templates are phrases that name a license; the others are
# passages of its notice, which may be quoted with small changes.
TEMPLATES = [
    ("mit", True, "mit license"),
    ("apache", True, "apache license"),
    ("gpl", True, "general public license"),
    ("apache", False, "licensed under the apache license version 2 0"),
    ("mit", False, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", False, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", False, "this source code form is subject to the terms of the mozilla public license"),
    ("cc", False, "this work is licensed under a creative commons attribution"),
    ("cc", False, "creative commons attribution"),
    ("cc", False, "creative commons license"),
    ("cc", False, "creative commons licence"),
    ("cc", False, "creative commons zero"),
    ("cc", False, "creative commons public domain"),
    ("cc", False, "creativecommons org licenses"),
    ("cc", False, "creativecommons org publicdomain"),
    ("cc", False, "under cc by"),
    ("cc", False, "under cc0"),
    ("cc", False, "cc0 1 0"),
    *(("cc", False, f"cc by {more}") for more in ("sa", "nc", "nd", "1 0", "2 0", "2 5", "3 0", "4 0")),
    ("unlicense", False, "this is free and unencumbered software released into the public domain"),
    ("proprietary", False, "all rights reserved"),
]


def _gram(words: Column, i: Column) -> Column:
    return F.xxhash64(*(F.get(words, i + k) for k in range(K)))


def _template_grams(docs: DataFrame) -> DataFrame:
    """One row per gram of the fixed templates: a few hundred rows."""
    schema = "template int, label string, exact boolean, words string"
    rows = [(n, *t) for n, t in enumerate(TEMPLATES)]
    words = docs.sparkSession.createDataFrame(rows, schema).withColumn("words", F.split("words", " "))
    at = F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - K), lambda i: _gram(F.col("words"), i)))
    return words.select("template", "label", "exact", (F.size("words") - K + 1).alias("n_grams"), at.alias("j", "gram"))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, template, label, exact, start, votes, score): one row per notice.

    ``start`` is the word at which the notice begins, counted from 0, ``votes`` counts the
    template's grams found there in order, and ``score`` is their share. Texts without a notice, empty and null ones have no
    row. Rows of one id count as one text.
    """
    words = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    grams = words.where(F.size("words") >= K).select(
        "id",
        F.posexplode(
            F.transform(
                F.arrays_zip(*(F.slice("words", k + 1, F.size("words") - K + 1).alias(f"w{k}") for k in range(K))),
                lambda g: F.xxhash64(*(g[f"w{k}"] for k in range(K))),
            )
        ).alias("i", "gram"),
    )
    votes = (
        grams.join(F.broadcast(_template_grams(docs)), "gram")
        .groupBy("id", "template", "label", "exact", "n_grams", (F.col("i") - F.col("j")).alias("diagonal"))
        .agg(F.collect_set("j").alias("js"))
    )
    # Neighbouring diagonals are one notice. An exact phrase allows no slip.
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    new = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SLIP), F.lit(True))
    # By place in the text; of a repeated gram's places in the template the last comes first.
    pairs = F.transform("js", lambda j: F.struct((F.col("diagonal") + j).alias("i"), (-j).alias("back")))
    needed = F.when(F.col("n_grams") >= LONG, F.least(F.lit(MIN_SHARE) * F.col("n_grams"), F.col("n_grams") - K)).otherwise(F.col("n_grams"))
    return (
        votes.withColumn("notice", F.sum(new.cast("int")).over(order))
        .groupBy("id", "template", "label", "exact", "n_grams", "notice")
        .agg(F.greatest(F.min("diagonal"), F.lit(0)).alias("start"), F.array_sort(F.flatten(F.collect_list(pairs))).alias("pairs"))
        .withColumn("needed", F.when(F.col("exact"), F.col("n_grams")).otherwise(needed))
        .where(F.size("pairs") >= F.col("needed"))
        .withColumn("votes", _in_order(F.col("pairs"), F.col("n_grams")))
        .where("votes >= needed")
        .select("id", "template", "label", "exact", "start", "votes", (F.col("votes") / F.col("n_grams")).alias("score"))
    )


def _in_order(pairs: Column, n_grams: Column) -> Column:
    """The most grams of a template that follow each other in the text as they do there.

    Holds the longest such run up to each gram of the template while going through the text.
    """

    def add(longest: Column, pair: Column) -> Column:
        j = -pair["back"]
        upto = F.coalesce(F.array_max(F.slice(longest, F.lit(1), j)), F.lit(0)) + 1
        return F.transform(longest, lambda n, k: F.when(k == j, F.greatest(n, upto)).otherwise(n))

    return F.aggregate(pairs, F.array_repeat(F.lit(0), n_grams), add, F.array_max)
