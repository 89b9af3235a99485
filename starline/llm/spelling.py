"""Spelling variants: words one edit apart, grouped under the form that most writers use.

Neighbours are found by walking tries, without comparing words in pairs. A trie here is a table
of edges (node, label, child), in which a node without branches is merged into its edge. The
words being looked up are states (word, what is left of it, node, edits). Joining the states with
the edges moves all of them one level down. An edge may match what is left exactly or, once, with
one inserted, deleted or replaced letter. A state that ends on a word after one edit has found a
neighbour.

Two words one edit apart are equal either in front of their middle or behind it. So each word
starts from its own middle node, in a trie of the words and in one of the reversed words. No state
ever passes the crowded nodes near the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import written
from starline.llm.words import lower_ascii

# Everything but A-Z, a-z and U+00C0 to U+00FF. Java matches this much faster than a negated class.
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\u00BF\u0100-\x{10FFFF}]+"
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5  # how much more frequent the form of a variant is at least


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the runs of letters in all texts, with A-Z in lower case."""
    words = docs.select(F.explode(F.split("text", NOT_LETTERS)).alias("word")).where(F.length("word") >= min_letters)
    as_written = words.groupBy("word").agg(F.count("*").alias("n"))
    return as_written.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of the texts.

    Words are runs of letters with A-Z in lower case, of at least ``min_letters`` letters (2 or
    more) and ``min_count`` occurrences (``n``). Words are near if one inserted, deleted or
    replaced letter turns one into the other; ``n_near`` counts a word's near words. ``form`` is
    the most frequent of them, the first in code-point order among equals, if it occurs at least
    ``times`` (2 or more) as often; else null. ``root`` follows the forms to the last one. Null and
    empty texts have no words. Columns other than text are ignored.
    """
    words = written(count_words(docs, min_letters, min_count), "words")
    near = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("form"))).alias("best")
    found = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rarity") >= times * F.col("n")
    forms = written(
        words.join(found, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rarity")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root), by following all forms at once, then those of the forms, and so on.

    Each step doubles the length of the chains followed. A form is always more frequent than its
    variants, so there are no cycles.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct ``words`` (word, n) that are one edit apart, in both directions."""
    # Few bytes of words make much work, so they are spread over all tasks whatever their size.
    words = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    both = words.select(F.col("word").alias("text"), F.lit(False).alias("reverse"), "n").unionByName(
        words.select(F.reverse("word").alias("text"), F.lit(True).alias("reverse"), "n")
    )
    edges = written(_trie(both), "trie")
    middle = F.floor(F.length("text") / 2).cast("int")
    states = both.select("text", "reverse", F.substring("text", middle + 1, F.length("text")).alias("rest"), _node(middle).alias("node"), F.lit(0).alias("edits"))
    pairs = []
    while True:
        states = written(_step(states, edges), "trie-states")
        pairs.append(states.where("near is not null").select("text", "reverse", "near", "near_n"))
        states = states.where("near is null").drop("letters", "near", "near_n")
        if states.isEmpty():
            break
    forward = lambda c: F.when(F.col("reverse"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    found = reduce(DataFrame.unionByName, pairs).select("reverse", forward("text").alias("word"), forward("near"), "near_n")
    found = found.where(~F.col("reverse") | ~F.startswith("near", F.expr("left(word, length(word) div 2)"))).drop("reverse")
    # Nodes are hashes; two that collide could only add pairs, which this removes.
    return found.where(F.levenshtein("word", "near", 1) == 1).distinct()


def _node(depth: Column) -> Column:
    """The trie node reached by the first letters of ``text``."""
    return F.xxhash64("reverse", F.substring("text", F.lit(1), depth))


def _letter(text: Column) -> Column:
    """The first letter as one bit of 64; no bit for an empty text."""
    return F.when(text == "", F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(text) % 64))


def _trie(words: DataFrame) -> DataFrame:
    """(node, label, child, letters, near, near_n): the edges below the middle of each text.

    Nodes are the places where texts branch or end, and those near the middle, from which texts of
    about that length start. An edge either leads on, and ``letters`` has the bits of those below
    its child, or ends the text ``near``, which occurs ``near_n`` times.
    """
    length = F.length("text")
    prefixes = words.select("*", F.explode(F.sequence(F.floor((length - 1) / 2).cast("int"), length)).alias("depth")).withColumn(
        "node", _node(F.col("depth"))
    )
    ends = F.col("depth") == length
    stops = ends | (F.col("depth") <= F.floor((length + 1) / 2))
    letters = F.bit_or(_letter(F.substring("text", F.col("depth") + 1, F.lit(1)))).alias("letters")
    nodes = prefixes.groupBy("node").agg(F.max(stops).alias("stops"), letters).where("stops or bit_count(letters) > 1")
    order = Window.partitionBy("reverse", "text").orderBy("depth")
    until = F.lead(F.struct("depth", "node", "letters")).over(order)
    last = F.col("until.depth") == length
    return (
        prefixes.join(nodes.select("node", "letters"), "node")
        .withColumn("until", until)
        .where("until is not null")
        .select(
            "node",
            F.substring("text", F.col("depth") + 1, F.col("until.depth") - F.col("depth")).alias("label"),
            F.col("until.node").alias("child"),
            F.when(last, 0).otherwise(F.col("until.letters")).alias("letters"),
            F.when(last, F.col("text")).alias("near"),
            F.when(last, F.col("n")).alias("near_n"),
        )
        .distinct()
    )


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one more edge, with the word found there if a state has ended."""
    rest, label, size = F.col("rest"), F.col("label"), F.length("label")
    start = lambda text, n: F.substring(text, F.lit(1), n)
    behind = lambda text, n: F.substring(text, n + 1, F.length(text))
    first_fits = F.substring(rest, 1, 1) == F.substring(label, 1, 1)

    def option(n: Column, edits: int, fits: Column) -> Column:
        """What is left if the label stands for the next ``n`` letters."""
        after = F.struct(behind(rest, n).alias("rest"), (F.col("edits") + edits).alias("edits"))
        return F.when((F.length(rest) >= n) & fits, after)

    def edited(n: Column, at_first: Column) -> Column:
        """One edit: at the first letter if those differ, and anywhere behind it if not."""
        return option(n, 1, at_first | (first_fits & (F.levenshtein(start(rest, n), label, 1) == 1)))

    options = F.array(
        option(size, 0, F.startswith(rest, label)),
        edited(size - 1, start(rest, size - 1) == behind(label, F.lit(1))),
        edited(size, ~first_fits & (F.substring(rest, F.lit(2), size - 1) == behind(label, F.lit(1)))),
        edited(size + 1, F.substring(rest, F.lit(2), size) == label),
    )
    kept = ["text", "reverse", F.col("child").alias("node"), "letters", "near", "near_n"]
    # States without an edit try every edge of their node, the others only those that begin right.
    free = states.where("edits = 0").join(edges, "node").select(*kept, F.inline(options)).where("edits is not null")
    first = lambda text: F.substring(text, 1, 1).alias("first")
    bound = states.where("edits = 1").withColumn("first", first("rest")).join(edges.withColumn("first", first("label")), ["node", "first"])
    exact = bound.where(F.startswith(rest, label)).select(*kept, behind(rest, size).alias("rest"), "edits")
    # With an edit made, what is left must go on below the node or have come to the end of a text.
    edited_once, ends = F.col("edits") == 1, F.col("near").isNotNull()
    return free.unionByName(exact).where(
        F.when(ends, edited_once & (rest == "")).otherwise(~edited_once | (F.col("letters").bitwiseAND(_letter(rest)) != 0))
    )
