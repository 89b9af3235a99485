"""Exact copies, Merkle proofs and spelling variants against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starline.llm.exact_copies import exact_copies
from starline.llm.groups import numbered
from starline.llm.manifest import check_records, folded, prove_records
from starline.llm.spelling import near_words, spelling_variants

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()

# Made up: blanks, nulls, repeated rows, a long text and one group with most of the rows.
TEXTS = [None, "", " \t\n", "a b", "ab", "a  b ", "AB", "é b", "é b", "x y " * 50_000, "xy" * 50_000, *["copy of a copy"] * 40]


@pytest.mark.parametrize("rows_per_filter", [1 << 28, 7])
def test_exact_copies(spark, rows_per_filter):
    rows = [(i * 3 % 53, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("x")).withColumn("a.b", F.lit(1))
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    expected = set()
    for i, _ in rows:
        group = [(-len(t or ""), k) for k, t in rows if bare[k] == bare[i]]
        expected.add((i, min(group)[1], len(group), min(group)[1] == i, sha(bare[i])))
    assert {tuple(r) for r in exact_copies(docs, rows_per_filter).collect()} == expected


def test_one_of_repeated_rows_stays_and_null_ids_come_last(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (7, "b"), (None, "c")], "doc_id long, text string")
    rows = exact_copies(docs).collect()
    assert sorted(r.kept for r in rows if r.doc_id == 1) == [False, True]
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id != 1} == {(None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True)}


def test_places_have_no_gaps(spark):
    rows = spark.createDataFrame([(i * 7 % 1000 // 2,) for i in range(1000)], "a long").repartition(5)
    placed = numbered(rows, "a").orderBy("place").collect()
    assert [(r.a, r.place) for r in placed] == [(i // 2, i) for i in range(1000)]


def tree(nodes):
    """Root and proofs of a list of digests."""
    proofs, cover = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for leaf in cover[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, cover = [sha(*(nodes[k] for k in run)) for run in runs], [sum((cover[k] for k in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 700, "b": 256, "ä": 257, "z": 1}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    leaves = [(g, k * 5, sha(str(g), str(k))) for g, n in sizes.items() for k in range(n)]
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([d for h, _, d in leaves if h == g]) for g in order}
    root, above = tree([subtrees[g][0] for g in order])
    random.Random(1).shuffle(leaves)
    rows = spark.createDataFrame(leaves, "g string, k long, d string").withColumn("tree", F.lit("kept"))
    found = prove_records(rows, "g", "k", "d").withColumn("folded", folded(F.col("d"), F.col("proof"))).collect()
    assert len(found) == len(leaves)
    for r in found:
        proof = subtrees[r.g][1][r.k // 5] + above[order.index(r.g)]
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == (subtrees[r.g][0], root, proof)
        assert (r.folded, r.tree) == (root, "kept")


def test_changed_and_lost_records_are_told_from_the_others(spark):
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, None if i == 4 else "t" * i) for i in range(10)], "id long, lang string, text string")
    now = F.when(F.col("id") != 7, F.struct("id", F.when(F.col("id") == 5, "other").otherwise(F.col("text")).alias("text")))
    records = rows.select("id", "lang", F.struct("id", "text").alias("stored"), now.alias("found"))
    checked = check_records(records, "lang", "id", "stored", "found").collect()
    assert {r.id for r in checked if not r.verified} == {5, 7}
    assert next(r.leaf for r in checked if r.id == 4) == sha("1:4-")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_near_words_are_all_found(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 7))) for _ in range(300)} | {"q" * 3000, "q" * 2999, "q" * 1500 + "r" + "q" * 1499}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert len(found) == len({(r.word, r.near) for r in found})
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_follow_their_forms_to_the_root(spark):
    # Made-up words: each is at least five times as frequent as the one before it.
    counts = Counter({"Colour": 6, "colours": 30, "colonrs": 150, "kolonrs": 5, "single": 9, "seldom": 4, "short": 90})
    docs = spark.createDataFrame([(f"{w}1{w}, " * n,) for w, n in counts.items()] + [(None,), ("",)], "text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "colour": ("colours", "colonrs", 12, 1, 60),
        "colours": ("colonrs", "colonrs", 60, 2, 300),
        "colonrs": (None, "colonrs", 300, 2, None),
        "kolonrs": ("colonrs", "colonrs", 10, 1, 300),
        "single": (None, "single", 18, 0, None),
        "seldom": (None, "seldom", 8, 0, None),
    }


@pytest.mark.parametrize("job", [exact_copies, spelling_variants, lambda d: prove_records(d, "doc_id", "doc_id", "text")])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).collect() == []
