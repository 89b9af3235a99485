"""Similarity joins against comparing everything with everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starline.llm.components import connected_components
from starline.llm.ngram_join import CountTree, near_texts
from starline.llm.vector_join import near_vectors


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def made_up_texts():
    """Random word salad with chains of edited copies, repeats and odd texts, made up for the test."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcde", k=3))
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three four", "É é K", "x " * 300]
    for _ in range(12):
        words = [word() for _ in range(draw.choice([5, 9, 40, 200]))]
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[draw.randrange(len(words))] = word().upper()
    return texts


def shingles(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_texts_finds_every_link(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("x"))
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(
        list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and bool(sets[a]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts(docs).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_near_texts_of_an_empty_table(spark):
    assert near_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_count_tree_returns_all_that_the_bound_allows():
    draw = np.random.default_rng(1)
    counts = draw.poisson(2, (200, 32)).astype(np.uint8)
    counts[100:] = counts[:100]  # near copies
    sizes = counts.sum(axis=1).astype(np.int64)
    tree = CountTree(list(counts), sizes, np.ones(200, bool), 80)
    for i in range(0, 200, 17):
        bound = np.minimum(counts, counts[i]).sum(axis=1)
        fits = (bound * 180 >= 80 * (sizes + sizes[i])) & (sizes * 80 <= sizes[i] * 100)
        assert sorted(tree.near(i, np.ones(200, bool))) == np.flatnonzero(fits).tolist()


@pytest.mark.parametrize("threshold", [0.93, 0.3])
def test_near_vectors_counts_every_link(spark, threshold):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(60, 4)).round(3)
    x[30:45] = x[0]  # a hot vector
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 4, [nan, 1.0, 0.0, 0.0], [inf, 1.0, 0.0, 0.0], [None, 1.0, 0.0, 0.0], [1.0, 0.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, x[0].tolist(), None), (201, [1e300, 0.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: (np.array(v) / np.linalg.norm(np.array(v) / np.abs(v).max()) / np.abs(v).max(), k) for i, v, k in rows
            if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        return a in good and b in good and good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0]) and (
            float(good[a][0] @ good[b][0]) >= threshold)

    ids = [r[0] for r in rows]
    component = smallest_reachable(ids, linked)
    expected = {i: (sum(linked(i, j) for j in ids if j != i), component[i], component[i] == i) for i in ids}
    assert {r.vec_id: tuple(r)[1:] for r in near_vectors(table, threshold).collect()} == expected


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, k) for k in range(51, 60)] + [(7, 7), (70, 70), (3, 2)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(i, 50) for i in range(50, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
