"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Comparing all documents is out of the question, and so is listing all pairs in a group of
thousands of near copies. The join works in four steps, each of bounded memory per task:

1. *Points.* Each text becomes the set of hashes of its distinct shingles. The hashes fall
   into groups, and the numbers per group are the document's point. Equal sets collapse
   into one document.
2. *Cells.* Two sets of the asked similarity share one of their smallest hashes. Documents
   with such a hash in common form a cell.
3. *Count-vector tree.* Each cell indexes its points in an R-tree. The summed coordinate
   minima of two points bound the overlap of their sets from above, and those of a point and
   a node's corner bound it for the whole node. Documents that the bound can't tell apart
   form a candidate cluster.
4. *Verification.* The full sets of each candidate cluster meet, and exact overlaps decide.

Both clusterings grow breadth first and compare only what isn't connected yet, so a group of
near copies costs about one comparison per document instead of one per pair. Cells and
clusters above a fixed size are compared in pairs of blocks, each in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.llm.components import connected_components
from starline.llm.sorted_groups import sorted_groups
from starline.llm.storage import written
from starline.llm.words import coded_words, mixed, text_slices, word_hashes

WORDS = 5
PERCENT = 80
# Chance to miss a pair that is just as similar as asked, about that of two 64-bit hashes to collide.
MISS = 2e-17
CELL_BLOCK = 4096  # points in one block of a cell
SET_BLOCK = 4_000_000  # shingles in one block of a candidate cluster (32 MB)
FANOUT = 16


def smallest_hashes(percent: int) -> int:
    """Smallest hashes of a set that are enough to meet every set that is as similar.

    One side lacks each of the union's smallest hashes with a probability of 1 - percent / 100
    at most. At 80% these are 24 hashes, and at 50% they are 56.
    """
    return 1 if percent == 100 else math.ceil(math.log(MISS) / math.log(1 - percent / 100))


def near_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, exact: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer
    than ``words`` words is one shingle. Two documents link when they share at least
    ``percent`` (50 or more) of all their distinct shingles. ``component_id`` is the smallest
    doc_id reachable by links, itself included. Null, empty and blank texts have no shingles
    and link with nothing. Ids must not be null. Columns other than doc_id and text are ignored.
    Large sets meet by :func:`smallest_hashes`; with ``exact`` they meet by as many hashes as rule
    out any miss, which is a fifth of the set at 80%.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    points = written(texts.mapInArrow(_points(words, percent, None if exact else smallest_hashes(percent)), _POINT), "shingle-points")
    same = ["n", "sum1", "sum2"]
    classes = written(
        points.where("n > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("smallest", "counts"), "doc_id").alias("p"))
        .select("id", *same, "p.*"),
        "shingle-sets",
    )
    clusters = connected_components(_candidates(classes, percent))
    links = _verified(texts, classes, clusters, words, percent)
    component = connected_components(links)
    of_class = classes.join(component, F.col("id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    )
    return points.join(of_class, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


# --- points

_POINT = "doc_id long, n long, sum1 long, sum2 long, smallest array<long>, counts binary"


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    codes, bounds, distinct = coded_words(batch.column("text"))
    each = word_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    rolling = np.zeros(max(0, len(each) - words + 1), np.uint64)
    for k in range(words):
        rolling = mixed(rolling * odd + each[k : k + len(rolling)] + np.uint64(k + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            hashes = np.sort(rolling[a : b - words + 1])
            yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        elif b > a:
            one = np.zeros(1, np.uint64)
            for k in range(a, b):
                one = mixed(one * odd + each[k] + np.uint64(b - a))
            yield one
        else:
            yield np.zeros(0, np.uint64)


def _groups(n: int) -> int:
    """Groups into which a set's hashes fall: a power of two, 2 to 4 hashes in each."""
    return 1 << max(2, (n // 4).bit_length())


def _points(words: int, percent: int, most: int | None) -> Callable:
    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for s in _shingle_sets(part, words):
                    n = len(s)
                    prefix = n - -(-n * percent // 100) + 1 if n else 0
                    prefix = min(prefix, most or prefix)
                    groups = _groups(n)
                    counts = np.bincount((s >> np.uint64(20)).astype(np.int64) & (groups - 1), minlength=groups)
                    other = mixed(s + np.uint64(0x632BE59BD9B4E019))
                    rows.append((n, s.sum().view(np.int64), other.sum().view(np.int64), s[:prefix].view(np.int64), counts.astype(np.uint8).tobytes()))
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.int64())), pa.array(columns[4], pa.binary())],
                    names=["doc_id", "n", "sum1", "sum2", "smallest", "counts"],
                )

    return points


# --- candidates

def _block_pairs(key: Column, blocks: Column) -> Column:
    """The pairs of blocks (i <= j) in which a row's own block takes part."""
    own = F.pmod(F.xxhash64(key), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")),
    )


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all documents whose overlap the count vectors can't rule out."""
    postings = classes.select("id", F.explode("smallest").alias("hash"))
    cells = (
        postings.groupBy("hash")
        .agg(F.count("*").alias("n_cell"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .where("n_cell > 1")
        # copies share most of their small hashes: of cells with the same members one will do
        .groupBy("n_cell", "who")
        .agg(F.min("hash").alias("hash"))
        .select("hash", F.ceil(F.col("n_cell") / CELL_BLOCK).alias("blocks"))
    )
    keys = ["hash", "i", "j"]
    members = (
        postings.join(cells, "hash")
        .select("hash", "id", F.explode(_block_pairs(F.col("id"), F.col("blocks"))).alias("p"))
        .join(classes.select("id", "n", "counts"), "id")
        .select("hash", "p.i", "p.j", "id", "n", "counts")
    )

    def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if group.num_rows > 1:
                yield from _cell_edges(group, percent)

    return written(
        members.repartition(*keys).sortWithinPartitions(*keys, "n", "id").mapInArrow(clusters, "a long, b long"),
        "shingle-candidates",
    )


def _cell_edges(cell: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate edges of a cell, found separately for each fineness of the count vectors.

    Vectors of one fineness meet each other and, folded, the smallest sets of the next one.
    A larger set can't be as similar as asked.
    """
    ids, sizes = cell.column("id").to_numpy(), cell.column("n").to_numpy()
    counts = [np.frombuffer(x, np.uint8) for x in cell.column("counts").to_pylist()]
    groups = np.array([len(c) for c in counts])
    for g in np.unique(groups):
        own = groups == g
        among = np.flatnonzero(own | ((groups == 2 * g) & (sizes * percent <= sizes[own].max() * 100)))
        if len(among) < 2:
            continue
        tree = CountTree([counts[k] for k in among], sizes[among], own[among], percent)
        left, right = _spanning_edges(len(among), tree.near)
        if left:
            yield pa.record_batch([ids[among[left]], ids[among[right]]], names=["a", "b"])


class CountTree:
    """R-tree over count vectors, packed level by level.

    A node keeps the largest count of each group below it and its smallest set. No set below
    it overlaps a query in more than the summed minima of their counts.
    """

    def __init__(self, counts: list[np.ndarray], sizes: np.ndarray, own: np.ndarray, percent: int) -> None:
        groups = min(map(len, counts))  # finer vectors fold onto the coarsest: groups are low bits
        points = np.stack([c if len(c) == groups else c.reshape(-1, groups).sum(axis=0, dtype=np.uint8) for c in counts])
        # Neighbours in the leaves are alike in size and in their first groups.
        self.order = np.lexsort((*points[:, :4].T, sizes * 16 // max(1, sizes.max())))
        self.points, self.sizes, self.own, self.percent = points, sizes, own, percent
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            high, low = self.levels[-1]
            starts = np.arange(0, len(high), FANOUT)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def near(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Of the points marked in ``wanted``, those that may be as similar to point i as asked.

        Two points that aren't ``own`` are left to the tree of their own fineness.
        """
        if not self.own[i]:
            wanted = wanted & self.own
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[depth]
            if depth == 0:
                at = at[wanted[self.order[at]]]
                at = at[low[at] * self.percent <= self.sizes[i] * 100]
            bound = np.minimum(high[at], self.points[i]).sum(axis=1, dtype=np.int64)
            at = at[bound * (100 + self.percent) >= self.percent * (self.sizes[i] + low[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def _spanning_edges(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Edges that connect what ``near`` links, found breadth first.

    ``near(i, wanted)`` returns the partners of i among the marked points. Only points that no
    cluster has reached are asked for, and a point needs no look when none are left.
    """
    left, right = [], []
    free = np.ones(n, dtype=bool)
    rest = n
    for seed in range(n):
        if not free[seed]:
            continue
        free[seed] = False
        rest -= 1
        queue = [seed]
        while queue and rest:
            found = near(queue.pop(), free)
            free[found] = False
            rest -= len(found)
            queue.extend(found.tolist())
            left.extend(found.tolist())
            right.extend([seed] * len(found))
    return left, right


# --- verification

def _verified(texts: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all documents whose full sets are as similar as asked."""
    members = classes.select("id", "n").join(clusters, F.col("id") == F.col("node")).select("id", "n", "component")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / SET_BLOCK).alias("blocks"))
    keys = ["component", "i", "j"]
    wanted = members.join(blocks, "component").select("id", "component", "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                packed = pa.array([s.tobytes() for s in _shingle_sets(part, words)], pa.binary())
                yield part.drop_columns(["text"]).append_column("hashes", packed)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if group.num_rows > 1:
                ids = group.column("id").to_numpy()
                left, right = _exact_edges([np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()], percent)
                yield pa.record_batch([ids[left], ids[right]], names=["a", "b"])

    chosen = (
        texts.join(wanted, F.col("doc_id") == F.col("id"))
        .select("id", "component", "blocks", "text")
        .mapInArrow(sets, "id long, component long, blocks long, hashes binary")
        .select("id", "component", F.explode(_block_pairs(F.col("id"), F.col("blocks"))).alias("p"), "hashes")
        .select("id", "component", "p.i", "p.j", "hashes")
    )
    return written(
        chosen.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(links, "a long, b long"), "shingle-links"
    )


def _exact_edges(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in sets])

    def near(i: int, wanted: np.ndarray) -> np.ndarray:
        fits = (sizes * percent <= sizes[i] * 100) & (sizes[i] * percent <= sizes * 100)
        others = np.flatnonzero(wanted & fits)
        if not len(others):
            return others
        own = sets[i]
        rows = np.concatenate([sets[k] for k in others])
        shared = own[np.minimum(np.searchsorted(own, rows), len(own) - 1)] == rows
        overlap = np.add.reduceat(shared.astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        return others[overlap * (100 + percent) >= percent * (sizes[i] + sizes[others])]

    left, right = _spanning_edges(len(sets), near)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
