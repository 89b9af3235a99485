"""Toxic texts, found by a small convolutional classifier.

Words hash into a table of embeddings. Filters over one, two and three neighbouring words each
keep their strongest response in the text, and a logistic layer weighs those. Training takes all
labelled texts: Spark's tasks each train on a part of them, and after every round go on from what
all learned together. Scoring runs in tasks too. Each multiplies embeddings and filters out once, so a filter's response to a
position is a sum of one table row per word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starline.llm.storage import written
from starline.llm.words import coded_words, text_slices, word_hashes

BUCKETS = 1 << 16
DIM = 8
WIDTHS = (1, 2, 3)
STEM = 4  # first letters of a word that have an embedding of their own
FILTERS = 8  # of each width
TRAINER_ROWS = 4000  # from so many labelled texts on, a further task trains
TRAINERS = 16  # tasks that train at most
STEPS = 24_000  # texts looked at in training, if 2 to 30 rounds over all of them allow it
BATCH = 32
RATE = 0.1
SEED = 5
EDGES = ".,;:!?\"'()[]{}<>*#$%&"
PIECES = 16  # in which tasks hand on what they learned
LEAST_PRECISION = 0.98  # of a language's threshold, as measured on texts that the scoring classifier didn't learn from
LEAST_ROWS = 100  # toxic texts of a language that it takes to set its own threshold


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, where each text starts in them, and the two buckets of each word.

    Words are rows of the bucket table, whose row 0 stands for the gap after each text. A
    word's first bucket is its own, the second that of its first letters, so that words with a
    known stem are recognized too.
    """
    codes, bounds, distinct = coded_words(texts)
    gap = max(WIDTHS)  # so that every filter fits into an empty text too
    words = np.zeros(len(codes) + gap * len(texts), np.int32)
    words[np.arange(len(codes)) + gap * np.repeat(np.arange(len(texts)), np.diff(bounds))] = codes + 1
    buckets = np.zeros((len(distinct) + 1, 2), np.int32)
    if len(distinct):
        bare = [w.strip(EDGES) for w in distinct]
        stems = [w[:STEM] + "-" for w in bare]
        for k, names in enumerate((bare, stems)):
            buckets[1:, k] = word_hashes(np.array(names, dtype=object)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return words, bounds[:-1] + gap * np.arange(len(texts)), buckets


SHAPES = [(BUCKETS, DIM), *((w, DIM, FILTERS) for w in WIDTHS), *((FILTERS,) for _ in WIDTHS), (FILTERS * len(WIDTHS),), (1,)]


def _named(weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Embeddings, kernels, their bias, output weights and base, as views of one flat array."""
    parts = np.split(weights, np.cumsum([math.prod(shape) for shape in SHAPES])[:-1])
    embed, *filters, out, base = [part.reshape(shape) for part, shape in zip(parts, SHAPES, strict=True)]
    return embed, filters[: len(WIDTHS)], filters[len(WIDTHS) :], out, base


@dataclass
class ToxicityModel:
    """Trained weights, and for each language the score from which on a text counts as toxic."""

    weights: np.ndarray
    thresholds: dict[str | None, float]

    @cached_property
    def tables(self) -> list[list[np.ndarray]]:
        """Embeddings times filters: ``tables[w][i]`` has what word i of a window of w adds."""
        embed, kernels, *_ = _named(self.weights)
        return [[embed @ kernel[i] for i in range(len(kernel))] for kernel in kernels]

    def __getstate__(self) -> dict[str, object]:
        return {"weights": self.weights, "thresholds": self.thresholds}  # tasks make their tables, which are much larger

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic; also for null and empty ones."""
        words, starts, buckets = word_buckets(texts)
        _, _, biases, out, base = _named(self.weights)
        pooled = []
        for tables, bias in zip(self.tables, biases, strict=True):
            tables = [table[buckets].sum(axis=1) for table in tables]
            n = len(words) - len(tables) + 1
            response = tables[0][words[:n]]
            for i, table in enumerate(tables[1:], 1):
                response += table[words[i : n + i]]
            pooled.append(np.maximum(np.maximum.reduceat(response, starts, axis=0) + bias, 0))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(pooled, axis=1).astype(np.float64) @ out + base[0], -30, 30)))


def _fresh() -> np.ndarray:
    """Weights before training, and below them Adagrad's sum of squared gradients for each."""
    draw = np.random.default_rng(SEED)
    state = np.zeros((2, sum(math.prod(shape) for shape in SHAPES)), np.float32)
    state[1] = 1e-3
    embed, kernels, _, out, _ = _named(state[0])
    embed[1:] = draw.normal(0, 0.1, embed.shape)[1:]
    for weights in (*kernels, out):
        weights[:] = draw.normal(0, 0.5, weights.shape)
    return state


def _rounds(texts: int) -> int:
    return min(30, max(2, STEPS // max(1, texts)))


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fits the classifier to texts in memory; ``weights`` says how much each counts."""
    state, coded, draw = _fresh(), word_buckets(texts), np.random.default_rng(SEED)
    for _ in range(_rounds(len(texts))):
        _learn(state, coded, labels, weights, draw.permutation(len(texts)))
    return ToxicityModel(state[0], {})


def _learn(state: np.ndarray, coded: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, weights: np.ndarray,
           order: np.ndarray) -> None:
    """Goes once over the texts in ``order`` with Adagrad, changing ``state`` in place."""
    embed, kernels, bias, out, base = _named(state[0])
    params, seen = [embed, *kernels, *bias, out, base], _named(state[1])
    seen = [seen[0], *seen[1], *seen[2], *seen[3:]]
    words, starts, buckets = coded
    ends = np.append(starts[1:], len(words))

    def step(k: int, grad: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        seen[k][rows] += grad * grad
        params[k][rows] -= RATE * grad / np.sqrt(seen[k][rows])

    for at in range(0, len(order), BATCH):
        d_embed: dict[int, np.ndarray] = {}
        d_kernels, d_bias = [np.zeros_like(k) for k in kernels], [np.zeros_like(b) for b in bias]
        d_out, d_base = np.zeros_like(out), np.zeros_like(base)
        for t in order[at : at + BATCH]:
            own = words[starts[t] : ends[t]]
            x = embed[buckets[own]].sum(axis=1)
            tops, best = [], []
            for kernel, b in zip(kernels, bias, strict=True):
                n = len(own) - len(kernel) + 1
                response = sum(x[i : n + i] @ kernel[i] for i in range(len(kernel)))
                best.append(response.argmax(axis=0))
                tops.append(np.maximum(response[best[-1], np.arange(FILTERS)] + b, 0))
            top = np.concatenate(tops)
            error = weights[t] * (1 / (1 + np.exp(-np.clip(top @ out + base[0], -30, 30))) - labels[t])
            d_out += error * top
            d_base += error
            back = (error * out * (top > 0)).astype(np.float32).reshape(len(WIDTHS), FILTERS)
            for w, kernel in enumerate(kernels):
                d_bias[w] += back[w]
                for i in range(len(kernel)):
                    d_kernels[w][i] += x[best[w] + i].T * back[w]
                    for f in np.flatnonzero(back[w]):
                        for bucket in buckets[own[best[w][f] + i]].tolist():
                            if bucket:
                                d_embed[bucket] = d_embed.get(bucket, 0) + kernel[i][:, f] * back[w][f]
        if d_embed:
            step(0, np.stack(list(d_embed.values())), np.fromiter(d_embed, np.int64))
        for k, grad in enumerate([*d_kernels, *d_bias, d_out, d_base], 1):
            step(k, grad)


def _train_together(labelled: DataFrame, rows: int) -> list[ToxicityModel]:
    """Fits three classifiers to ``labelled`` (doc_id, text, toxic, half), which has about ``rows`` rows.

    The first learns from all texts, the others from those of half 0 and of half 1. In each round,
    every task goes over its part from the same weights. A weight then moves by the mean change of
    the tasks that changed it, so that rare words count in full. A task that has all texts goes
    through all rounds at once.
    """
    context = labelled.sparkSession.sparkContext
    tasks, rounds = min(TRAINERS, max(1, math.ceil(rows / TRAINER_ROWS))), _rounds(rows)
    parts = labelled.select("doc_id", "text", "toxic", "half").repartition(tasks).sortWithinPartitions("doc_id").persist()
    state = np.stack([_fresh()] * 3, axis=1)
    at_once = rounds if tasks == 1 else 1
    try:
        for first in range(0, rounds, at_once):
            start = context.broadcast(state)
            moves = parts.mapInArrow(_some_rounds(start, range(first, first + at_once)), "piece int, task int, moves binary")
            means = moves.groupBy("piece").applyInArrow(_mean_moves, "piece int, moves binary").collect()
            start.destroy()  # else every round's weights stay on disk
            means = [np.frombuffer(m.moves, np.float32).reshape(2, -1) for m in sorted(means, key=lambda m: m.piece)]
            if means:
                state = state + np.concatenate(means, axis=1).reshape(state.shape)
    finally:
        parts.unpersist()
    return [ToxicityModel(weights.copy(), {}) for weights in state[0]]


def _some_rounds(start: Broadcast[np.ndarray], rounds: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Learns from a task's texts and returns, in PIECES, how far each weight of the three classifiers moved."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in text_slices(batch):
                yield word_buckets(part.column("text")), *(part.column(c).to_numpy(zero_copy_only=False) for c in ("toxic", "half"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start.value.copy()
        parts = coded(batches) if len(rounds) == 1 else list(coded(batches))
        draws = {number: np.random.default_rng((SEED, number)) for number in rounds}
        for number in rounds:
            for words, toxic, half in parts:
                order = draws[number].permutation(len(toxic))
                for k, texts in enumerate((order, order[half[order] == 0], order[half[order] == 1])):
                    _learn(own[:, k], words, toxic, np.ones(len(toxic)), texts)
        moves = np.array_split((own - start.value).reshape(2, -1), PIECES, axis=1)
        task = TaskContext.get().partitionId()
        for piece, moved in enumerate(moves):
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array([piece], pa.int32()), "task": pa.array([task], pa.int32()), "moves": pa.array([moved.tobytes()], pa.binary())})

    return learn


def _mean_moves(pieces: pa.Table) -> pa.Table:
    """The mean move of each weight over the tasks that moved it, added up in the order of tasks."""
    moves = np.stack([np.frombuffer(m, np.float32).reshape(2, -1) for m in pieces.sort_by("task").column("moves").to_pylist()])
    mean = moves.sum(axis=0) / np.maximum((moves[:, 1] != 0).sum(axis=0), 1).astype(np.float32)
    return pa.table({"piece": pieces.column("piece")[:1], "moves": pa.array([mean.tobytes()], pa.binary())})


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are kept for measuring, never for training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on ``docs`` (doc_id, text, lang) and their ``labels`` (doc_id, toxic: 0 or 1).

    Held-out documents and other labels are left out; the model learns from all other labelled
    texts, whole. All of them set the thresholds too: each half of the texts is scored by a
    classifier that learned from the other half. A language's threshold is the lowest score from
    which on LEAST_PRECISION of its texts are toxic. A language with fewer than LEAST_ROWS toxic
    texts gets the threshold of all languages together. The language is never an input of the
    score. Without any labelled row every score is near 0.5 and no text counts as toxic.
    """
    usable = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")  # the same in every run
    labelled = written(docs.select("doc_id", "text", "lang").join(usable, "doc_id").withColumn("half", half), "toxicity-labels")
    groups = labelled.groupBy("lang", "toxic").count().collect()
    if not groups:
        return ToxicityModel(_fresh()[0], {None: math.inf})
    model, *of_halves = _train_together(labelled, sum(g["count"] for g in groups))
    first, second = (score_toxicity(labelled.where(F.col("half") != k), judge) for k, judge in enumerate(of_halves))
    steps = F.floor(F.col("toxicity") * 100) / 100  # so what reaches the driver doesn't grow with the texts
    rows = first.union(second).groupBy("lang", "toxic", steps.alias("score")).agg(F.count("*").alias("texts")).toArrow()
    scores, toxic, texts = (rows.column(c).to_numpy().astype(np.float64) for c in ("score", "toxic", "texts"))
    languages = np.array(rows.column("lang").to_pylist(), dtype=object)
    model.thresholds[None] = _threshold(scores, toxic, texts)
    for lang in {g["lang"] for g in groups if g["toxic"] == 1 and g["count"] >= LEAST_ROWS} - {None}:
        own = languages == lang
        model.thresholds[lang] = _threshold(scores[own], toxic[own], texts[own])
    return model


def _threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The lowest score of at least 0.5 from which on enough of the texts are toxic.

    If there is none, the score from which on the largest share is toxic.
    """
    best, most = 0.5, 0.0
    for cut in np.unique(np.maximum(0.5, np.round(scores[scores >= 0.5], 2))):
        above = scores >= cut
        share = (labels * weights)[above].sum() / weights[above].sum() if above.any() else 0.0
        if share > most:
            best, most = float(cut), share
        if share >= LEAST_PRECISION:
            break
    return best


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``toxic_text`` (true from its language's threshold on).

    Every row gets a score, also null and empty texts. Columns of these two names are replaced;
    all others stay.
    """
    docs = docs.drop("toxicity", "toxic_text")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.append_column("toxicity", pa.array(model.scores(part.column("text"))))

    scored = docs.mapInArrow(score, schema)
    least = F.lit(model.thresholds.get(None, 0.5))
    if "lang" in docs.columns:
        own = {k: v for k, v in model.thresholds.items() if k is not None}
        for lang, threshold in own.items():
            least = F.when(F.col("lang") == lang, threshold).otherwise(least)
    return scored.withColumn("toxic_text", F.col("toxicity") >= least)
