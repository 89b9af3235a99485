"""Near-duplicate embeddings by an exact metric range join.

Vectors are compared within their label by cosine, in double precision. On unit vectors a
cosine bound is a bound on the distance, so the join is a range join in a metric space:

1. Exact copies collapse into one weighted vector.
2. A few pivots cut the space into cells; each vector lives in the cell of its nearest one.
3. If x and y lie within r, then by the triangle inequality y can only live in a cell whose
   pivot is at most 2r farther from x than x's own. x is replicated to those cells.
4. Cells join independently, each in blocks of bounded size, so neither a crowded label nor
   a cell that everything borders on has to fit one task.

High-dimensional vectors without structure all border on each other. Then the pivots prune
little and the join compares all vectors of a label, block by block; results stay exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from starline.llm.components import connected_components
from starline.llm.sorted_groups import sorted_groups
from starline.llm.storage import written

BLOCK = 2048  # vectors on either side of one comparison
# Pivots grow with the root of the largest label's vectors. Where no cell can be left out, a vector
# is then copied no more often than blocks of this size make it be, or than to 128 cells.
VECTORS_PER_SQUARE = 16
SLACK = 1e-6  # widens the pivot bound by more than double rounding can err


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows with the same label and a cosine of at least
    ``threshold``; ``component_id`` is the smallest id reachable by such links, itself
    included; ``kept`` marks the rows whose id that is. Null, empty and zero vectors, those
    with null or non-finite components, and those without a label link with nothing. Ids
    must not repeat. Vectors of different lengths are never linked. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    # One id stands for all copies of a vector; its weight is their number.
    copies = written(
        rows.where(_comparable(F.col("v")) & F.col("label").isNotNull())
        .groupBy("label", "v")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        .withColumn("space", F.xxhash64("label", F.size("v"))),
        "vectors",
    )
    found = written(_joined_cells(copies, threshold), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_copies = (
        copies.join(counts, "id")
        .join(component, F.col("id") == F.col("node"), "left")
        .select("label", "v", (F.col("links") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        rows.join(of_copies, ["label", "v"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def _comparable(v: Column) -> Column:
    """True for non-null vectors of finite components, not all of them zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _pivots(copies: DataFrame) -> np.ndarray:
    """Pivots of the most common length, as many as the root of the largest label's vectors asks for."""
    largest = copies.groupBy("space").agg(F.count("*").alias("n"), F.first(F.size("v")).alias("dim"))
    top = largest.orderBy(F.desc("n"), "space").first()
    if top is None:
        return np.zeros((0, 0))
    n = math.ceil(math.sqrt(top["n"] / VECTORS_PER_SQUARE))
    chosen = copies.where(F.size("v") == top["dim"]).orderBy(F.xxhash64("id"), "id").limit(n)
    return _unit(np.array([r["v"] for r in chosen.select("v").collect()]))


def _unit(x: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled by the largest component first, so that squares can't overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _joined_cells(copies: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root): counts of links found in one block, and the smallest id of its cluster there."""
    pivots = _pivots(copies)
    reach = 2 * np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("v")
            cells = [[0]] * batch.num_rows  # vectors of another length than the pivots share one cell
            fit = np.flatnonzero(lists.value_lengths().to_numpy() == pivots.shape[1])
            if len(fit) and len(pivots) > 1:
                x = _unit(_matrix(lists.take(pa.array(fit))))
                far = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots.T))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + reach
                for i, h, others in zip(fit, home, near, strict=True):
                    cells[i] = [int(h), *(int(c) for c in np.flatnonzero(others) if c != h)]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    placed_schema = StructType([*copies.schema.fields, StructField("cells", ArrayType(IntegerType()))])
    placed = written(
        copies.mapInArrow(place, placed_schema).select(
            "space", "id", "weight", "v", F.posexplode("cells").alias("order", "cell")
        ),
        "vector-cells",
    )
    blocks = placed.groupBy("space", "cell").agg(
        F.ceil(F.sum((F.col("order") == 0).cast("int")) / BLOCK).alias("homes"),
        F.ceil(F.count("*") / BLOCK).alias("alls"),
    )
    sized = placed.join(blocks, ["space", "cell"]).where("homes > 0")
    spread = F.pmod(F.xxhash64("id"), F.col("homes")), F.pmod(F.xxhash64("id"), F.col("alls"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = sized.where("order = 0").select(
        "space", "cell", spread[0].alias("i"), every(F.col("alls")).alias("j"), F.lit(0).alias("side"), "id", "weight", "v"
    )
    right = sized.select(
        "space", "cell", every(F.col("homes")).alias("i"), spread[1].alias("j"), F.lit(1).alias("side"), "id", "weight", "v"
    )
    keys = ["space", "cell", "i", "j"]
    return (
        left.unionByName(right)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compare(threshold, keys), "id long, links long, root long")
    )


def _compare(threshold: float, keys: list[str]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            home = group.column("side").to_numpy() == 0
            if not home.any() or home.all():
                continue
            ids, weights = group.column("id").to_numpy(), group.column("weight").to_numpy()
            x = _unit(_matrix(group.column("v")))
            linked = x[home] @ x[~home].T >= threshold
            linked |= ids[home][:, None] == ids[~home]  # a vector's own copies, whatever the rounding
            roots, others = _clusters(linked, ids[home], ids[~home])
            yield pa.record_batch([ids[home], linked @ weights[~home], roots], names=["id", "links", "root"])
            moved = others != ids[~home]
            yield pa.record_batch(
                [ids[~home][moved], np.zeros(moved.sum(), dtype=np.int64), others[moved]], names=["id", "links", "root"]
            )

    return compare


def _clusters(linked: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches within it."""
    rows, cols = rows.copy(), cols.copy()
    i, j = np.nonzero(linked & (rows[:, None] != cols))
    while len(i):
        before = rows.sum(dtype=object), cols.sum(dtype=object)
        np.minimum.at(rows, i, cols[j])
        np.minimum.at(cols, j, rows[i])
        if before == (rows.sum(dtype=object), cols.sum(dtype=object)):
            break
    return rows, cols
