"""Merkle trees over the records of a dataset: one root vouches for all, a short proof for each.

Each group of records is a tree, and the roots of the groups are the leaves of one more. A node
is labelled with the interval of leaves that it covers. The labels nest, so they say all there is
to know about ancestry:

* An ancestor of a leaf is the node of a level whose interval contains it.
* A node's siblings are what its parent's interval holds besides its own.

Trees are built and read in blocks of up to 256 neighbouring nodes, eight levels at a time. The
tops of the blocks are the leaves of the next blocks above, so billions of records take five
rounds. Each block then joins the block above that contains its interval, and hands the proofs
found there down to its own nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.llm.groups import join_groups, numbered
from starline.llm.storage import written

LEVELS = 8  # of a block, whose 256 nodes are one row
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)))


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def prove_records(leaves: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to each row of ``leaves``.

    The rows of a ``group`` (null is one too) are the leaves of a tree in the order of ``key``.
    While more than one node remains, every two neighbours become the hash of their joined
    digests; a last one without neighbour is hashed alone. What remains is the group's subroot.
    The subroots, in the order of ``group``, give the root in the same way.

    ``proof`` lists the siblings from the leaf up to the root, as (before, after) for each level,
    empty where there is none. Rows of equal keys stand in any order, fixed for one call. An
    empty table has no root and gives an empty result. Other columns of any name are kept.
    """
    rows = numbered(
        leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")),
        "group",
        "key",
    )
    groups = written(rows.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "proof-groups")
    n_rows, largest, n_groups = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    covered = lambda place: (place.alias("first"), (place + 1).alias("end"))
    proven = _proven(
        join_groups(rows, groups, "group", "size", n_rows).select("tree", "size", *covered(F.col("place") - F.col("tree")), "digest", "row"),
        largest,
    )
    subroots = numbered(proven.where("first = 0").select("tree", F.col("top").alias("digest")), "tree")
    above = _proven(
        subroots.select(F.lit(0).alias("tree"), F.lit(n_groups).alias("size"), *covered(F.col("place")), "digest", F.struct("tree").alias("row")),
        n_groups,
    )
    roots = written(
        above.select("row.tree", F.col("top").alias("root"), F.col("proof").alias("rest")).join(groups.select("tree", "size"), "tree"),
        "group-proofs",
    )
    return join_groups(proven, roots, "tree", "size", n_rows).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof")
    )


def check_records(records: DataFrame, group: str, key: str, stored: str, found: str) -> DataFrame:
    """Whether each record, as ``found`` now, still leads to the root of the records as ``stored``.

    ``stored`` and ``found`` are struct columns with the same fields; a null ``found`` is a lost
    record. Returns the columns of ``group`` and ``key`` with ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``. Only digests are moved, never the records.
    """
    fields = records.schema[stored].dataType.names
    digest = lambda record: record_digest(*(F.col(record)[f] for f in fields))
    leaves = written(
        records.select(
            F.col(group).alias("group"),
            F.col(key).alias("key"),
            digest(stored).alias("leaf"),
            F.when(F.col(found).isNotNull(), digest(found)).alias("now"),
        ),
        "record-digests",
    )
    proven = prove_records(leaves, "group", "key", "leaf")
    return proven.select(
        F.col("group").alias(group),
        F.col("key").alias(key),
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("now"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf of this digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda node, s: _hash(F.concat(s["before"], node, s["after"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and left to right."""
    return _hash(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def _parents(nodes: Column) -> Column:
    """The next level above neighbouring nodes."""
    run = lambda i: F.slice(nodes, i, 2)
    return F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(2)),
        lambda i: F.struct(
            F.element_at(run(i), 1)["first"].alias("first"),
            F.element_at(run(i), -1)["end"].alias("end"),
            _hash(F.array_join(run(i)["digest"], "")).alias("digest"),
        ),
    )


def _siblings(nodes: Column, parent: Column, node: Column) -> Column:
    """Digests of the nodes in a parent's interval that don't cover ``node``: those before it and those after."""
    children = F.slice(nodes, 2 * parent + 1, 2)
    apart = lambda which: F.array_join(F.filter(children, which)["digest"], "")
    return F.struct(apart(lambda x: x["end"] <= node["first"]).alias("before"), apart(lambda x: x["first"] >= node["end"]).alias("after"))


def _proven(nodes: DataFrame, largest: int, level: int = 0) -> DataFrame:
    """(tree, first, top, proof, row) for nodes (tree, size, first, end, digest, row) of one level.

    ``size`` counts the leaves of a tree and ``largest`` those of the largest tree; (first, end)
    are the leaves that a node covers.
    """
    height = level + LEVELS
    by_first = lambda a, b: F.when(a["first"] < b["first"], -1).otherwise(1)
    rows = nodes.groupBy("tree", "size", F.shiftright("first", height).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("first", "end", "digest", "row")), by_first).alias("rows")
    )
    # A tree of n leaves has as many levels above them as n - 1 has binary digits.
    above = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0) - level
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), 1, F.least(F.greatest(above, F.lit(0)), F.lit(LEVELS)))
    bottom = F.transform("rows", lambda x: F.struct(x["first"].alias("first"), x["end"].alias("end"), x["digest"].alias("digest")))
    levels = F.aggregate(steps, F.array(bottom), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    blocks = written(rows.select("tree", "size", "block", steps.alias("steps"), "rows", levels.alias("levels")), "proof-blocks")

    top = F.element_at("levels", -1)[0]
    if largest > 1 << height:
        tops = blocks.select("tree", "size", top["first"].alias("first"), top["end"].alias("end"), top["digest"].alias("digest"), F.struct("block").alias("row"))
        found = _proven(tops, largest, height).select("tree", "row.block", "top", F.col("proof").alias("rest"))
        blocks = blocks.join(found, ["tree", "block"])
    else:
        blocks = blocks.select("*", top["digest"].alias("top"), F.array().cast(PROOF).alias("rest"))

    def proof(x: Column) -> Column:
        in_block = x["first"] - F.shiftleft("block", height)
        parent = lambda k: F.call_function("shiftright", in_block, k + level + 1).cast("int")
        return F.concat(F.transform("steps", lambda k: _siblings(F.get("levels", k), parent(k), x)), "rest")

    return blocks.select(
        "tree", "top", F.inline(F.transform("rows", lambda x: F.struct(x["first"].alias("first"), proof(x).alias("proof"), x["row"].alias("row"))))
    )
