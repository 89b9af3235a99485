"""Shards of nearly equal bytes over fixed virtual slots.

Each row hashes into one of a few thousand slots by its id, for good. A small map gives every
slot a shard. It is built from the bytes per slot, stored with a version, and edited rather
than rebuilt when data or shards are added: only the slots that must move do, and so only
their rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import written
from starline.sources.catalog import quote

SLOTS = 4096
SHARDS = 16
TOLERANCE = 0.0005  # of a shard's fair share; closer than this no slot is moved


def slot_of(id_col: str = "doc_id", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def text_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for its end."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def assign_slots(used: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot, from the bytes per slot.

    Slots keep their shard from ``old`` where it still exists. New slots go to the emptiest
    shard, largest first. Then slots move from the fullest to the emptiest shard while that
    brings the two closer.
    """
    placed = {s: k for s, k in (old or {}).items() if s in used and k < shards}
    load = [0] * shards
    for s, k in placed.items():
        load[k] += used[s]
    for s in sorted(used.keys() - placed.keys(), key=lambda s: (-used[s], s)):
        k = load.index(min(load))
        placed[s] = k
        load[k] += used[s]
    for _ in range(2 * len(used)):
        full, free = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[free]
        if gap <= TOLERANCE * sum(load) / shards:
            break
        fitting = [s for s, k in placed.items() if k == full and 0 < used[s] < gap]
        if not fitting:
            break
        best = min(fitting, key=lambda s: (abs(gap - 2 * used[s]), s))
        placed[best] = free
        load[full] -= used[best]
        load[free] += used[best]
    return placed


def build_slot_map(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, old: DataFrame | None = None) -> DataFrame:
    """(version, virtual_slot, shard, bytes, first): the slot-to-shard map for ``docs``.

    ``first`` numbers the first row of a slot inside its shard. With an ``old`` map the result
    is its next version, which moves as few slots as balance needs. The map is written to the
    shared folder. Only one row per slot ever reaches the driver.
    """
    usage = docs.select(slot_of(slots=slots).alias("s"), text_bytes().alias("b")).groupBy("s").agg(F.sum("b"), F.count("*"))
    used = {s: (b, n) for s, b, n in usage.collect()}
    before = old.select("version", "virtual_slot", "shard").collect() if old is not None else []
    every = {s: used.get(s, (0, 0))[0] for s in range(slots)}
    placed = assign_slots(every, shards, {r["virtual_slot"]: r["shard"] for r in before})
    version = max((r["version"] for r in before), default=0) + 1
    filled = [0] * shards
    rows = []
    for s in range(slots):
        n_bytes, n_rows = used.get(s, (0, 0))
        rows.append((version, s, placed[s], n_bytes, filled[placed[s]]))
        filled[placed[s]] += n_rows
    schema = "version int, virtual_slot int, shard int, bytes long, first long"
    return written(docs.sparkSession.createDataFrame(rows, schema).coalesce(1), "slot-map")


def add_shard(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``virtual_slot`` and ``shard`` to each row, without a shuffle.

    Every row gets one shard, also those with a null or repeated id or a null text. Columns of
    these two names are replaced; all others stay.
    """
    slots = slot_map.count()  # the map has a row for each slot, a few thousand at most
    rows = docs.drop("shard").withColumn("virtual_slot", slot_of(slots=slots))
    return rows.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select(*map(quote, rows.columns), "shard")


def shard_rows(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, position) for each row of ``docs``.

    ``position`` numbers the rows of a shard from 0 without gaps. Rows are numbered within
    their slot, and the map says where the slot begins, so no task orders a whole shard. The
    map must have been built from the same rows.
    """
    slots = slot_map.count()
    rows = docs.select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        slot_of(slots=slots).alias("virtual_slot"),
    )
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("n", F.row_number().over(order))
        .join(F.broadcast(slot_map), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("n") - 1).alias("position"))
    )
