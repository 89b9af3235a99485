"""Words of whole texts, as Arrow arrays inside tasks and as Spark expressions.

Two definitions of a word are used. ``spaced`` words are runs of anything but ASCII white
space. ``plain`` words are runs of ASCII letters, digits and non-ASCII characters, after
lower-casing A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Arrow batches are worked on in slices of about this much text, which bounds the memory of
# a task whatever the length of its texts. A single longer text is one slice.
SLICE_BYTES = 8 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. ``lower`` does the same for pure ASCII, and faster."""
    pure = F.length(text) == F.octet_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def spaced_words(text: Column) -> Column:
    """Array of spaced words; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def plain_words(text: Column) -> Column:
    """Array of lower-cased plain words; empty for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_PLAIN), "")


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spaced words of each text as codes into their distinct words.

    Returns the codes of all words in order, the bounds of each text in them (one more than
    texts) and the distinct words. Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    empty = np.flatnonzero(distinct == "")
    if len(empty):  # the splitter returns an empty word before leading and after trailing space
        keep = codes != empty[0]
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = codes[keep]
    return codes, bounds.astype(np.int64), distinct


def word_hashes(distinct: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(distinct.astype(object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
