"""Token ids in wavelet matrices, one compressed file per shard.

A wavelet matrix keeps a sequence of ids as one plane of bits per binary digit. On each plane
the ids whose digit is 0 move to the front, in order, before the next plane is cut. With counts
of ones per block, every question is answered on the bits themselves: the id at a place, how
often an id occurs before a place, and where its k-th occurrence is. A vocabulary of 49,408 ids
takes 16 bits a token plus 6% for the counts, and no index beside it.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.llm.storage import open_folder, shared_folder, written
from starline.llm.words import coded_words, text_slices

END = 2
SHARD_TOKENS = 1 << 23
BLOCK_BITS = 512
HEAD = struct.Struct("<8sQQI")  # magic, tokens, documents, planes
MAGIC = b"WAVELET1"
CACHED_WORDS = 1_000_000
TEXT_BYTES = 16 << 20
MAX_TASKS = 10_000
MARKS = punctuation
LATIN = ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))  # without the signs for times and divided by
LETTERS = re.compile(f"[{LATIN}]+")
BEFORE_MARKS = frozenset(LATIN + digits)
# Small and capital letters don't join with the same marks: there is a single character for a
# small j with a caron, but none for the capital.
MARKED_CAPITAL = r"[A-Z]\p{M}"


class WaveletMatrix:
    """A sequence of ids below 2 ** 32, with access, rank and select on packed bits."""

    def __init__(self, n: int, planes: list[np.ndarray]) -> None:
        self.n, self.planes = n, planes
        blocks = [np.bitwise_count(p.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.uint32) for p in planes]
        self.ones = [np.concatenate([[0], np.cumsum(b)]).astype(np.int64) for b in blocks]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for k in reversed(range(digits)):
            bits = (rest >> k & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % (BLOCK_BITS // 8))))
            rest = np.concatenate([rest[~bits], rest[bits]])
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """All ids in order, put together plane by plane from the last."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[:zeros]
            above[bits] = ids[zeros:] | ids.dtype.type(1 << k)
            ids = above
        return ids

    def _rank1(self, plane: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block = i // BLOCK_BITS
        part = self.planes[plane][block * BLOCK_BITS // 8 : -(-i // 8)]
        ones = int(self.ones[plane][block]) + int(np.bitwise_count(part).sum())
        return ones - (int(part[-1]) >> i % 8).bit_count() if i % 8 else ones

    def access(self, i: int) -> int:
        """The id at place i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for p, zeros in enumerate(self.zeros):
            bit = self.planes[p][i // 8] >> i % 8 & 1
            ones = self._rank1(p, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, first: int, last: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for p, zeros in enumerate(self.zeros):
            a, b = self._rank1(p, first), self._rank1(p, last)
            bit = value >> (len(self.planes) - 1 - p) & 1
            first, last = (zeros + a, zeros + b) if bit else (first - a, last - b)
        return first, last

    def count(self, value: int, first: int = 0, last: int | None = None) -> int:
        """How often an id occurs in places [first, last)."""
        a, b = self._range(value, first, self.n if last is None else last)
        return b - a

    def select(self, value: int, k: int) -> int:
        """The place of occurrence k of an id, counted from 0."""
        first, last = self._range(value, 0, self.n)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for p in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - p) & 1
            at = self._select(p, bit, at - self.zeros[p] if bit else at)
        return at

    def _select(self, plane: int, bit: int, k: int) -> int:
        """The place of the k-th zero or one of a plane."""
        ones = self.ones[plane]
        before = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - int(before[block])])


def to_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard's file: head, document ids and lengths, then the planes."""
    matrix = WaveletMatrix.build(ids)
    head = HEAD.pack(MAGIC, len(ids), len(doc_ids), len(matrix.planes))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), *(p.tobytes() for p in matrix.planes)])


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their lengths and the ids of a shard's file."""
    magic, n, docs, planes = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    numbers = np.frombuffer(data, "<i8", 2 * docs, HEAD.size)
    bits = np.frombuffer(data, np.uint8, offset=HEAD.size + 16 * docs).reshape(planes, -1)
    return numbers[:docs], numbers[docs:], WaveletMatrix(n, [np.ascontiguousarray(p) for p in bits])


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer must never join what ASCII white space parts, as those that split text at
    white space do. Most vocabularies of this kind also fold case and part letters from the
    punctuation behind them. A few trial words show whether this one does. Then a word and its
    trailing marks are encoded apart, and the model takes plain Latin words directly, at a
    third of the cost. Texts with one of the tokenizer's special tokens are encoded as they are,
    and those with a combining mark behind a capital keep their capitals.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        to_bytes_alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {ord(c): to_bytes_alphabet(c)[0][0] for c in LATIN}
        self._forget()
        self.folds = all(
            self._whole([w])[0] == [*self._letters(w.rstrip(MARKS)), *self._whole([w[len(w.rstrip(MARKS)) :]])[0]]
            for w in ("Word", "STREET,", "a.", "Unheard..,", "\u00c9t\u00e9s!)", "gr\u00f6\u00dfer$%", "Ends")
        )

    def _forget(self) -> None:
        self.known = {"": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower().translate(self.alphabet))]

    def _learn(self, words: list[str]) -> None:
        """Appends the ids of new words to the table of known ones."""
        plain = [w for w in words if self.folds and LETTERS.fullmatch(w)]
        other = list(set(words).difference(plain))
        found = [*map(self._letters, plain), *self._whole(other)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.known)
        self.known.update(zip([*plain, *other], range(first, first + len(found)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    @classmethod
    def at(cls, path: str) -> WordEncoder:
        """The encoder of this process for a vocabulary file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with END after each, and the number of ids of each text."""
        if self.folds:
            marked = pc.match_substring_regex(texts, MARKED_CAPITAL)
            codes, bounds, distinct = coded_words(pc.if_else(marked, texts, pc.ascii_lower(texts)), lower=False)
        else:
            codes, bounds, distinct = coded_words(texts, lower=False)
        every = " ".join(distinct).lower()
        folds = self.folds and not any(token in every for token in self.special)
        if self.folds and not folds:
            codes, bounds, distinct = coded_words(texts, lower=False)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        parts = [part for word in distinct for part in (_parted(word) if folds else (word, ""))]
        new = set(parts).difference(self.known)
        if new:
            self._learn(list(new))
        numbers = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        # the end id follows the last word of each text like one more word
        table = np.append(self.ids[_runs(starts, sizes)], np.uint32(END))
        sizes = np.append(sizes.reshape(-1, 2).sum(axis=1), 1)
        codes = np.insert(codes, bounds[1:], len(distinct))
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        last = bounds[1:] + np.arange(len(texts))
        return table[_runs((np.cumsum(sizes) - sizes)[codes], lengths)], np.diff(np.concatenate([[0], ends[last]]))


def _parted(word: str) -> tuple[str, str]:
    """A word and the marks behind it; not parted unless a letter or digit stands before them."""
    bare = word.rstrip(MARKS)
    return (bare, word[len(bare) :]) if bare and bare[-1] in BEFORE_MARKS else (word, "")


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, one run after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encodes every text and writes the ids in order of doc_id; returns (path, first_doc, tokens) per file.

    ``tokenizer`` is a vocabulary file that all executors can read. Each document ends with the
    id END; null and empty texts have nothing else. A file holds about ``shard_tokens`` ids of
    consecutive documents. Files go to ``folder``, by default a new one in the shared working
    folder; only those of finished tasks are listed. Doc_ids must not be null.
    """
    folder = shared_folder(docs.sparkSession, folder, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.at(tokenizer)
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        files: list[tuple[str, int, int]] = []
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            doc_ids, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            name = f"tokens-{uuid.uuid4().hex}.bin"
            with system.open_output_stream(f"{base}/{name}") as out:
                out.write(to_bytes(doc_ids, lengths, ids))
            files.append((f"{folder}/{name}", int(doc_ids[0]), len(ids)))
            held.clear()

        for batch in batches:
            for part in text_slices(batch, size=TEXT_BYTES):
                ids, lengths = encoder.encode(part.column("text"))
                held.append((part.column("doc_id").to_numpy(), lengths, ids))
                if sum(len(x[2]) for x in held) >= shard_tokens:
                    flush()
        if held:
            flush()
        yield pa.record_batch([list(c) for c in zip(*files, strict=True)] or [[], [], []], schema=pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(write, "path string, first_doc long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it. The checksum is taken over the ids as
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, path = open_folder(file["path"])
                with system.open_input_stream(path) as data:
                    doc_ids, lengths, matrix = from_bytes(data.read())
                ids = matrix.decode().astype("<u4")
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts, lengths, strict=True)]
                yield pa.record_batch(
                    [doc_ids, starts + file["before"], lengths, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # A fixed number of tasks: paths are short, and would all be merged into one by their size.
    return placed.repartition(min(MAX_TASKS, max(1, files.count())), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
