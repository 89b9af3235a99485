"""Archives, token files, mixes and shards: exact round trips and exact sums."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starline.llm import mixing, sharding, storage, token_files, warc


def test_archives_round_trip_in_small_splits(spark):
    long, random_ = "é" * 700, random.Random(4)
    html = [None, "", "short", "short", long, long, long, *("".join(random_.choices("ab\r\n<>é", k=3000)) for _ in range(40))]
    rows = [(i, None if i % 5 == 0 else f"http://x.example/{i}", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, file_bytes=5000)
    found = {r.record_id: r for r in warc.read_archives(archives, split_bytes=700).collect()}
    assert len(found) == len(rows) == warc.read_archives(archives, split_bytes=700).count()
    for i, url, text in rows:
        payload = (text or "").encode()
        r = found[f"<urn:page:{i}>"]
        revisit = i in (4, 5)
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:6>") if revisit else ("response", None))
        assert (None if r.payload is None else bytes(r.payload)) == (None if revisit else payload)
    path = archives.first().path.removeprefix("file:")
    assert gzip.open(path).read().startswith(b"WARC/1.1\r\n")  # any gzip reader can open it
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).zipf(1.3, 3000).clip(0, 40_000).astype(np.uint16)
    doc_ids, lengths, matrix = token_files.from_bytes(token_files.to_bytes(np.array([5]), np.array([len(ids)]), ids))
    listed = ids.tolist()
    assert (doc_ids.tolist(), lengths.tolist(), matrix.decode().tolist()) == ([5], [3000], listed)
    assert [matrix.access(i) for i in range(0, 3000, 7)] == listed[::7]
    for value in [1, 2, 3, max(listed), 49_999, 1 << 20]:
        places = [i for i, v in enumerate(listed) if v == value]
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 100, 2000) == sum(100 <= p < 2000 for p in places)
        assert [matrix.select(value, k) for k in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.select(value, len(places))
    assert token_files.WaveletMatrix.build(np.zeros(0, np.uint16)).decode().tolist() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_files_hold_what_the_tokenizer_returns(spark):
    from tokenizers import Tokenizer

    path = token_files.vocabulary()
    texts = ["It's 1 word.", None, "", "Ünï code  é é <|endoftext|> x<|endoftext|>y", "ΟΔΟΣ\nΟΔΟΣ. 中文 a\x0bb", "long " * 500]
    docs = spark.createDataFrame([(7 * i % 11, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = token_files.read_token_files(token_files.write_token_files(docs, path, shard_tokens=10)).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    by_id = {r.doc_id: r for r in found}
    for doc_id, text in sorted((7 * i % 11, t) for i, t in enumerate(texts)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(by_id[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_words_and_marks_encoded_apart_equal_whole_texts():
    from tokenizers import Tokenizer

    path, draw = token_files.vocabulary(), random.Random(1)
    texts = [None, "", "a'. b's. x'S, 'S' ».", "İ. ΑΣ. ß! ẞ.", "क़. é. É!", "1,000.50. 3rd, x²! ½.", "x_y_. -- ª. Ÿ."]  # made up for the test
    texts += ["".join(draw.choices("asTéÉß'’.,!$ \n12İ\u0301Σ«»-_", k=draw.randint(0, 40))) for _ in range(5000)]
    ids, lengths = token_files.WordEncoder(path).encode(pa.array(texts))
    whole = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_marks_behind_capitals_are_encoded_as_in_whole_texts():
    encoder = token_files.WordEncoder(token_files.vocabulary())
    texts = ["J\u030Cak, Plain Words", "H\u0331a T\u0308o W\u030Ae Y\u030Ai", "j\u030Cak E\u0301te\u0301", None]
    for part in (texts, *([t] for t in texts)):
        ids, lengths = encoder.encode(pa.array(part, pa.string()))
        expected = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END] for t in part]
        assert lengths.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_tables_on_the_way_to_a_result_are_removed(spark):
    made = []

    def rows():
        table = storage.written(spark.range(5), "numbers")
        made.append(os.path.dirname(table.inputFiles()[0]).removeprefix("file://"))
        assert os.path.exists(made[0])
        return table.where("id > 2")

    kept = storage.written(spark.range(3), "numbers")
    assert storage.written_alone(spark, rows, "result").count() == 2
    assert kept.count() == 3
    assert not os.path.exists(made[0])


def test_targets_stop_at_their_limit(spark):
    docs = spark.createDataFrame([(i, name, "w " * n) for i, (name, n) in enumerate([("a", 10), ("b", 100), ("c", 100)])], "doc_id long, source string, text string")
    sized, _ = mixing.plan_mix(docs, shards=2)
    assert [r.target for r in sized.orderBy("doc_id").collect()] == pytest.approx([20, 590 / 3, 295 / 3])
    assert mixing.plan_mix(docs.limit(0))[0].collect() == []


def test_many_sources_are_dealt_in_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCES_A_GROUP", 7)
    draw = random.Random(8)
    sizes = [draw.randrange(1, 60) for _ in range(50)]
    docs = spark.createDataFrame([(i, f"s{i:02}", "w " * n) for i, n in enumerate(sizes)], "doc_id long, source string, text string")
    sized, pieces = mixing.plan_mix(docs, shards=4)
    open_, expected = set(range(50)), {}
    while open_:  # fill the sources one at a time, the fullest first
        unit = (1.5 * sum(sizes) - sum(expected.values())) / sum(mixing.WEIGHTS[i % 3] for i in open_)
        first = max(open_, key=lambda i: mixing.WEIGHTS[i % 3] / sizes[i])
        expected[first] = min(2 * sizes[first], mixing.WEIGHTS[first % 3] * unit)
        open_.remove(first)
    assert {r.doc_id: r.target for r in sized.collect()} == pytest.approx(expected)
    taken, shards = Counter(), Counter()
    for p in pieces.collect():
        taken[p.doc_id] += p.n_words
        shards[p.shard] += p.n_words
    assert all(abs(taken[i] - t) <= 0.5 for i, t in expected.items())
    assert max(shards.values()) - min(shards.values()) <= 4


def test_quotas_add_up():
    blocks = np.array([1000, 0, 7, 333])
    quotas = mixing.split_blocks(blocks, 7)
    assert quotas.sum(axis=0).tolist() == blocks.tolist()
    assert np.ptp(quotas.sum(axis=1)) <= 3


def test_mix_takes_each_target_exactly(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "b", "b", "B", None]), " ".join("w" * draw.randrange(1, 9) for _ in range(draw.randrange(40))))
            for i in range(300)] + [(900, "a", None), (901, "only empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_chars", F.length("text"))
    sized, pieces = mixing.plan_mix(docs, shards=5)
    taken = Counter()
    for p in pieces.collect():
        taken[p.doc_id] += p.n_words
    by_source, targets = Counter(), {}
    for r in sized.join(docs, "doc_id").collect():
        assert taken[r.doc_id] <= 2 * r.size
        by_source[r.source] += taken[r.doc_id]
        targets[r.source] = r.target
    assert all(abs(by_source[s] - t) <= 0.5 for s, t in targets.items())
    mixed = mixing.mixed_texts(docs, shards=5).collect()
    assert sum(len(re.findall(r"\S+", r.text)) for r in mixed) == sum(by_source.values())
    assert all(r.n_chars == len(r.text) for r in mixed)
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_shards_are_even_and_numbered(spark):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(None, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    slot_map = sharding.build_slot_map(docs, shards=4, slots=512)
    found = sharding.shard_rows(docs, slot_map).collect()
    sizes, places = Counter(), {}
    for r in found:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.position)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.add_shard(docs, slot_map).count() == len(rows)
    grown = sharding.build_slot_map(docs, shards=5, slots=512, old=slot_map)
    moved = grown.alias("n").join(slot_map.alias("o"), "virtual_slot").where("n.shard <> o.shard")
    assert grown.first().version == 2 and 0 < moved.count() < 512 / 3
    assert moved.where("n.shard <> 4").count() <= 5
