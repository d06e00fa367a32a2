"""Importance resampling against plain Python that counts every n-gram."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

from roadlens.llm import queries, resample
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target):
    """Rows by the definition, from (id, text) pairs and texts."""
    bucket = lambda x: crc32(x.encode()) % 10000
    found = [(k, *features(x)) for k, x in docs]
    s = Counter(bucket(x) for *_, own in found for x in own)
    t = Counter(bucket(x) for text in target for x in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in range(10000)]
    rows = []
    for k, n, own in found:
        h = int(sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(x)] for x in own)
        rows.append((k, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((x for x in rows if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    rank = {x[0]: i + 1 for i, x in enumerate(long[: 5 * len(long) // 100])}
    return sorted((k, n, w, score, rank.get(k)) for k, _, n, w, score in rows)


def test_job_equals_plain_python(spark, data_dir, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    made = [*ODD_TEXTS, "wordsbeyondthirtytwobytesareveryrare " * 30, "x" * 300_000, *["Many equal words in each of these texts"] * 30]
    odd = spark.createDataFrame([(10**6 + i, x) for i, x in enumerate(made)], "doc_id long, text string")
    docs = docs.unionByName(odd).selectExpr("doc_id", "text", "1 as rank", "2 as score")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    target = spark.createDataFrame([("a", made[10]), ("b", None), ("c", "The Many equal words")], "item_id string, text string")
    target.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(tuple(x) for x in queries.target_sample(spark, str(tmp_path)).collect())
    assert got == expected([(x.doc_id, x.text) for x in docs.collect()], [x.text for x in target.collect()])
    assert sum(x[4] is not None for x in got) >= 8


def test_small_blocks_give_the_same_features(monkeypatch):
    import pyarrow as pa

    from roadlens.llm import text as tx

    texts = ["a b c d e f g", "", "h", "i j", "a b c"] * 3
    count = lambda: sum(np.bincount(t.buckets, t.counts, 50) for _, _, t in resample._features(next(tx.slices(pa.array(texts))), 3, 50))
    whole = count()
    monkeypatch.setattr(resample, "BLOCK_WORDS", 2)
    assert count().tolist() == whole.tolist() and whole.sum() == sum(len(features(x)[1]) for x in texts)


def test_keys_are_xxhash64():
    data = np.frombuffer(bytes(range(97, 123)) * 4, np.uint8)
    starts = np.repeat(np.arange(10), 60)
    lengths = np.tile(np.arange(60), 10)
    got = resample.Strings(data).keys(starts, lengths)
    assert got.tolist() == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]


def test_equal_keys_of_different_strings_get_slots_of_their_own(monkeypatch):
    words = b"one two one six two one"
    starts, lengths = np.array([0, 4, 8, 12, 16, 20]), np.full(6, 3)
    monkeypatch.setattr(resample.Strings, "keys", lambda self, a, n: np.zeros(len(a), np.uint64))
    table = resample.intern(resample.Strings(np.frombuffer(words, np.uint8)), starts, lengths)
    assert len(set(table.slots)) == 3
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 2, 3]


def test_odd_tables(spark, no_documents):
    target = spark.createDataFrame([("words like these",)], "text string")
    assert resample.resample(no_documents, target).collect() == []
    text = "words like these " * 10
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    rows = resample.resample(docs, target.limit(0), percent=60).collect()
    assert [x.n_features for x in rows if x.doc_id == 2] == [0]
    assert len(rows) == 5 and sorted(x.rank for x in rows if x.rank) == [1, 2]
