"""Draws the documents of a corpus that are most like a target collection.

Importance resampling on hashed word n-grams: each n-gram falls in a bucket by its
CRC-32, a bucket's gain tells how much more frequent it is in the target than in the
corpus, and a document weighs the sum of its n-grams' gains. Gumbel noise on the
weights turns taking the highest scores into drawing without replacement.

Most n-grams occur often, so workers intern them: an open-addressed table of NumPy
arrays keyed by xxhash64, in which equal keys are compared byte by byte, gives every
occurrence the number of its slot. Buckets are computed once for each slot, and
occurrences look up their gains through the slot numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import text as tx
from roadlens.llm.storage import saved

BUCKETS = 10_000
LONGEST = 3
#: Words whose n-grams share one table.
BLOCK_WORDS = 50_000

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(x)
    for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


class Strings:
    """Strings given by their places in some bytes."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight, or four, bytes from every place on, as one number.
        self._eight = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))
        self._four = np.ndarray(len(data) + 1, "<u4", self.data, strides=(1,))

    def get(self, start: int, length: int) -> bytes:
        return self.data[start : start + length].tobytes()

    def keys(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The xxhash64 of each string, seed 0."""
        out = _P5 + lengths.astype(np.uint64)
        for i in range(3):
            at = np.flatnonzero(lengths >= 8 * i + 8)
            lane = _turn(self._eight[starts[at] + 8 * i] * _P2, 31) * _P1
            out[at] = _turn(out[at] ^ lane, 27) * _P1 + _P4
        at = np.flatnonzero(lengths & 4)
        lane = self._four[starts[at] + (lengths[at] & ~7)].astype(np.uint64) * _P1
        out[at] = _turn(out[at] ^ lane, 23) * _P2 + _P3
        for i in range(3):
            at = np.flatnonzero((lengths & 3) > i)
            lane = self.data[starts[at] + (lengths[at] & ~3) + i].astype(np.uint64) * _P5
            out[at] = _turn(out[at] ^ lane, 11) * _P1
        out = (out ^ out >> np.uint64(33)) * _P2
        out = (out ^ out >> np.uint64(29)) * _P3
        out ^= out >> np.uint64(32)
        # Strings of 32 bytes and more are hashed in stripes; they are few.
        for i in np.flatnonzero(lengths >= 32).tolist():
            out[i] = xxhash.xxh64_intdigest(self.get(starts[i], lengths[i]))
        return out

    def equal(self, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the strings of equal length at two places are the same, byte by byte."""
        same = np.ones(len(one), bool)
        at, done = np.arange(len(one)), 0
        while len(at):
            left = np.minimum(lengths[at] - done, 8)
            differ = self._eight[one[at] + done] ^ self._eight[other[at] + done]
            # Bytes beyond the end lie in the upper bits.
            same[at] &= differ << (np.uint64(64) - np.uint64(8) * left.astype(np.uint64)) == 0
            done += 8
            at = at[(lengths[at] > done) & same[at]]
        return same


class Table(NamedTuple):
    """Interned strings: each occurrence's slot, and each slot's bucket and count."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(strings: Strings, starts: np.ndarray, lengths: np.ndarray, buckets: int = BUCKETS) -> Table:
    """Gives equal strings one slot. All occurrences probe the table together, step by step."""
    size = 1 << max(4, int(2 * len(starts)).bit_length())
    keys = strings.keys(starts, lengths)
    owner = np.full(size, -1, np.int32)  # the occurrence that a slot was made for
    place = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(starts))
    while len(left):
        at = place[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        first = owner[at]
        same = (keys[first] == keys[left]) & (lengths[first] == lengths[left])
        sure = np.flatnonzero(same)
        same[sure] = strings.equal(starts[first[sure]], starts[left[sure]], lengths[left[sure]])
        left = left[~same]
        place[left] = (place[left] + 1) & (size - 1)
    used = np.flatnonzero(owner >= 0)
    number = np.empty(size, np.int64)
    number[used] = np.arange(len(used))
    slots = number[place]
    first = owner[used]
    data, ends = strings.data.tobytes(), starts + lengths
    found = [crc32(data[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return Table(slots, np.array(found, np.int64) % buckets, np.bincount(slots, minlength=len(used)))


def _features(part: tx.Slice, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, int, Table]]:
    """The row of each n-gram occurrence, how many are single words (these come first), and their table."""
    inside = tx.ALPHANUMERIC[part.data]
    # Words one space apart, so that every run of words is a string of its own.
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    line = np.where(inside, tx.LOWER[part.data], np.uint8(32))[keep]
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    last_bytes = np.flatnonzero(inside[:-1] & ~inside[1:])
    rows = np.searchsorted(part.offsets, last_bytes, "right") - 1
    for a in range(0, len(starts), BLOCK_WORDS):
        b = min(a + BLOCK_WORDS, len(starts))
        own, begin, length = [], [], []
        for n in range(longest):
            first = np.arange(a, min(b, len(starts) - n))
            first = first[rows[first] == rows[first + n]]
            own.append(rows[first])
            begin.append(starts[first])
            length.append(ends[first + n] - starts[first])
        base = int(starts[a])
        block = Strings(line[base : int(ends[min(b + longest, len(ends)) - 1]) + 1])
        yield np.concatenate(own), b - a, intern(block, np.concatenate(begin) - base, np.concatenate(length), buckets)


def bucket_counts(docs: DataFrame, *, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in tx.slices(batch.column(0)):
                for _, _, table in _features(part, longest, buckets):
                    np.add.at(total, table.buckets, table.counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    # One row for each bucket, however many documents there are.
    for x in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[x.bucket] = x.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _noise(seed: int, name: str | None) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the row's id alone."""
    draw = int(hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))


def scored(docs: DataFrame, gain: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST, seed: int = 42) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each document."""

    def weigh(ids: pa.Array, texts: pa.Array) -> pa.Array:
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for part in tx.slices(texts):
            own = slice(part.first, part.first + part.rows)
            for rows, singles, table in _features(part, longest, len(gain)):
                words[own] += np.bincount(rows[:singles], minlength=part.rows)
                features[own] += np.bincount(rows, minlength=part.rows)
                # Sums of whole numbers below 2**53 are exact in doubles.
                weights[own] += np.bincount(rows, gain[table.buckets][table.slots], part.rows).astype(np.int64)
        noise = np.array([_noise(seed, x) for x in ids.to_pylist()], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(x) for x in (words, features, weights, weights + noise)], ["n_words", "n_features", "weight", "score"]
        )

    weigh.__annotations__ = {"ids": pa.Array, "texts": pa.Array, "return": pa.Array}
    weigh = F.arrow_udf(weigh, "struct<n_words:long,n_features:long,weight:long,score:long>").asNondeterministic()
    return docs.select(
        F.col(id_col).alias(id_col), weigh(F.col(id_col).cast("string"), F.col(text_col)).alias("_w")
    ).select(id_col, "_w.*")


def ranked(rows: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """``rows`` with their rank from 1 in an order of the whole table; rows that tie are told apart arbitrarily.

    Rows are dealt out by ranges of the order and stored, so the ranks before a range
    are the sizes of the ranges before it, and no task sorts more than its own range.
    """
    parts = saved(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.join(F.broadcast(starts), "_part").withColumn(rank_col, own + F.col("_before")).drop("_part", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = 42,
) -> DataFrame:
    """Draws ``percent`` of the documents of ``docs``, those like ``target``'s texts preferred.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and, for drawn documents,
    ``rank`` (1 for the highest score, ties to the smaller id; null for the rest). Both
    tables hold their texts in ``text_col``; words are runs of ASCII letters and digits
    and of all characters beyond ASCII, and A-Z count as a-z.

    One row for each row of ``docs``. Null and empty texts have no features and a weight
    of 0; they and texts of fewer than ``min_words`` words are never drawn. The noise
    depends on the id alone, so rows that repeat an id share it; null ids are kept and
    come last in ties. Other columns are ignored. Without a target all gains come from
    the corpus alone. A text needs about 10 bytes of memory for each of its own.
    """
    counts = {"text_col": text_col, "longest": longest, "buckets": buckets}
    gain = gains(bucket_counts(docs, **counts), bucket_counts(target, **counts))
    rows = saved(scored(docs, gain, id_col=id_col, text_col=text_col, longest=longest, seed=seed), "scores")
    enough = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    drawn = rows.where(enough).count() * percent // 100
    # Documents that are too short come after all others.
    order = [F.when(enough, 0).otherwise(1), F.desc("score"), F.asc_nulls_last(id_col), F.col("n_features"), F.col("weight")]
    return ranked(rows, order, "rank").select(
        id_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    )
