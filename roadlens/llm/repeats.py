"""Passages that occur more than once in a corpus, found by prefix doubling.

A suffix array would sort every byte position by what follows it and move many times
the size of the corpus. Only some positions are ranked here: the anchors, which start
the smallest fingerprint among their neighbours, so that equal passages have equal
anchors. The first rank of an anchor names the text up to the next one. Each round
pairs an anchor's rank with the rank that lies as many anchors on as a rank spans,
sorts the pairs and ranks them anew, which doubles the text compared. Anchors drop out
once their rank is unique, and are done when twice the text might pass the end of an
equal passage.

What is left is checked to the byte. Within each window of ``length`` bytes the
smallest fingerprint of a shorter string stands for it; consecutive windows with one
such key form a stretch. A round groups the stretches by key:

* a key found once rules out its whole stretch;
* stretches that are equal as a whole repeat as a whole;
* the others go to the next round, with longer keys and so shorter stretches,
  until a key is as long as the window and equality is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import text as tx
from roadlens.llm.storage import passing, saved

LENGTH = 400

_ANCHOR = "row long, place int, start int, n int, doublings int, rank long"
_STRETCH = "row long, piece int, start int, n int, key long, whole long"
_SPANS = "array<struct<start:int,end:int>>"
#: Bits of the fingerprint that order positions; the rest holds the position.
_ORDER = np.uint64(0xFFFFFFFF00000000)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span : width - span + count])


def anchors(part: tx.Slice, length: int) -> tuple[np.ndarray, ...]:
    """Row, number in its row, first window, number of windows, doublings and first rank of each anchor.

    A window belongs to the first anchor that its own bytes alone determine.
    """
    width, gram = max(length // 5, 1), max(length // 10, 1)
    reach = length - gram - 3 * width + 3  # as far as equal windows surely share the anchors after their first
    names = tx.Names(part.data)
    sizes = np.diff(part.offsets) - 1  # the line feed is no part of the text
    rows, starts = _positions(part, np.where(sizes < length, 0, sizes - gram - width + 2))
    if not len(rows):
        return (np.empty(0, np.int64),) * 6
    grams = names.of_length(gram)
    ranked = (grams & _ORDER) | np.arange(len(grams), dtype=np.uint64)
    at = (_least(ranked, width)[starts] & ~_ORDER).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])
    at, rows = at[new], rows[new]

    def near(step: int) -> np.ndarray:
        """Whether the anchor ``step`` places on is in the same text and within reach."""
        found = np.zeros(len(at), bool)
        found[:-step] = (rows[step:] == rows[:-step]) & (at[step:] - at[:-step] <= reach)
        return found

    ends = at + gram
    ends[:-1] = np.where(near(1)[:-1], ends[1:], ends[:-1])
    doublings, step = np.zeros(len(at), np.int64), 2
    while step < len(at) and (more := near(step)).any():
        doublings += more
        step *= 2
    first = np.searchsorted(rows, rows)
    own = at - part.offsets[rows]
    last = np.minimum(own - width + 1, sizes[rows] - length)
    start = np.zeros(len(at), np.int64)
    start[1:] = np.where(rows[1:] == rows[:-1], np.maximum(own[:-1] - width + 2, 0), 0)
    return rows, np.arange(len(at)) - first, start, np.maximum(last - start + 1, 0), doublings, names.of(at, ends)


def _positions(part: tx.Slice, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the slice of the first ``sizes`` positions of each text."""
    rows = np.repeat(np.arange(part.rows), sizes)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + part.offsets[rows]


def stretches(part: tx.Slice, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, key and whole name of each stretch."""
    names = tx.Names(part.data)
    count = np.maximum(np.diff(part.offsets) - length, 0)  # the line feed is no part of the text
    rows, starts = _positions(part, count)
    if not len(rows):
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    grams = names.of_length(size)
    ranked = (grams & _ORDER) | np.arange(len(grams), dtype=np.uint64)
    at = (_least(ranked, length - size + 1)[starts] & ~_ORDER).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    low, high, at = starts[first], starts[last], at[first]
    shape = ((at - low) << 32 | (high - low)).astype(np.uint64)
    whole = tx.mix(names.of(low, high + length) ^ tx.mix(shape))
    return rows[first], low - part.offsets[rows[first]], high - low + 1, grams[at], whole


def _anchor(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy(zero_copy_only=False)
            for part in tx.slices(batch.column(1)):
                own, *numbers, rank = anchors(part, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[own + part.first]),
                        *(pa.array(x.astype(np.int32)) for x in numbers),
                        pa.array(rank.view(np.int64)),
                    ],
                    ["row", "place", "start", "n", "doublings", "rank"],
                )

    return run


def _reranked(table: DataFrame, keys: list[str], write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows whose ``keys`` others have too, with the place of these keys in sorted order as ``rank``."""
    shared = write(table.groupBy(keys).agg(F.count("*").alias("copies")).where("copies > 1").select(keys))
    ranks = shared.orderBy(keys).withColumn("new", F.monotonically_increasing_id())
    return write(table.join(ranks, keys).select("row", "place", "start", "n", "doublings", F.col("new").alias("rank")))


def _doubled(texts: DataFrame, length: int) -> DataFrame:
    """Windows (``row``, ``start``, ``n``) whose anchor still shares its rank after all its doublings."""
    with passing(texts.sparkSession, "ranks") as write:
        named = write(texts.select("row", "body").mapInArrow(_anchor(length), _ANCHOR))
        ranked = _reranked(named, ["rank"], write)
        done, level = ranked.where("doublings = 0"), 1
        while not (active := ranked.where(F.col("doublings") >= level)).isEmpty():
            # Repeated input rows have the same places and ranks.
            place = (F.col("place") - 2 ** (level - 1)).alias("place")
            later = ranked.groupBy("row", place).agg(F.min("rank").alias("next"))
            ranked = _reranked(write(active.join(later, ["row", "place"])), ["rank", "next"], write)
            done = done.unionByName(ranked.where(F.col("doublings") == level))
            level += 1
        return saved(done.where("n > 0").select("row", "start", "n"), "repeats")


def _name(size: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for part in tx.slices(batch.column(2)):
                own, start, n, key, whole = stretches(part, size, length)
                own = own + part.first
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[own]),
                        pa.array(piece[own]),
                        pa.array((start + piece[own]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["row", "piece", "start", "n", "key", "whole"],
                )

    return run


def _cut(length: int):
    """The texts of the windows that stay open, adjoining ones together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, bodies, opened = (batch.column(i) for i in range(4))
            out = [], [], []
            for row, piece, body, own in zip(rows.to_pylist(), pieces.to_pylist(), bodies.cast(pa.binary()).to_pylist(), opened):
                starts, n = (own.values.field(i).to_numpy() for i in (0, 1))
                for start, end in zip(*(x.tolist() for x in _merge(starts, starts + n))):
                    for column, value in zip(out, (row, start, body[start - piece : end - piece - 1 + length])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.binary())],
                ["row", "piece", "body"],
            )

    return run


def _opened(pieces: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """The parts of ``pieces`` that hold ``windows``."""
    opened = windows.groupBy("row", "piece").agg(F.collect_set(F.struct("start", "n")).alias("open"))
    rest = pieces.join(opened, ["row", "piece"]).select("row", "piece", "body", "open")
    return saved(rest.mapInArrow(_cut(length), "row long, piece int, body binary"), "repeats")


def _round(pieces: DataFrame, size: int, length: int) -> tuple[DataFrame, DataFrame | None]:
    """Stretches known to repeat, and the texts of those still open; none are with keys of full length."""
    named = saved(pieces.mapInArrow(_name(size, length), _STRETCH), "repeats")
    end = (F.col("start") + F.col("n") - 1 + length).alias("end")
    if size == length:
        common = named.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
        return saved(named.join(common, "key", "left_semi").select("row", "start", end), "repeats"), None
    kinds = named.groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first")
    )
    rivals = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    known = kinds.join(rivals, "key", "left").where("copies > 1 or kinds is not null")
    # One copy of each kind goes on, for the others to be compared with.
    chosen = (F.col("copies") == 1) | (F.col("first") == F.struct("row", "start"))
    found = saved(
        named.join(known, ["key", "whole"]).select(
            "row",
            "piece",
            "start",
            "n",
            (F.col("copies") > 1).alias("repeats"),
            (F.col("kinds").isNotNull() & chosen).alias("open"),
        ),
        "repeats",
    )
    return found.where("repeats").select("row", "start", end), _opened(pieces, found.where("open"), length)


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching ranges joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1]


def _remove(texts: pa.Array, found: pa.Array) -> pa.Array:
    spans, kept = [], []
    for body, own in zip(texts.cast(pa.binary()).to_pylist(), found):
        body, own = body or b"", own.values
        if own is None or not len(own):
            spans.append([])
            kept.append(body)
            continue
        starts, ends = _merge(own.field("start").to_numpy(), own.field("end").to_numpy())
        starts, ends = starts.tolist(), ends.tolist()
        spans.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
        kept.append(b"".join(body[a:b] for a, b in zip([0, *ends], [*starts, len(body)])))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(spans, span), pa.array(kept, pa.binary())], ["spans", "kept"])


_remove.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id_col``, the ``spans`` of each text covered by repeated strings, and the bytes ``kept``.

    A string of ``length`` UTF-8 bytes repeats if it starts anywhere else in the
    column too, in the same text or another; overlaps count, all copies go, and
    strings never cross texts. ``spans`` are maximal byte ranges, ends exclusive.
    One row for each input row: null and empty texts keep nothing, repeated rows
    are copies of each other, null ids are kept, other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("body"),
        F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("row"),
    )
    pieces = texts.where(F.octet_length("body") >= length).select("row", F.lit(0).alias("piece"), "body")
    pieces = _opened(pieces, _doubled(pieces, length).withColumn("piece", F.lit(0)), length)
    repeated = None
    for size in (length * 7 // 10, length * 9 // 10, length):
        found, pieces = _round(pieces, max(size, 1), length)
        repeated = found if repeated is None else repeated.unionByName(found)
    spans = repeated.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    remove = F.arrow_udf(_remove, f"struct<spans:{_SPANS},kept:binary>").asNondeterministic()
    return (
        texts.join(spans, "row", "left")
        .select("id", remove("body", "found").alias("r"))
        .select(F.col("id").alias(id_col), "r.spans", "r.kept")
    )
