"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Words play the part of characters. Every run of ``window`` words of a benchmark
item is a pattern. A table of blocks of a few words says how far the search may
skip: a block that no pattern holds lets it jump nearly a whole pattern ahead.
Where a block ends some pattern, the patterns with that suffix and the prefix seen
are looked up, and a direct comparison word by word confirms them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm import text as tx
from roadlens.workspace import checkpoint_root

WINDOW_WORDS = 10
#: Bytes of benchmark text searched for in one pass; its tables take about 20 times as much.
PASS_BYTES = 8_000_000
#: Words that one cursor of the search covers; cursors advance side by side.
CURSOR_WORDS = 512


class Patterns(NamedTuple):
    """Patterns of one length, with their shift table and their suffix buckets."""

    length: int
    block: int
    shift: np.ndarray
    keys: np.ndarray
    windows: np.ndarray
    item_first: np.ndarray
    items: np.ndarray


def _block(names: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Names of the blocks of ``size`` words that end at ``ends``."""
    total = np.zeros(len(ends), np.uint64)
    for i in range(size):
        total = tx.mix(total + names[ends - i] + np.uint64(i))
    return total


def patterns(windows: np.ndarray, items: np.ndarray) -> Patterns:
    """Tables for ``windows`` (a row of word names each) that stem from ``items``."""
    count, length = windows.shape
    block = min(3, length)
    flat = windows.reshape(-1)
    last = np.arange(count) * length + length - 1
    key = _block(flat, last, block) ^ tx.mix(_block(flat, last - length + block, block))
    order = np.lexsort((items, *windows.T, key))
    windows, items, key = windows[order], items[order], key[order]
    new = np.ones(count, bool)
    new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
    again = np.append(True, (items[1:] != items[:-1]) | new[1:])
    shift = np.full(1 << int(8 * count * length).bit_length(), length - block + 1, np.uint16)
    for end in range(block - 1, length):
        at = _block(flat, np.arange(count) * length + end, block) & np.uint64(len(shift) - 1)
        np.minimum.at(shift, at, length - 1 - end)
    return Patterns(length, block, shift, key[new], windows[new], np.append(np.flatnonzero(new[again]), again.sum()), items[again])


def search(names: np.ndarray, rows: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence that lies within one row."""
    mask = np.uint64(len(p.shift) - 1)
    at = np.arange(p.length - 1, len(names), CURSOR_WORDS)
    stop = np.minimum(at + CURSOR_WORDS, len(names))
    hits = []
    while len(at):
        step = p.shift[_block(names, at, p.block) & mask]
        hits.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.concatenate(hits) if hits else np.empty(0, np.int64)
    starts = ends - p.length + 1
    starts = starts[rows[starts] == rows[ends]]
    key = _block(names, starts + p.length - 1, p.block) ^ tx.mix(_block(names, starts + p.block - 1, p.block))
    low, count = np.searchsorted(p.keys, key), 0
    count = np.searchsorted(p.keys, key, "right") - low
    which = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    starts = np.repeat(starts, count)
    same = (names[starts[:, None] + np.arange(p.length)] == p.windows[which]).all(axis=1)
    return starts[same], which[same]


def _tables(texts: list[str], items: np.ndarray, window: int) -> list[Patterns]:
    """Pattern tables of the texts of ``items``; a text of fewer words than ``window`` is one pattern."""
    by_length: dict[int, list] = {}
    for part in tx.slices(pa.array(texts, pa.string())):
        found = tx.words(part)
        rows = found.rows()
        for n in range(1, window + 1):
            first = np.arange(len(rows) - n + 1)
            if n < window:
                first = found.first[:-1][np.diff(found.first) == n]
            else:
                first = first[rows[first] == rows[first + n - 1]]
            if len(first):
                by_length.setdefault(n, []).append((found.names[first[:, None] + np.arange(n)], items[rows[first] + part.first]))
    return [patterns(*(np.concatenate(x) for x in zip(*own))) for own in by_length.values()]


def _overlap(tables, ids: list[str | None]):
    ids = np.array(ids, object)

    def compute(texts: pa.Array) -> pa.Array:
        total, hit, hit_count, item, item_count = [], [], [], [], []
        for part in tx.slices(texts):
            found = tx.words(part)
            rows = found.rows()
            marks = np.zeros(len(rows) + 1, np.int32)
            pairs = [np.empty(0, np.int64)]
            for p in tables.value:
                starts, which = search(found.names, rows, p)
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + p.length, -1)
                count = p.item_first[which + 1] - p.item_first[which]
                at = np.repeat(p.item_first[which] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                pairs.append(np.repeat(rows[starts], count) * len(ids) + p.items[at])
            words = np.flatnonzero(np.cumsum(marks[:-1]))
            pair = np.unique(np.concatenate(pairs))
            pair = pair[[ids[x] is not None for x in pair % len(ids)]] if len(pair) else pair
            total.append(np.diff(found.first))
            hit.append(words - found.first[rows[words]])
            hit_count.append(np.bincount(rows[words], minlength=part.rows))
            item.extend(ids[pair % len(ids)])
            item_count.append(np.bincount(pair // len(ids), minlength=part.rows))
        join = lambda x: np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(join(total)),
                tx.lists(join(hit).astype(np.int32), join(hit_count)),
                tx.lists(pa.array(item, pa.string()), join(item_count)),
            ],
            ["n_words", "hit_words", "item_ids"],
        )

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "struct<n_words:bigint,hit_words:array<int>,item_ids:array<string>>").asNondeterministic()


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    name: str = "overlap",
) -> DataFrame:
    """``docs`` plus a struct column ``name``: ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z read as a-z.
    ``hit_words`` are the positions of words inside an occurrence of ``window``
    consecutive words of an item (of the whole item if it is shorter), and
    ``item_ids`` the distinct items that occur, as sorted strings. Null and empty
    texts have no words; items without words never occur, those without an id count
    for ``hit_words`` only, and rows that repeat an id are one item. A column called ``name`` is replaced.

    The benchmark is collected in parts of about ``pass_bytes``, and the documents
    are searched once for each part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-volume // pass_bytes) or 1
    for i in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == i).orderBy("id").collect()
        ids = list(dict.fromkeys(x.id for x in own))
        number = {x: i for i, x in enumerate(ids)}
        numbers = np.array([number[x.id] for x in own], np.int64)
        tables = spark.sparkContext.broadcast(_tables([x.text for x in own], numbers, window))
        found = _overlap(tables, ids or [None])(F.col(text_col))
        if i:
            checkpoint_root(spark)
            merged = F.struct(
                F.col("_new.n_words"),
                F.array_union(f"{name}.hit_words", "_new.hit_words").alias("hit_words"),
                F.array_sort(F.array_union(f"{name}.item_ids", "_new.item_ids")).alias("item_ids"),
            )
            docs = docs.checkpoint().withColumn("_new", found).withColumn(name, merged).drop("_new")
        else:
            docs = docs.withColumn(name, found)
    return docs
