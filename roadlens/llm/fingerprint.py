"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of these vectors modulo powers of two. So the order of paragraphs does not matter,
and a paragraph is added or taken away by adding or subtracting its vector. Some
lanes are random for each distinct paragraph and tell whether two documents hold
the same ones; the others count its word triples with random signs, so the angle
between two fingerprints tells how alike the documents are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import text as tx

#: Lanes of 64 bits that identify the paragraphs, and lanes of 32 bits that measure likeness.
EXACT_LANES = 4
LIKE_LANES = 128
SHINGLE_WORDS = 3
#: Texts that a worker compares at a time.
BATCH_TEXTS = 256


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of bytes for each text; null counts as empty, which is one empty paragraph."""
    out = [np.empty((0, 8 * EXACT_LANES + 4 * LIKE_LANES), np.uint8)]
    for part in tx.slices(texts):
        ends = np.flatnonzero(part.data == 10)
        row = np.searchsorted(part.offsets, ends, "right") - 1
        begin = np.append(0, ends[:-1] + 1)
        own = tx.Names(part.data).of(begin, ends)
        first = np.searchsorted(row, np.arange(part.rows))
        exact = np.stack([np.add.reduceat(tx.mix(own + np.uint64(i + 1)), first) for i in range(EXACT_LANES)], axis=1)
        found = tx.words(part)
        paragraph = np.searchsorted(ends, found.starts)
        names = tx.phrase_names(found.names, SHINGLE_WORDS)
        whole = np.flatnonzero(paragraph[: len(names)] == paragraph[SHINGLE_WORDS - 1 :][: len(names)])
        count = np.bincount(paragraph, minlength=len(ends))
        short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
        triple = np.concatenate([names[whole], tx.mix(own[short])])
        at = np.concatenate([row[paragraph[whole]], row[short]])
        lane = at * LIKE_LANES + (triple % np.uint64(LIKE_LANES)).astype(np.int64)
        sign = 1.0 - 2.0 * (triple >> np.uint64(63)).astype(np.float64)
        like = np.bincount(lane, sign, part.rows * LIKE_LANES).astype(np.int64).astype(np.int32).reshape(part.rows, -1)
        out.append(np.concatenate([exact.astype("<u8").view(np.uint8), like.astype("<i4").view(np.uint8)], axis=1))
    return np.concatenate(out)


def combine(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint of both documents' paragraphs together, or with -1 of those left without the other's."""
    split = 8 * EXACT_LANES
    exact = (np.frombuffer(x[:split], "<u8") for x in (one, other))
    like = (np.frombuffer(x[split:], "<u4") for x in (one, other))
    change = np.add if sign > 0 else np.subtract
    return change(*exact).tobytes() + change(*like).tobytes()


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """From 0 to 1 for each pair of rows: 1 for equal fingerprints, else the cosine of their counts."""
    a, b = (np.ascontiguousarray(x[:, 8 * EXACT_LANES :]).view("<i4").astype(np.float64) for x in (one, other))
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.divide((a * b).sum(axis=1), size, out=np.zeros(len(a)), where=size > 0)
    return np.where((one == other).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def _ordered(docs: DataFrame, id_col: str, text_col: str, ranges: int | None) -> DataFrame:
    """Texts sorted within ranges of the id; the first of each range is a guest at the end of the range before."""
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    def ranged(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    ranged.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    within = F.arrow_udf(ranged, "int")
    heads = sorted((x.part, x.id) for x in rows.select("id", within("id").alias("part")).groupBy("part").agg(F.min("id").alias("id")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    def targets(ids: pa.Array) -> pa.Array:
        return pa.array([[p, before[i]] if i in before else [p] for i, p in zip(ids.to_pylist(), ranged(ids).to_pylist())], pa.list_(pa.int32()))

    targets.__annotations__ = {"ids": pa.Array, "return": pa.Array}

    return (
        rows.select("id", "text", F.posexplode(F.arrow_udf(targets, "array<int>")("id")).alias("guest", "part"))
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "guest", "id", "text")
        .select("part", "guest", "id", "text")
    )


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None], list[str | None]]]:
    """Ids, texts and next texts, some rows at a time."""
    last: list = []
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_TEXTS):
            own = [x.to_pylist() for x in batch.slice(i, BATCH_TEXTS).columns]
            if last:
                own = [[x, *column] for x, column in zip(last, own)]
            part, guest, ids, texts = own
            last = [x[-1] for x in own]
            keep = [i for i in range(len(ids) - 1) if part[i] == part[i + 1] and not guest[i]]
            yield [ids[i] for i in keep], [texts[i] for i in keep], [texts[i + 1] for i in keep]


def with_next_text(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """``id``, ``text`` and ``next_text``, the text of the next higher id; the last one's is the first.

    Documents are dealt out by ranges of the id, and the first of each range goes to
    the range before as well. Equal ids follow each other by text; rows whose id is
    null are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, following in _paired(batches):
            columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "next_text"])

    return _ordered(docs, id_col, text_col, ranges).mapInArrow(run, "id long, text string, next_text string")


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the next text."""
    count = len(text) // 4
    return text[: len(text) - count] + following[:count]


def compare_edited(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text and its edited form, and how alike they are.

    The edited form ends with the beginning of the next text (see ``with_next_text``)
    instead of its own last quarter. Besides ``id_col`` and the two fingerprints (in
    hex) there are ``n_chars``, the edited text's SHA-256, and the likeness of the
    text to its edited form and to the next text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, following in _paired(batches):
            a, b = ([x or "" for x in column] for column in (texts, following))
            edited = [_edited(x, y) for x, y in zip(a, b)]
            one, two, three = (fingerprints(pa.array(x, pa.string())) for x in (a, edited, b))
            columns = [
                pa.array(ids, pa.int64()),
                pa.array([len(x) for x in a], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array([x.tobytes().hex() for x in one], pa.string()),
                pa.array([x.tobytes().hex() for x in two], pa.string()),
                pa.array(likeness(one, two)),
                pa.array(likeness(one, three)),
            ]
            names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _ordered(docs, id_col, text_col, ranges).mapInArrow(run, kind).withColumnRenamed("id", id_col)
