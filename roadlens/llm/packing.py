"""Token sequences of fixed length, filled by sum-of-squares packing.

Texts are cut into pieces of at most ``capacity`` tokens. The packer keeps the
number of open sequences for every remaining gap and puts each piece where the sum
of the squares of these numbers becomes smallest, which avoids piling up gaps that
no later piece fits. Pieces are dealt out by a hash to groups of bounded size;
each group leaves a few partly filled sequences at most.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import BATCH_TEXTS, encoder
from roadlens.workspace import checkpoint_root

CAPACITY = 1024
#: Pieces that one task packs.
GROUP_PIECES = 250_000

_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest pieces first; empty ones are not allowed."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        left = count[: capacity + 1 - size]  # open sequences by the gap that would remain
        change = 2 * (left - count[size:]) + 2
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        gap = best + size
        if count[gap]:
            own = bins[gap].pop()
            count[gap] -= 1
        else:
            own, gap, made = made, capacity, made + 1
        sequence[i], offset[i] = own, capacity - gap
        if gap > size:
            bins[gap - size].append(own)
            count[gap - size] += 1
    return sequence, offset


def _cut(tokenizer: str, end_id: int, capacity: int):
    def compute(texts: pa.Array) -> pa.Array:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        rows = []
        for i in range(0, len(texts), BATCH_TEXTS):
            for ids in encode(texts[i : i + BATCH_TEXTS].to_pylist()):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows.append(
                    [
                        {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    ]
                )
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, _PIECES).asNondeterministic()


def _place(capacity: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        group = group.drop_columns(["group"])
        first = key[0].as_py() << 40
        return group.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    return run


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = CAPACITY,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row for each piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``end_id`` follows the tokens of every text, so null and empty texts have one
    token. Longer texts are cut into pieces of ``capacity`` tokens of which the first
    may be shorter; ``start`` counts the text's tokens before a piece. Repeated rows
    are packed one by one, null ids are kept, other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = (
        docs.select(F.col(id_col).alias("id"), _cut(tokenizer, end_id, capacity)(F.col(text_col)).alias("p"))
        .select("id", F.inline("p"))
        .checkpoint()
    )
    groups = -(-pieces.count() // group_pieces) or 1
    kind = pieces.schema["id"].dataType.simpleString()
    placed = (
        pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(
            _place(capacity),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
    return placed.withColumnRenamed("id", id_col)
