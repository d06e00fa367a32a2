"""A token corpus on disk: one wavelet matrix for each shard.

A wavelet matrix holds a sequence of numbers as bit-planes, the highest bits
first; every plane orders the sequence by the bit before. Counting ones up to a
place (rank) leads from plane to plane, which gives single tokens, counts and
places of a token without unpacking the shard. Shards are rows of a Parquet table,
so they go wherever Spark writes, and follow the order of document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tokens import BATCH_TEXTS, encoder

#: Tokens after which a shard is closed; a document is never split.
SHARD_TOKENS = 2_000_000

#: Values that are split at a time, so that they stay in a processor's cache.
_BLOCK = 1 << 17

_SHARD = "part int, shard int, ids array<bigint>, lengths array<bigint>, n_tokens long, bits int, planes binary"


class WaveletMatrix:
    """A sequence of non-negative integers with access, rank and select."""

    def __init__(self, size: int, bits: int, planes: bytes):
        self.size, self.bits = size, bits
        self._planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, split = [], np.empty_like(values)
        for level in reversed(range(bits)):
            ones = (values & values.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones).tobytes())
            zero, one = 0, len(values) - int(np.count_nonzero(ones))
            for i in range(0, len(values), _BLOCK):
                block, high = values[i : i + _BLOCK], ones[i : i + _BLOCK]
                low, high = np.flatnonzero(~high), np.flatnonzero(high)
                # clip spares numpy a copy of the output; all places are valid
                np.take(block, low, out=split[zero : zero + len(low)], mode="clip")
                np.take(block, high, out=split[one : one + len(high)], mode="clip")
                zero, one = zero + len(low), one + len(high)
            values, split = split, values
        return cls(len(values), bits, b"".join(planes))

    def to_bytes(self) -> bytes:
        return self._planes.tobytes()

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if self._ranks is None:
            self._ranks = [np.append(0, np.cumsum(np.bitwise_count(x), dtype=np.int64)) for x in self._planes]
        rest = end & 7
        return int(self._ranks[plane][end >> 3]) + (int(self._planes[plane][end >> 3]) >> (8 - rest)).bit_count() if rest else int(self._ranks[plane][end >> 3])

    def _zeros(self, plane: int) -> int:
        return self.size - self._ones(plane, self.size)

    def __getitem__(self, at: int) -> int:
        value = 0
        for plane in range(self.bits):
            bit = int(self._planes[plane][at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._ones(plane, at)
            at = self._zeros(plane) + ones if bit else at - ones
            value = 2 * value + bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a stretch stand below the last plane."""
        if value >> self.bits:
            return 0, 0
        for plane in range(self.bits):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if value >> (self.bits - 1 - plane) & 1:
                start, end = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` up to ``end``."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def find(self, value: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Places of ``value`` in a stretch, in ascending order."""
        at = np.arange(*self._range(value, start, self.size if end is None else end))
        for plane in reversed(range(self.bits)):
            bits = np.unpackbits(self._planes[plane], count=self.size).view(bool)
            one = value >> (self.bits - 1 - plane) & 1
            at = np.flatnonzero(bits if one else ~bits)[at - (self._zeros(plane) if one else 0)]
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.bits <= 16 else np.uint32
        below = np.zeros(self.size, kind)
        for plane in reversed(range(self.bits)):
            ones = np.unpackbits(self._planes[plane], count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            value = np.empty(self.size, kind)
            value[np.flatnonzero(~ones)] = below[:zeros]
            value[np.flatnonzero(ones)] = below[zeros:] | kind(1 << (self.bits - 1 - plane))
            below = value
        return below


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text, ``end_id`` after each, and write the shards to a new table at ``path``.

    Documents are stored in ascending order of their whole-number ids, equal ids by
    text. Null and empty texts have only the end id. Rows without an id are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
            row = part, shard, ids, [len(x) // 4 for x in texts], matrix.size, matrix.bits, matrix.to_bytes()
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary()
            names = "part", "shard", "ids", "lengths", "n_tokens", "bits", "planes"
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(i, BATCH_TEXTS)
                for own, found in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    ids.append(own)
                    texts.append(found + end)
                    size += len(texts[-1]) // 4
                    if size >= shard_tokens:
                        yield closed()
                        ids, texts, size, shard = [], [], 0, shard + 1
        if ids:
            yield closed()

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .where("id is not null")
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(build, _SHARD)
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, *, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Id, ``start``, ``n_tokens``, ``ids_crc32`` and ``tokens`` of every stored document.

    ``start`` counts the tokens of all documents before it. The checksum covers the
    tokens as little-endian 32-bit integers; without ``with_ids``, these are left out.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    # One row for each part of the table, then for each shard of a part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", inside.alias("inside"), "n_tokens").join(before, "part")
    starts = starts.select("part", "shard", (F.col("before") + F.col("inside")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, ids, lengths, size, bits, planes = (x[row] for x in batch.columns)
                tokens = WaveletMatrix(size.as_py(), bits.as_py(), planes.as_py()).values().astype("<u4")
                length = lengths.values.to_numpy()
                end = np.cumsum(length)
                start = end - length
                body = memoryview(tokens).cast("B")
                sums = [zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(start.tolist(), end.tolist())]
                count = len(sums)
                columns = [
                    pa.array([part.as_py()] * count, pa.int32()),
                    pa.array([shard.as_py()] * count, pa.int32()),
                    ids.values,
                    pa.array(start),
                    pa.array(length),
                    pa.array(sums, pa.int64()),
                ]
                names = ["part", "shard", "id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.append(start, len(tokens)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(tokens.astype(np.int32))))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = "part int, shard int, id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_ids
    found = shards.mapInArrow(unpack, kind).join(F.broadcast(starts), ["part", "shard"])
    extra = ["tokens"] if with_ids else []
    return found.select(F.col("id").alias(id_col), (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *extra)
