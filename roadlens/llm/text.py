"""Vectorised text helpers shared by the document operators.

Texts are handled as UTF-8 bytes in numpy arrays, a slice of rows at a time, so
memory stays bounded by the slice size or by one text. Strings of bytes and of
words are named by 64-bit polynomial fingerprints: equal strings have equal
names, and different ones collide with a probability of about 2^-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BASE = 0x2545F4914F6CDD1D
_ODD = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser, a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A 64-bit value for each byte, and the same with A-Z valued as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]

_byte = np.arange(256)
#: Each byte, with A-Z as a-z.
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = ((_byte >= 48) & (_byte <= 57)) | ((_byte | 32) >= 97) & ((_byte | 32) <= 122) | (
    _byte >= 128
)
#: Bytes of words that only ASCII white space separates.
NOT_SPACE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))


class Slice(NamedTuple):
    """Consecutive rows: their texts, each followed by a line feed, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of at most ``limit`` bytes, or of one longer text; null counts as empty."""
    if not len(texts):
        return
    whole = pc.fill_null(texts.cast(pa.large_binary()), b"")
    empty, line_feed = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
    lines = pc.binary_join_element_wise(whole, empty, line_feed)
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(lines):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(lines))
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(1 << max(20, int(size).bit_length()), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


class Names:
    """Fingerprints of any stretch of some bytes, from one prefix sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(_BASE, len(data)), out=self._sums[1:])
        self._shift = powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Names of the stretches of ``length`` bytes that start at 0, 1, 2, ..."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._shift[:count])


class Words(NamedTuple):
    """Words of a slice in order: names, byte ranges, and each row's first word."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(part: Slice, letters: np.ndarray = ALPHANUMERIC) -> Words:
    """Maximal runs of ``letters`` bytes; A-Z and a-z have the same names."""
    inside = letters[part.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    return Words(
        Names(part.data, LOWER_VALUES).of(starts, ends),
        starts,
        ends,
        np.searchsorted(starts, part.offsets),
    )


def phrase_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of the runs of ``length`` words that start at word 0, 1, 2, ..."""
    count = max(0, len(names) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += names[i : i + count] * np.uint64(pow(_ODD, i + 1, 2**64))
    return mix(total)


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take ``counts`` of the values in turn."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
