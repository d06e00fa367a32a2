"""Mines phrases whose words occur together more often than apart.

Frequent phrases are found in the way of Toivonen: a sample of the documents proposes
frequent words and phrases, and a pass over all documents counts these exactly together
with their negative border, the phrases just outside: all words, and every phrase that
is not proposed itself although both phrases one word shorter are. Where one of the
border turns out frequent, longer phrases may have been missed, so further passes count
what became possible, until a pass finds nothing new. So the sample decides how many
passes there are, not the result.

Workers look up frequent phrases in a bitmap of their fingerprints whose size is fixed.
The more phrases there are, the more others share their bits and are counted for
nothing; none is missed. The final counts are taken by the phrases' own letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import text as tx
from roadlens.llm.storage import saved

MIN_COUNT = 30
LONGEST = 4
#: Share of the documents that proposes phrases, and how far below its share of ``min_count`` they may lie.
SAMPLE = 0.2
SLACK = 0.5

BITS = 1 << 27
#: Occurrences that a worker sorts at a time.
BUFFER = 3_000_000
_BITMAP_BITS = 8 * 4096  # of Spark's bitmap functions

_byte = np.arange(256)
#: Bytes that end a piece of text, which no phrase crosses, and bytes of words.
PIECE_END = np.isin(_byte, [*b".,;:!?", *range(10, 14)])
WORD = ~(PIECE_END | np.isin(_byte, [*b" \t"]))


class Bitmap:
    """A set of fingerprints that may also hold others with equal last bits."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def has(self, names: np.ndarray) -> np.ndarray:
        at = (names & np.uint64(BITS - 1)).astype(np.int64)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    @classmethod
    def of(cls, names: DataFrame) -> Bitmap:
        """The set of a column ``name``, put together where its rows are; the driver gets ``BITS`` bits at most."""
        at = F.col("name").bitwiseAND(F.lit(BITS - 1)) + 1
        parts = names.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
        )
        data = np.zeros(BITS // 8, np.uint8)
        size = _BITMAP_BITS // 8
        for x in parts.toLocalIterator():
            data[(x.part - 1) * size : x.part * size] = np.frombuffer(x.bits, np.uint8)
        return cls(data)


class _Phrases:
    """Words of a slice with their row and piece, and the names of the phrases that they begin."""

    def __init__(self, part: tx.Slice, langs: np.ndarray, longest: int):
        self._longest = longest
        self.words = tx.words(part, WORD)
        self._pieces = np.cumsum(PIECE_END[part.data])[self.words.starts]
        # Every language counts by itself.
        self._lang = langs[part.first : part.first + part.rows][self.words.rows()]

    def names(self, n: int) -> np.ndarray:
        """A name for each word but the last ``n`` - 1; those of the longest phrases have the first bit set."""
        found = tx.phrase_names(self.words.names, n)
        return tx.mix(found + self._lang[: len(found)] + np.uint64(n)) >> np.uint64(1) | np.uint64((n == self._longest) << 63)

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each one on lie in one piece."""
        count = max(0, len(self._pieces) - n + 1)
        return self._pieces[:count] == self._pieces[n - 1 :][:count]

    def possible(self, frequent: Bitmap) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, where phrases begin whose two phrases of one word less are frequent."""
        yield 1, np.ones(len(self._pieces), bool)
        for n in range(2, self._longest + 1):
            shorter = frequent.has(self.names(n - 1))
            yield n, self.whole(n) & shorter[:-1] & shorter[1:]


def _lang_names(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)
    return names[coded.indices.to_numpy()]


def _counted(names: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each name once, in order, and how often it comes up, or the sum of its counts."""
    if counts is None:
        names.sort()
    else:
        order = np.argsort(names)
        names, counts = names[order], counts[order]
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    first = np.flatnonzero(new)
    if counts is None:
        return names[first], np.diff(first, append=len(names))
    return names[first], np.add.reduceat(counts, first) if len(first) else counts


def _tally(docs: DataFrame, longest: int, least: int, pick: Callable[[_Phrases], Iterable[np.ndarray]]) -> DataFrame:
    """The ``name`` of each phrase that ``pick`` gives at least ``least`` times for the slices of all texts.

    Nearly every name is a rare one, so names travel in arrays, one row for each part of
    their range, rather than in rows of their own.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, (16 * partitions).bit_length())

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = _counted(np.concatenate([np.empty(0, np.uint64), *held]))
        part = names >> np.uint64(64 - bits)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(1 << bits)))
        offsets = np.append(first, len(names)).astype(np.int32)
        columns = [
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets * x.itemsize), pa.py_buffer(x)])
            for x in (names, counts.astype(np.int32))
        ]
        return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), *columns], ["part", "names", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            langs = _lang_names(batch.column(0))
            for part in tx.slices(batch.column(1)):
                held += pick(_Phrases(part, langs, longest))
                if sum(map(len, held)) >= BUFFER:
                    yield packed(held)
                    held = []
        yield packed(held)

    def frequent(names: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        found, total = _counted(np.frombuffer(b"".join(names), np.uint64), np.frombuffer(b"".join(counts), np.int32).astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(found[total >= least].view(np.int64))], ["name"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names, counts = None, [], []
        for batch in batches:
            for part, *own in zip(*(x.to_pylist() for x in batch.columns)):
                if part != now:
                    yield frequent(names, counts)
                    now, names, counts = part, [], []
                names.append(own[0])
                counts.append(own[1])
        yield frequent(names, counts)

    parts = docs.mapInArrow(count, "part int, names binary, counts binary")
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "name long")


def _frequent_names(docs: DataFrame, min_count: int, longest: int, sample: float) -> DataFrame:
    """Names of all phrases that occur at least ``min_count`` times in a language."""
    context = docs.sparkSession.sparkContext

    def short(found: _Phrases) -> Iterator[np.ndarray]:
        for n in range(1, min(2, longest) + 1):
            yield found.names(n)[found.whole(n)]

    least = max(2, int(min_count * sample * SLACK))
    known = Bitmap.of(_tally(docs.sample(sample, 42), longest, least, short))
    before, found = None, None
    while True:
        now = context.broadcast(known)

        def possible(slice_: _Phrases, now=now, before=before) -> Iterator[np.ndarray]:
            counted = before and slice_.possible(before.value)
            for n, here in slice_.possible(now.value):
                yield slice_.names(n)[here & ~next(counted)[1] if counted else here]

        frequent = saved(_tally(docs, longest, min_count, possible), "frequent")
        found = frequent if found is None else found.unionByName(frequent)
        # The longest phrases, whose names are negative, lead to no others.
        grown = Bitmap(known.data | Bitmap.of(frequent.where("name >= 0")).data)
        if np.array_equal(grown.data, known.data):
            return found
        before, known = now, grown


def _spelled(data: np.ndarray, words: tx.Words, first: np.ndarray, n: int) -> pa.Array:
    """The phrases of ``n`` words from each of ``first`` on, in lower case and one space apart."""
    if not len(first):
        return pa.array([], pa.string())
    at = (first[:, None] + np.arange(n)).ravel()
    spaced = np.arange(len(at)) % n < n - 1
    size = words.ends[at] - words.starts[at] + spaced
    ends = np.cumsum(size)
    letters = tx.LOWER[data[np.arange(ends[-1]) + np.repeat(words.starts[at] - ends + size, size)]]
    letters[ends[spaced] - 1] = 32
    offsets = np.concatenate([[0], ends[n - 1 :: n]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters))


def phrase_counts(
    docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, longest: int = LONGEST, sample: float = SAMPLE
) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase that occurs at least ``min_count`` times in its language.

    A row without a phrase has the number of all words of its language. For nulls and
    other odd rows see ``collocations``.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(Bitmap.of(_frequent_names(docs, min_count, longest, sample)))

    def row(langs: pa.Array, at: np.ndarray, phrases: pa.Array, n: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [langs.take(pa.array(at)), phrases, pa.array(np.full(len(at), n, np.int32)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            names_of_langs = _lang_names(langs)
            for part in tx.slices(batch.column(1), 2 * tx.SLICE_BYTES):
                found = _Phrases(part, names_of_langs, longest)
                rows = found.words.rows() + part.first
                yield row(langs, part.first + np.arange(part.rows), pa.nulls(part.rows, pa.string()), 0, np.diff(found.words.first))
                for n in range(1, longest + 1):
                    names = found.names(n)
                    at = np.flatnonzero(found.whole(n) & frequent.value.has(names))
                    _, first, counts = np.unique(names[at], return_index=True, return_counts=True)
                    first = at[first]
                    yield row(langs, rows[first], _spelled(part.data, found.words, first, n), n, counts)

    counts = docs.mapInArrow(spell, "lang string, phrase string, words int, n long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | F.col("phrase").isNull())


def _without_parts(candidates: DataFrame, percent: int) -> DataFrame:
    """Drops phrases that mostly occur inside a longer one: ``percent`` or more of their occurrences."""
    words = F.split("phrase", " ")
    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
        )
    )
    longer = candidates.where("words > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("_longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = F.col("_longer").isNull() | (100 * F.col("_longer") < percent * F.col("a"))
    return candidates.join(longer, ["lang", "phrase"], "left").where(kept).drop("_longer")


def collocations(
    docs: DataFrame,
    *,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    top: int = 2000,
    part_percent: int = 80,
    sample: float = SAMPLE,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language.

    Words are what spaces and tabs separate, A-Z count as a-z, and phrases do not cross
    ``.,;:!?`` or line ends. A phrase that occurs ``a`` times is cut in two after its
    first, second, ... word; with ``l`` and ``r`` occurrences of the two sides, the cut's
    score is 2,000,000 * a / (l + r), rounded down. The lowest one counts, as a phrase is
    no stronger than its weakest joint. Phrases found ``part_percent`` or more of the time
    inside a longer one are left out. ``n`` is the number of words of the language.

    A null language counts as ``und``; null and empty texts have no words; repeated rows
    count each time; other columns are ignored; ties go by count, then by the phrase's
    bytes. A text needs about 60 bytes of memory for each of its own.
    """
    counts = saved(phrase_counts(docs, lang_col=lang_col, text_col=text_col, min_count=min_count, longest=longest, sample=sample), "phrases")
    total = counts.where("phrase is null").select("lang", F.col("n"))
    sides = counts.where("phrase is not null")
    candidates = _without_parts(sides.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a")), part_percent)
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"),
    )
    cuts = cuts.join(sides.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        sides.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]
    )
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(30, 0)) * 2000000) div (cast(l as decimal(30, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
