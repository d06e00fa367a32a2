"""Languages of texts as mixtures: each word comes from one of a text's languages.

Byte trigram models of all languages are counted on labelled texts. For a text,
expectation-maximisation estimates the share of each language from the likelihood
of its words. Sets of the most frequent languages are then compared by likelihood
less a penalty for each language, and the best set's largest share names the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm import text as tx

UNKNOWN = "und"
#: Hashed trigrams that a model tells apart.
BUCKETS = 1 << 15
STEPS = 8
#: Languages that one text may be a mixture of.
MAX_LANGUAGES = 3
#: A further language must raise the log-likelihood by this times the logarithm of the number of words.
PENALTY = 2.0

_LETTERS = np.arange(256)
_LETTERS = ((_LETTERS | 32) >= 97) & ((_LETTERS | 32) <= 122) | (_LETTERS >= 128)


class Model(NamedTuple):
    """Log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(part: tx.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams of every word with its borders; each word's first one, each row's first word."""
    folded = np.where(_LETTERS[part.data], part.data | (32 * (part.data < 128)).astype(np.uint8), 32).astype(np.uint32)
    folded = np.concatenate(([32], folded, [32])).astype(np.uint32)
    gram = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D))
    bucket = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    inside = folded[1:-1] != 32
    first = np.flatnonzero(inside & (folded[:-2] == 32))
    place = np.cumsum(inside) - inside
    return bucket[inside], place[first], np.searchsorted(first, part.offsets)


def train(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of every language that ``labelled`` names, counted on all its texts.

    Rows without a language or text teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            named = batch.column(0).dictionary_encode()
            code, names = named.indices.to_numpy(zero_copy_only=False), named.dictionary.to_pylist()
            for part in tx.slices(batch.column(1)):
                bucket, first, rows = _trigrams(part)
                ends = np.append(first, len(bucket))[rows]
                own = np.repeat(code[part.first : part.first + part.rows], np.diff(ends))
                for i in np.unique(own).tolist():
                    counts = np.bincount(bucket[own == i], minlength=BUCKETS)
                    total[names[i]] = total.get(names[i], 0) + counts
        for name, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(counts[some])],
                ["lang", "bucket", "n"],
            )

    rows = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    column = np.searchsorted(languages, rows["lang"].to_numpy()) if languages else np.empty(0, int)
    counts[rows["bucket"].to_numpy(), column] += rows["n"].to_numpy()
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mix(likely: np.ndarray, rows: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each row after some steps, and the log-likelihood of its words."""
    size = np.bincount(rows, minlength=len(share))[:, None]
    for _ in range(STEPS):
        part = likely * share[rows]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / size
    return share, np.add.reduceat(np.log((likely * share[rows]).sum(axis=1)), first)


def classify(part: tx.Slice, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column of the main language of each row, or -1 without letters, and its share."""
    best, score = np.full(part.rows, -1), np.zeros(part.rows)
    bucket, first, rows = _trigrams(part)
    count = np.diff(rows)
    some = np.flatnonzero(count)
    if not len(some) or not weights.shape[1]:
        return best, score
    likely = np.add.reduceat(weights[bucket], first, axis=0)
    likely = np.exp(likely - likely.max(axis=1, keepdims=True)) + 1e-9
    row, first = np.repeat(np.arange(len(some)), count[some]), rows[:-1][some]
    languages = weights.shape[1]
    share, _ = _mix(likely, row, first, np.full((len(some), languages), 1 / languages))
    order = np.argsort(-share, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    value = np.full(len(some), -np.inf)
    for size in range(1, min(MAX_LANGUAGES, languages) + 1):
        chosen, fit = _mix(likely, row, first, (rank < size) / size + 1e-12)
        fit = fit - PENALTY * size * np.log(count[some] + 1)
        better = fit > value
        value[better] = fit[better]
        best[some[better]] = chosen[better].argmax(axis=1)
        score[some[better]] = np.minimum(chosen[better].max(axis=1), 1.0)
    return best, score


def detect(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score``, the language's share of the words, for each text.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts
    if the model knows no language.
    """
    names = [*model.languages, UNKNOWN]

    def compute(texts: pa.Array) -> pa.Array:
        lang, score = [], [np.empty(0)]
        for part in tx.slices(texts):
            best, share = classify(part, model.weights)
            for i in np.flatnonzero(best >= 0).tolist():
                body = part.data[part.offsets[i] : part.offsets[i + 1]]
                # Bytes beyond ASCII need not be letters.
                if not _ASCII_LETTERS[body].any() and not any(map(str.isalpha, body.tobytes().decode(errors="ignore"))):
                    best[i], share[i] = -1, 0.0
            lang += [names[i] for i in best.tolist()]
            score.append(share)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.concatenate(score))], ["lang", "score"])

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "struct<lang:string,score:double>").asNondeterministic()(text)


_ASCII_LETTERS = _LETTERS & (np.arange(256) < 128)
