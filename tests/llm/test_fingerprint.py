"""Fingerprints: equality, order, sums, likeness, and the neighbour of every document."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest

from roadlens.llm import fingerprint as fp


def prints(*texts):
    return [x.tobytes() for x in fp.fingerprints(pa.array(texts, pa.string()))]


def test_order_of_paragraphs_does_not_matter_but_their_number_does():
    one, turned, twice, other = prints("a b c d\ne f\n", "\ne f\na b c d", "a b c d\na b c d\ne f\n", "a b c d\ne g\n")
    assert one == turned
    assert len({one, twice, other}) == 3


def test_paragraphs_are_added_and_taken_away():
    whole, first, rest = prints("a b c d\ne f\ng h i j k", "a b c d", "e f\ng h i j k")
    assert fp.combine(first, rest) == whole
    assert fp.combine(whole, first, -1) == rest


def test_long_texts_of_one_word_are_alike():
    found = fp.fingerprints(pa.array(["word " * 40_000, "word " * 30_000, "word " * 20_000 + "\n" + "word " * 20_000], pa.string()))
    assert fp.likeness(found[:1], found[1:2])[0] > 0.99
    assert fp.likeness(found[:1], found[2:])[0] > 0.99
    half = prints("word " * 20_000)[0]
    assert fp.combine(half, half) == found[2].tobytes()


@pytest.mark.parametrize("ranges", [1, 7])
def test_edited_texts(documents, texts, ranges):
    found = {x.doc_id: x for x in fp.compare_edited(documents, ranges=ranges).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    closer = 0
    for own, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[own] or "", texts[after] or ""
        k = len(text) // 4
        edited = text[: len(text) - k] + following[:k]
        row = found[own]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [row.fingerprint, row.edited_fingerprint] == [x.hex() for x in prints(text, edited)]
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        closer += row.near_edited > row.near_next
    assert closer > 0.9 * len(ids)


def test_few_rows(spark, no_documents):
    assert fp.with_next_text(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "abcd"), (None, "x")], "doc_id long, text string")
    assert [tuple(x) for x in fp.with_next_text(rows).collect()] == [(1, "abcd", "abcd")]
