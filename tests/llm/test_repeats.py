"""Repeated strings against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from roadlens.llm.repeats import cut_repeats


def plain(texts, length):
    bodies = {k: (x or "").encode() for k, x in texts.items()}
    seen = Counter(x[i : i + length] for x in bodies.values() for i in range(len(x) - length + 1))
    out = {}
    for k, x in bodies.items():
        spans = []
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        kept, at = b"", 0
        for a, b in spans:
            kept, at = kept + x[at:a], b
        out[k] = [tuple(s) for s in spans], kept + x[at:]
    return out


@pytest.mark.parametrize("length", [30, 400])
def test_equals_a_count_of_all_windows(documents, length):
    short = documents.where("text is null or length(text) < 20000")
    texts = {x.doc_id: x.text for x in short.collect()}
    found = {x.doc_id: ([tuple(s) for s in x.spans], bytes(x.kept)) for x in cut_repeats(short, length=length).collect()}
    assert found == plain(texts, length)


def test_passages_in_any_surroundings(spark):
    """Made-up texts of few letters, so that anchors are close, tied or at the edges of passages."""
    draw = random.Random(5)
    passages = ["".join(draw.choices("abé", k=k)) for k in (23, 24, 25, 40, 90)] + ["ab" * 40, "a" * 70]
    texts = {
        i: "".join(draw.choice(passages) if draw.random() < 0.3 else draw.choice("abcdefgh") * draw.randint(1, 9) for _ in range(12))
        for i in range(150)
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x.doc_id: ([tuple(s) for s in x.spans], bytes(x.kept)) for x in cut_repeats(rows, length=25).collect()}
    assert found == plain(texts, 25)


def test_one_very_long_text(spark):
    """A made-up text of 8 MB that holds one passage twice."""
    draw = random.Random(6)
    passage, text = draw.randbytes(300).hex(), draw.randbytes(4_000_000).hex()
    rows = spark.createDataFrame([(1, text[:5000] + passage + text[5000:] + passage)], "doc_id long, text string")
    assert [x.kept.decode() == text for x in cut_repeats(rows).collect()] == [True]


def test_repeated_rows_and_null_ids(spark):
    text = "0123456789" * 3 + "abc"
    rows = spark.createDataFrame([(1, text), (1, text), (None, "xyz"), (2, "z" * 9)], "doc_id long, text string")
    found = cut_repeats(rows, length=20).collect()
    assert sorted((x.doc_id or 0, bytes(x.kept)) for x in found) == [(0, b"xyz"), (1, b""), (1, b""), (2, b"z" * 9)]


def test_no_rows(no_documents):
    assert cut_repeats(no_documents).count() == 0
