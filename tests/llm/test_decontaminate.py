"""Benchmark windows against a plain search of every window."""

from __future__ import annotations

import re

import pytest

from roadlens.llm.decontaminate import with_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(texts, items, window):
    patterns = {}
    for k, x in items:
        own = words(x)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            patterns.setdefault(tuple(own[i : i + window]), set()).add(k)
    sizes = {len(x) for x in patterns}
    out = {}
    for k, x in texts.items():
        own, hit, found = words(x), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if (items_here := patterns.get(tuple(own[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        out[k] = len(own), sorted(hit), sorted(str(y) for y in found if y is not None)
    return out


@pytest.mark.parametrize("pass_bytes", [8_000_000, 3_000])
def test_equals_a_plain_search(spark, documents, texts, data_dir, pass_bytes):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text")
    own = [(900, "Two words"), (901, "one"), (902, None), (903, "..."), (None, "many words and"), (904, "one"), (904, "one"), (904, "Two words")]
    items = items.unionByName(spark.createDataFrame(own, "item_id long, text string"))
    found = with_overlap(documents, items, pass_bytes=pass_bytes, name="kept").select("doc_id", "kept.*").collect()
    got = {x.doc_id: (x.n_words, sorted(x.hit_words), x.item_ids) for x in found}
    want = plain(texts, [tuple(x) for x in items.collect()], 10)
    assert got == want
    assert any(len(x[1]) > 10 for x in want.values())


def test_no_rows(spark, documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert with_overlap(no_documents, none).count() == 0
    assert with_overlap(documents, none).where("size(overlap.hit_words) > 0").count() == 0
