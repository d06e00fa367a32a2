"""Components against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadlens.llm import near_dedup as nd

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(texts, length, percent):
    sets = {}
    for k, x in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (x or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(x), find(k), find(k) == k) for k, x in sets.items()}


def result(found):
    return {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found.collect()}


@pytest.mark.parametrize("length,similarity", [(3, 0.85), (5, 0.8)])
def test_equals_all_pairs(documents, texts, length, similarity):
    found = nd.near_duplicates(documents, shingle_words=length, min_similarity=similarity)
    assert result(found) == plain(texts, length, round(100 * similarity))


@pytest.mark.parametrize("chunk", [400, 2_000_000])
def test_large_group_without_a_centre_that_reaches_all(spark, chunk):
    # Made-up copies of one text with up to six changed words each: many lie right at the limit.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for k in range(60):
        words = list(base)
        for at in rng.sample(range(120), k % 7):
            words[at] = f"x{rng.randrange(4)}"
        rows.append((k, " ".join(words)))
    found = nd.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, min_similarity=0.85, chunk_shingles=chunk
    )
    assert result(found) == plain(dict(rows), 3, 85)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 1300).astype(np.uint64)
    signatures = nd.super_minhash(np.concatenate([pool[:1000], pool[300:]]), np.array([1000, 1000]), 250)
    assert abs((signatures[0] == signatures[1]).mean() - 700 / 1300) < 0.1


def test_repeated_rows_null_ids_and_chains(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (3, "a b c d"), (None, "a b c d"), (9, None), (8, " ")]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3)
    assert result(found) == {3: (2, 3, True), 5: (2, 3, False), 8: (0, 8, True), 9: (0, 9, True)}
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "id long, root long")
    assert {x.component for x in nd.components(chain).collect()} == {0}


def test_links_between_chunks_grow_with_the_texts():
    words = [f"w{i}" for i in range(40)]
    texts = [(i, i % 2 == 0, " ".join(words[:-1] + [f"end{i}"])) for i in range(60)]
    rows = pa.table({"id": [x[0] for x in texts], "text": [x[2] for x in texts], "open": [x[1] for x in texts]})
    links = nd._compare_across(3, 85)(rows).to_pylist()
    assert sorted(x["id"] for x in links) == list(range(1, 60)) and {x["root"] for x in links} == {0}


def test_an_id_with_several_texts_joins_their_groups(spark):
    rows = [(1, "a b c d"), (7, "a b c d"), (7, "e f g h"), (4, "e f g h"), (7, None), (9, "i j k l")]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3)
    assert result(found) == {1: (2, 1, True), 4: (2, 1, False), 7: (2, 1, False), 9: (2, 9, True)}


def test_no_rows(no_documents):
    assert nd.near_duplicates(no_documents).count() == 0
