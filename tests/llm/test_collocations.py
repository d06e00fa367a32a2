"""Phrase mining against plain Python that counts every phrase."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from roadlens.llm import collocations, queries
from tests.llm.conftest import ODD_TEXTS


def expected(docs, least=30, top=2000):
    """Rows by the definition, from (lang, text) pairs."""
    f, n = Counter(), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {x: a for x, a in f.items() if len(x) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                if 100 * a >= 80 * f[inner]:
                    covered.add(inner)
    rows = {}
    for x, a in found.items():
        if x not in covered:
            cuts = [(f[x[: k + 1]], f[(x[0], *x[k + 1 :])], k) for k in range(1, len(x) - 1)]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for l, r, k in cuts)
            rows.setdefault(x[0], []).append((-score, -a, " ".join(x[1:]).encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, own in rows.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(own)[:top])
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("phrases"))
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("lang", "text")
    made = [*ODD_TEXTS, *["rare words seen often together\tHERE, not here: in one text"] * 40, "of course " * 40_000]
    odd = spark.createDataFrame([(["xx", None, "und"][i % 3], x) for i, x in enumerate(made)], "lang string, text string")
    docs.unionByName(odd).selectExpr("lang", "text", "1 as n", "'a' as phrase").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_job_equals_plain_python(spark, tables):
    docs = [(x.lang, x.text) for x in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = sorted(tuple(x) for x in queries.common_phrases(spark, tables).collect())
    assert len(got) > 200
    assert got == expected(docs)


@pytest.mark.parametrize("sample, buffer", [(1e-9, 1000), (1.0, 10**7)])
def test_the_sample_does_not_change_the_result(spark, tables, sample, buffer, monkeypatch):
    monkeypatch.setattr(collocations, "BUFFER", buffer)
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang in ('xx', 'de') or lang is null")
    got = sorted(tuple(x) for x in collocations.collocations(docs, sample=sample, top=50).collect())
    assert got == expected([(x.lang, x.text) for x in docs.collect()], top=50)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None)], empty.schema)).collect() == []
