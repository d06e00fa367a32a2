"""Every stage of the pipeline on odd rows, and the whole of it on a small table."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS

STAGES = dict(corpus_pipeline.STAGES)

STORY = "the old bridge over the river was closed after heavy rain and people had to walk through the forest to reach the town"


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    """Made-up documents, with nulls in any column and columns named like results, beside a real benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    leak = " ".join(benchmark.where("length(text) > 200").orderBy("item_id").first().text.split()[:14])
    texts = [
        *ODD_TEXTS,
        STORY,
        STORY,
        STORY + " again",
        f"Some words of its own. {leak} and others.",
        "Write to someone@example.org about the meeting in the town hall on monday.",
    ]
    rows = [(i, x, ("en", None)[i % 2], (None, "web")[i % 2], None, 5, "x", True) for i, x in enumerate(texts)]
    rows += [rows[-1], *((None, x, None, None, None, None, None, None) for x in (STORY, "Words that no other row has."))]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, id int, overlap string, kept boolean"
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, kinds).write.parquet(f"{path}/documents.parquet")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return sorted((x.doc_id for x in rows.select("doc_id").collect()), key=lambda x: (x is None, x))


def dropped(before, after):
    assert after.schema == before.schema
    left = ids(after)
    return {x for x in ids(before) if x not in left}


FIRST = len(ODD_TEXTS)


def test_texts_in_no_language_go(spark, folder, docs):
    assert dropped(docs, STAGES["language"](spark, docs, folder)) == {0, 1, 2}
    unlabelled = docs.where("lang is null")
    assert dropped(unlabelled, STAGES["language"](spark, unlabelled, folder)) == {1}


def test_missing_and_wrong_languages_are_replaced(spark, folder, data_dir):
    """Some labels of the documents are taken away or swapped for the test."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("lang is not null and n_chars > 200")
    right = {x.doc_id: x.lang for x in docs.collect()}
    languages = sorted(set(right.values()))
    label = {k: languages[languages.index(x) - 1] if k % 10 == 1 else x for k, x in right.items() if k % 5}
    rows = [(x.doc_id, x.text, label.get(x.doc_id)) for x in docs.collect()]
    found = STAGES["language"](spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), folder).collect()
    spoiled = [x for x in found if label.get(x.doc_id) != right[x.doc_id]]
    assert len(languages) > 1 and len(found) == len(rows)
    assert sum(x.lang == right[x.doc_id] for x in found) > 0.95 * len(found)
    assert sum(x.lang == right[x.doc_id] for x in spoiled) > 0.9 * len(spoiled)


def test_one_document_of_each_group_stays(spark, folder, docs):
    found = STAGES["near duplicates"](spark, docs, folder)
    assert dropped(docs, found) == {5, 7, FIRST + 1, FIRST + 2}
    assert len(ids(found)) == len(set(ids(found)))
    assert None in ids(found)


def test_rows_are_told_apart_by_more_than_their_ids(spark, folder):
    one, two = "Nobody had seen the lighthouse keeper since spring.", "Seven boats left the harbour before the storm."
    rows = [(3, STORY), (2, STORY), (2, one), (2, one), (None, STORY), (None, two), (None, two), (None, None)]
    found = STAGES["near duplicates"](spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, STORY), (2, one), (None, two), (None, None)], key=str)


def test_leaks_go(spark, folder, docs):
    assert dropped(docs, STAGES["benchmark leaks"](spark, docs, folder)) == {FIRST + 3}


def test_personal_data_is_masked(spark, folder, docs):
    found = STAGES["personal data"](spark, docs, folder)
    assert not dropped(docs, found)
    rows = {x.doc_id: x for x in found.collect()}
    assert rows[FIRST + 4].text == "Write to [email] about the meeting in the town hall on monday."
    assert rows[FIRST].text == STORY
    assert all(x.n_chars == (None if x.text is None else len(x.text)) for x in rows.values())


def test_every_kept_document_is_packed(spark, folder, docs):
    found = corpus_pipeline.run(spark, folder).collect()
    gone = {0, 1, 2, 5, 7, FIRST + 1, FIRST + 2, FIRST + 3}
    assert {x.doc_id for x in found} == set(ids(docs)) - gone
    assert sum(x.doc_id == FIRST + 4 for x in found) == 1
    places = sorted((x.sequence_id, x.offset, x.length) for x in found)
    for (a, start, size), (b, following, _) in zip(places, places[1:]):
        assert following == (start + size if a == b else 0)


def test_no_rows(spark, folder, docs):
    for stage in STAGES.values():
        assert stage(spark, docs.limit(0), folder).count() == 0
