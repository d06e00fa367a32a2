"""Licence phrases against a plain search; notices by their own texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from roadlens.llm.licences import PHRASES, TEMPLATES, Automaton, licences
from tests.llm.test_decontaminate import words


def test_phrases_equal_a_plain_search(spark, documents):
    made = [
        (1, "The MIT License, the mit-license; CC BY CC BY. GNU General Public License"),
        (2, "gnu general public apache license mit mit license"),
        (3, "MIT"),
        (4, "license"),
    ]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(-k, x) for k, x in made], "doc_id long, text string"))
    for row in rows.select("text", licences(F.col("text")).alias("f")).collect():
        own = words(row.text)
        want = sorted(
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(own))
            if own[i : i + len(phrase.split())] == phrase.split()
        )
        assert row.f.n_words == len(own)
        assert sorted((x.word, x.label) for x in row.f.phrases) == want


def test_notices_are_recognised_with_a_few_changes(spark):
    rows = [(label, "Some code. " + re.sub(r"\b(any|may|copy)\b", "no", text) + " More.") for label, text in TEMPLATES.items()]
    found = spark.createDataFrame(rows, "label string, text string").select("label", licences(F.col("text")).alias("f")).collect()
    for row in found:
        assert row.label in {x.label for x in row.f.spans}, row


def test_phrases_of_one_word(spark):
    rows = spark.createDataFrame([("Free, as in MIT or BSD.",)], "text string")
    found = rows.select(licences(F.col("text"), phrases={"mit": "mit", "bsd": "bsd"}).alias("f")).first().f
    assert [(x.word, x.label) for x in found.phrases] == [(3, "mit"), (5, "bsd")]


def test_automaton_knows_every_run():
    sequences = [[1, 2, 3, 1, 2], [2, 3, 4], [1, 1, 1, 2]]
    runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    automaton = Automaton(sequences)
    text = [1, 1, 2, 3, 1, 2, 3, 4, 5, 1, 1, 1, 1, 2, 2, 3]
    state = length = 0
    for i, word in enumerate(text):
        state, length = automaton.advance(state, length, word)
        assert length == max((n for n in range(1, i + 2) if tuple(text[i + 1 - n : i + 1]) in runs), default=0)


def test_no_rows(no_documents):
    assert no_documents.select(licences(F.col("text"))).count() == 0
