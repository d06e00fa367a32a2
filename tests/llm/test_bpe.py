"""The merge loop against the tokenizer library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import bpe, queries
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def ids_of(vocabulary, text):
    return np.frombuffer(vocabulary.encode(text), np.int32).tolist()


def test_ids_equal_the_library_on_random_texts(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_WORDS", 50)
    own = bpe.Vocabulary(tokenizer)
    rng = random.Random(4)
    parts = ["the ", " ", " ", "don't", "I'LL", "'s", "  ", "\n", "\t ", "é", "ß", "²", "Ⅷ", "12", "٣", "日本", "　", "!?", "<|endoftext|>", "<|endof", "\x1c", "\xa0", "՘", "Ᲊ", "\U000105c0", "👍🏽", "a"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert ids_of(own, text) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("length", [99, 100, 101, 5000])
def test_long_words_have_the_same_ids(tokenizer, library, length):
    rng = random.Random(length)
    for letters in ("ab", "thesandier", "a", "=-"):
        text = "".join(rng.choices(letters, k=length))
        assert ids_of(bpe.vocabulary(tokenizer), text) == library.encode(text, add_special_tokens=False).ids


def test_half_a_character_decodes_as_in_the_library(tokenizer, library):
    ids = library.encode("日本語👍", add_special_tokens=False).ids
    for end in range(len(ids) + 1):
        assert bpe.vocabulary(tokenizer).decode(ids[:end]) == library.decode(ids[:end], skip_special_tokens=False)


def test_columns_round_trip(documents, texts, tokenizer, library):
    rows = documents.select("doc_id", "text", bpe.encoded(F.col("text"), tokenizer).alias("ids")).select(
        "*", bpe.decoded(F.col("ids"), tokenizer).alias("back")
    )
    for x in rows.collect():
        assert x.back == (x.text or "")
        assert x.ids == library.encode(x.text or "", add_special_tokens=False).ids


def test_no_rows_and_no_ids(spark, no_documents, tokenizer):
    assert no_documents.select(bpe.encoded(F.col("text"), tokenizer)).collect() == []
    empty = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [x[0] for x in empty.select(bpe.decoded(F.col("ids"), tokenizer)).collect()] == [None, ""]


def test_job_equals_the_library(spark, tmp_path, library):
    from hashlib import sha256

    docs = spark.createDataFrame(list(enumerate([*ODD_TEXTS, "long word " + "xy" * 400_000])), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {x.doc_id: tuple(x)[1:] for x in queries.encoded_and_decoded(spark, str(tmp_path)).collect()}
    for x in docs.collect():
        ids = library.encode(x.text or "", add_special_tokens=False).ids
        digest = lambda s: sha256(s.encode()).hexdigest()
        assert found.pop(x.doc_id) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert not found
