"""Encoding, packing and the token store against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import packing, token_store, tokens
from roadlens.workspace import run_folder


@pytest.fixture(scope="module")
def ids_of(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {k: library.encode(x or "", add_special_tokens=False).ids for k, x in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_library_on_odd_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 20)
    library = Tokenizer.from_file(tokenizer)
    parts = ["a", "thing.", "don't", "x..", ".", ",", "é", "ßü,", "²", "1,0", "\n", "\t", " ", "", "\u3000", "A.\nB", "日本", "<|endoftext|>", "\x1c", "a\xa0b", "I'm,"]
    rng = random.Random(2)
    texts = [" ".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    got = tokens.encoder(tokenizer)([*texts, None])
    assert got == [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in [*texts, ""]]


def test_encoder_equals_the_library_on_punctuation_after_words(tokenizer):
    # Made-up words with runs of marks after them.
    library = Tokenizer.from_file(tokenizer)
    marks = [".", ",###", "!!", "%%%", ".***", "|>", '"', "...", "'", "'.", "_"]
    texts = [f"Zu qwertig{x} qwertig.\nZu{x} é{x} end" for x in marks]
    assert tokens.encoder(tokenizer)(texts) == [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]


def test_encoder_equals_the_library_on_lines(tokenizer):
    # Made-up words with spaces or runs of line feeds between them.
    library = Tokenizer.from_file(tokenizer)
    words = ["qwertig", "Zu", "é,", "end.", "'s", "don't", "12", "(x)", "...", "²a", "日本", "<|endoftext|>", "😀", "Ǆ"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(words) + rng.choice(["", " ", " ", "\n", "\n\n", "\n\n\n", "\n\n\n\n"]) for _ in range(9)) for _ in range(5000)]
    texts += ["\n", "\n\n", "\nZu", "\n\nZu\n", "Zu\n\n\n"]
    assert tokens.encoder(tokenizer)(texts) == [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]


def test_words_beside_a_line_feed_are_encoded_once(tokenizer, monkeypatch):
    calls = []

    class Counting:
        """The library, with a record of what it encodes."""

        def __init__(self, path):
            self.library, self.model = library.from_file(path), self

        def tokenize(self, word):
            calls.append(word)
            return self.library.model.tokenize(word)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return self.library.encode_batch_fast(texts, **options)

    library = Tokenizer
    monkeypatch.setattr("tokenizers.Tokenizer", SimpleNamespace(from_file=Counting))
    words = ["qw" + "ab"[i % 2] * (i + 1) for i in range(20)]
    text = " ".join(f"{a},\n{b}" for a in words for b in words)
    assert tokens.encoder.__wrapped__(tokenizer)([text]) == [np.array(library.from_file(tokenizer).encode(text).ids, "<u4").tobytes()]
    assert len(calls) < 60


def test_special_tokens_in_a_text_have_their_own_id(tokenizer):
    got = tokens.encoder(tokenizer)(["one <|endoftext|> two", "a<|endoftext|>"])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [[505, 220, 50256, 734], [64, 50256]]


@pytest.mark.parametrize("group", [250_000, 60])
def test_packing(documents, ids_of, tokenizer, group):
    rows = packing.pack_sequences(documents, tokenizer, capacity=1024, group_pieces=group).collect()
    by_doc, by_sequence = {}, {}
    for x in rows:
        by_doc.setdefault(x.doc_id, []).append(x)
        by_sequence.setdefault(x.sequence_id, []).append(x)
    assert by_doc.keys() == ids_of.keys()
    for k, own in by_doc.items():
        own.sort(key=lambda x: x.piece)
        ids = [*ids_of[k], 2]
        assert [x.piece for x in own] == list(range(len(own)))
        assert all(x.length == 1024 for x in own[1:]) and sum(x.length for x in own) == len(ids)
        assert all(x.ids_crc32 == crc(ids[x.start : x.start + x.length]) for x in own)
    for own in by_sequence.values():
        own.sort(key=lambda x: x.offset)
        ends = np.cumsum([x.length for x in own])
        assert ends[-1] <= 1024 and [x.offset for x in own] == [0, *ends[:-1]]
    if group > 1000:
        assert len(by_sequence) <= 1.02 * sum(x.length for x in rows) / 1024 + 1


def test_store_reads_back_what_was_written(spark, documents, ids_of, tokenizer):
    path = run_folder(spark, "tokens")
    token_store.write_tokens(documents, path, tokenizer, shard_tokens=5000)
    rows = token_store.read_tokens(spark, path).orderBy("doc_id").collect()
    assert [x.doc_id for x in rows] == sorted(ids_of)
    start = 0
    for x in rows:
        want = [*ids_of[x.doc_id], 0]
        assert (x.start, x.n_tokens, x.ids_crc32, x.tokens) == (start, len(want), crc(want), want)
        start += len(want)


@pytest.mark.parametrize("high", [1, 2, 300, 70_000])
def test_wavelet_matrix(high):
    values = np.random.default_rng(high).integers(0, high, 1003)
    matrix = token_store.WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist()
    for i in (0, 7, 8, 500, 1002):
        assert matrix[i] == values[i]
    for value in {*values[:5].tolist(), high + 1}:
        assert matrix.count(value) == (values == value).sum()
        assert matrix.count(value, 100, 909) == (values[100:909] == value).sum()
        assert matrix.find(value, 100).tolist() == [i for i in range(100, 1003) if values[i] == value]


def test_no_rows(spark, no_documents, tokenizer):
    assert packing.pack_sequences(no_documents, tokenizer).count() == 0
    path = run_folder(spark, "tokens")
    token_store.write_tokens(no_documents, path, tokenizer)
    assert token_store.read_tokens(spark, path).count() == 0
