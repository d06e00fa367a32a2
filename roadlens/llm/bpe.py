"""Byte-level BPE: texts to token ids and back, from a tokenizer file's merge list.

A text is split into words, and each word starts as one part per byte. Its parts and
the ranks of adjacent pairs lie in two short arrays: the lowest rank is looked up, the
boundary between its parts deleted, and the ranks beside it refreshed, until no pair
can be merged. Long words, for which looking through the whole array each time would
take quadratic time, keep their pairs in a heap instead and end with the same parts.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words, and strings between spaces, whose ids a worker remembers before it starts afresh (about 150 bytes each).
CACHE_WORDS = 150_000
#: Bytes from which a word counts as long.
LONG_WORD = 100

_NEVER = 1 << 40
#: A space that does not stand between two other characters that are no white space.
_ODD_SPACE = regex.compile(r" (?!\S)|(?<!\S) ")


def _newer_characters(splits: Callable[[str], list]) -> str:
    """Letters and digits that the ``regex`` library knows but the tokenizer's own split does not.

    Both follow some version of Unicode. Only characters that Python's older tables
    leave unassigned can differ, so only these are tried.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    young = [x for x in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(x) == "Cn"]
    return "".join(x for x in young if len(splits("a" + x)) > 1 and len(splits("1" + x)) > 1)


def _word_pattern(others: str) -> regex.Pattern:
    """Words of a text, with the letters and digits in ``others`` taken for neither."""
    codes = np.array([ord(x) for x in others], np.int64)
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
    less = "".join(f"{chr(x[0])}-{chr(x[-1])}" for x in runs)
    less = f"--[{less}]" if less else ""
    return regex.compile(
        rf"(?V1)'(?:s|t|re|ve|m|ll|d)| ?[\p{{L}}{less}]+| ?[\p{{N}}{less}]+| ?[^\s[\p{{L}}\p{{N}}{less}]]+|\s+(?!\S)|\s+"
    )


class Vocabulary:
    """Merges, tokens and word pattern of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"] or not plain:
            raise ValueError(f"not a plain byte-level BPE file: {path}")
        # Printable Latin-1 characters stand for their bytes, the characters from 256 on for the rest.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted({*range(256)} - {*shown})
        byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        ids = model["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for character, byte in byte_of.items():
            self.byte_ids[byte] = ids[character]
        merges = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        #: For each id, the rank of the pair that it makes with the next id; and the new id for each rank.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (a, b) in enumerate(merges):
            self.ranks[ids[a]][ids[b]] = rank
        self.made = [ids[a + b] for a, b in merges]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        newer = _newer_characters(Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str)
        self._newer = frozenset(newer)
        self._words = _word_pattern("")
        #: The same for texts with newer characters; it is slower.
        self._careful_words = _word_pattern(newer)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self._known_words: dict[str, bytes] = {}
        self._known_strings: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.byte_ids[x] for x in word]
        if len(parts) >= LONG_WORD:
            return self._merge_long(parts)
        rank_of, made = self.ranks, self.made
        ranks = [rank_of[a].get(b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NEVER:
            at = ranks.index(lowest)
            parts[at] = new = made[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of[parts[at - 1]].get(new, _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of[new].get(parts[at + 1], _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same from a heap of pairs and links between the parts that are left."""
        rank_of, end = self.ranks, len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < end:
                rank = rank_of[parts[at]].get(parts[after[at]])
                if rank is not None:
                    heapq.heappush(heap, (rank, at))

        for at in range(end):
            offer(at)
        while heap:
            rank, at = heapq.heappop(heap)
            gone = after[at]
            if parts[at] < 0 or gone >= end or rank_of[parts[at]].get(parts[gone]) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[gone], after[at] = self.made[rank], -1, after[gone]
            if after[at] < end:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return [x for x in parts if x >= 0]

    def _encode_words(self, text: str) -> bytes:
        known, out = self._known_words, []
        words = self._words if self._newer.isdisjoint(text) else self._careful_words
        for word in words.findall(text):
            own = known.get(word)
            if own is None:
                own = array("i", self.merge(word.encode())).tobytes()
                if len(word) < LONG_WORD:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[word] = own
            out.append(own)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers; special tokens that it spells out get their own id, none are added."""
        known, out = self._known_strings, []
        for piece in self._split.split(text) if self._split else [text]:
            if piece in self.special:
                out.append(array("i", [self.special[piece]]).tobytes())
                continue
            if _ODD_SPACE.search(piece):
                out.append(self._encode_words(piece))
                continue
            # A word always begins at a single space, so what lies between two is encoded by itself.
            first, *strings = piece.split(" ")
            out.append(self._encode_words(first))
            for string in strings:
                own = known.get(string)
                if own is None:
                    own = self._encode_words(" " + string)
                    if len(string) < LONG_WORD:
                        if len(known) >= CACHE_WORDS:
                            known.clear()
                        known[string] = own
                out.append(own)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, special tokens included; bytes that are no UTF-8 show as U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each process."""
    return Vocabulary(path)


def encoded(text: Column, path: str) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts have none.

    ``path`` is a tokenizer file that exists on every machine that runs tasks. A row
    depends on its own text alone. A text needs about 60 bytes of memory a character
    while it is encoded.
    """

    def run(texts: pa.Array) -> pa.Array:
        own = vocabulary(path)
        ids, offsets = bytearray(), [0]
        for text in texts:
            ids += own.encode(text.as_py() or "")
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of a column of token ids; null for null."""

    def run(lists: pa.Array) -> pa.Array:
        own = vocabulary(path)
        # One row at a time, as Python's integers take much more memory than Arrow's.
        return pa.array([own.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string").asNondeterministic()(ids)
