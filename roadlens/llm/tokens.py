"""Token ids of texts, by a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer never joins text across a single space between two words, nor a
run of letters with the punctuation or line feeds after it, so these always have the
same ids.
Workers keep the ids of the words they met, and the library encodes each new one once.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Runs of letters, and other words, that a worker remembers; at most twice as many of each (about 200 bytes each).
CACHE_WORDS = 150_000

BATCH_TEXTS = 1024

#: Marks that may follow a run of letters. An apostrophe may belong to a contraction.
PUNCTUATION = "".join(chr(x) for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "'")

#: White space other than spaces and line feeds. Searching for one character at a time is much faster than a pattern.
_OTHER_SPACES = [x for x in map(chr, range(0x3001)) if x.isspace() and x not in " \n"]


def _single_spaces(text: str) -> bool:
    """Whether every space stands between two characters that are no white space."""
    if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " ":
        return False
    return not any(map(text.__contains__, _OTHER_SPACES))


def _parted_lines(text: str) -> str:
    """``text`` with a space before each run of line feeds."""
    text = text.replace("\n", " \n")
    while "\n \n" in text:
        text = text.replace("\n \n", "\n\n")
    return text


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of a whole large array begins, and the end of the last."""
    return np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit integers; null counts as empty.

    No special tokens are added; those that a text spells out get their own id. The
    file must exist on every machine that runs tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    tokenize = library.model.tokenize
    # A model's alphabet: printable Latin-1 characters stand for their bytes, the next free ones for the rest.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = np.arange(256, dtype="<u4")
    alphabet[sorted({*range(256)} - {*shown})] = np.arange(256, 512 - len(shown))
    alphabet[10] = 10  # it separates the words to spell
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}
    stems: dict[str, bytes] = {}
    old_stems: dict[str, bytes] = {}
    marks: dict[str, bytes] = {}

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    line_feed = whole(["\n"])[0]

    def letters(words: list[str]) -> list[bytes]:
        """Ids of different words that are runs of letters; of others, nothing."""
        nonlocal stems, old_stems
        if len(stems) > CACHE_WORDS:
            stems, old_stems = {}, stems
        out = list(map(stems.get, words))
        new = []
        for i in [i for i, ids in enumerate(out) if ids is None]:
            out[i] = ids = old_stems.get(words[i])
            if ids is not None:
                stems[words[i]] = ids
            elif words[i].removeprefix("\n").isalpha():
                new.append(i)
            else:
                out[i] = b""
        # A line feed is a word of its own, and no space stands between it and the letters.
        first = [words[i][0] == "\n" for i in new]
        text = "\n".join([words[i][1:] if x else " " + words[i] for i, x in zip(new, first)])
        spelled = alphabet[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le").split("\n")
        for i, x, word in zip(new, first, spelled):
            ids = array("I", [token.id for token in tokenize(word)]).tobytes()
            out[i] = stems[words[i]] = line_feed + ids if x else ids
        return out

    def punctuation(text: str) -> bytes:
        """Ids of the punctuation after a run of letters."""
        ids = marks.get(text)
        if ids is None:
            if len(marks) > CACHE_WORDS // 10:
                marks.clear()
            ids = marks[text] = whole([text])[0]
        return ids

    def others(words: list[str]) -> list[bytes]:
        """Ids of different words of any kind."""
        nonlocal recent, older
        if len(recent) > CACHE_WORDS:
            recent, older = {}, recent
        out = [recent.get(x) or older.get(x) for x in words]
        new = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(new, whole([words[i] if words[i][:1] == "\n" else " " + words[i] for i in new])):
            out[i] = ids
        recent.update(zip(words, out))
        return out

    def ids_of(words: pa.Array) -> pa.Array:
        """Ids of different words, each with a space before it unless it begins with a line feed."""
        trimmed = pc.ascii_rtrim(words, characters=PUNCTUATION)
        kinds = trimmed.dictionary_encode()
        found = letters(_strings(kinds.dictionary))
        kind = kinds.indices.to_numpy()
        odd = np.flatnonzero(~np.fromiter(map(bool, found), bool, len(found))[kind])
        # What follows the letters; it is looked up once for each kind.
        starts, sizes = _offsets(words)[:-1], np.diff(_offsets(trimmed))
        more = np.diff(_offsets(words)) - sizes
        more[odd] = 0
        ends = np.append(0, np.cumsum(more))
        at = np.repeat(starts + sizes - ends[:-1], more) + np.arange(ends[-1])
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[at]
        after = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        follow = pa.array([punctuation(x) if x else b"" for x in _strings(after.dictionary)], pa.large_binary())
        kind = kind.astype(np.int64)
        kind[odd] = len(found) + np.arange(len(odd))
        begin = pa.array(found + others(_strings(words.take(pa.array(odd)))), pa.large_binary())
        return pc.binary_join_element_wise(begin.take(pa.array(kind)), follow.take(after.indices), pa.scalar(b"", pa.large_binary()))

    def encode(texts: list[str | None]) -> list[bytes]:
        # The library makes many small objects, none in cycles: collecting garbage only costs time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return encode_all(texts)
        finally:
            if collecting:
                gc.enable()

    def encode_all(texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        for i in range(0, len(texts), BATCH_TEXTS):
            part = [x or "" for x in texts[i : i + BATCH_TEXTS]]
            plain = [x if _single_spaces(x) else "" for x in part]
            plain = [_parted_lines(x) for x in plain]
            split = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
            words = split.values.dictionary_encode()
            found = ids_of(words.dictionary).take(words.indices)
            # The first word of a text has no space before it. Texts with other spaces are encoded whole.
            heads = whole([x.partition(" ")[0] if x else y for x, y in zip(plain, part)])
            ends = np.frombuffer(found.buffers()[1], np.int64)
            first = split.offsets.to_numpy()
            data = memoryview(found.buffers()[2] or b"")
            out += [head + data[a:b] for head, a, b in zip(heads, ends[first[:-1] + 1].tolist(), ends[first[1:]].tolist())]
        return out

    return encode
