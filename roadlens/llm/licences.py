"""Licence statements in texts, matched against a suffix automaton of licence templates.

The automaton reads a text word by word and knows at every word the longest run up
to it that occurs in some template. Long runs of one template that follow each
other closely are chained into a span, and the share of the template that the span
covers decides whether the text states that licence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.llm import text as tx

#: Phrases that name a licence wherever their words stand together, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening passages of common licence notices, by label.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
}

#: Words of a run that counts as long, words between two runs of a chain, and the share of a template to cover.
RUN_WORDS = 4
GAP_WORDS = 6
COVERAGE = 0.6

_RESULT = (
    "struct<n_words:bigint,phrases:array<struct<word:int,label:string>>,"
    "spans:array<struct<first:int,last:int,label:string,coverage:double>>>"
)


class Run(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a text equal those up to ``until`` of a template."""

    start: int
    end: int
    template: int
    until: int


class Automaton:
    """The generalised suffix automaton of some sequences of words."""

    def __init__(self, sequences: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, where its longest string first ended: in which sequence, and after how many words.
        self.seen: list[dict[int, int]] = [{}]
        ends = []
        for k, words in enumerate(sequences):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.seen[last].setdefault(k, i + 1)
            ends.append(last)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for k, i in self.seen[state].items():
                self.seen[self.link[state]].setdefault(k, i)
        self.ends = ends

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.seen.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the string of ``state`` and ``word`` alone, cloned from a longer one if need be."""
        old = self.step[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        clone = self._new(self.length[state] + 1, dict(self.step[old]), self.link[old])
        self.link[old] = clone
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def advance(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest known run after one more word."""
        while word not in self.step[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.step[state][word], length + 1


class Scanner:
    """Phrases and templates made ready for the search."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.labels = [*phrases.values(), *templates]
        names = []
        for part in tx.slices(pa.array([*phrases, *templates.values()])):
            found = tx.words(part)
            names += np.split(found.names, found.first[1:-1])
        self.words = np.unique(np.concatenate(names))
        self.sizes = [len(x) for x in names]
        self.automaton = Automaton([np.searchsorted(self.words, x).tolist() for x in names])
        self.phrases = len(phrases)
        self.shortest = min([RUN_WORDS, *self.sizes[: self.phrases]])
        #: For each state, the phrases that end its strings.
        self.final: list[list[int]] = [[] for _ in self.automaton.link]
        own: dict[int, list[int]] = {}
        for k in range(self.phrases):
            own.setdefault(self.automaton.ends[k], []).append(k)
        for state in range(1, len(self.final)):
            at = state
            while at > 0:
                self.final[state] += own.get(at, [])
                at = self.automaton.link[at]

    def scan(self, codes: list[int], first: int) -> tuple[list[tuple[int, int]], list[Run]]:
        """Places of phrases, and long runs, in consecutive known words that begin at word ``first``."""
        a, places, runs = self.automaton, [], []
        state = length = 0
        for i, code in enumerate(codes, first):
            after, longer = a.advance(state, length, code)
            if longer <= length and length >= RUN_WORDS:
                runs += [Run(i - length, i, k, until) for k, until in a.seen[state].items() if k >= self.phrases]
            state, length = after, longer
            for k in self.final[state]:
                if self.sizes[k] <= length:
                    places.append((i - self.sizes[k] + 1, k))
        if length >= RUN_WORDS:
            end = first + len(codes)
            runs += [Run(end - length, end, k, until) for k, until in a.seen[state].items() if k >= self.phrases]
        return places, runs

    def chain(self, runs: list[Run]) -> list[dict]:
        """Spans of a text that cover enough of a template, its runs in the template's order."""
        spans, opened = [], {}
        for run in sorted(runs):
            last = opened.get(run.template)
            size = run.end - run.start
            if last and run.start - last["last"] <= GAP_WORDS + 1 and run.until > last["until"]:
                last["words"] += min(size, run.end - 1 - last["last"])
                last["last"], last["until"] = max(last["last"], run.end - 1), run.until
            else:
                last = {"first": run.start, "last": run.end - 1, "until": run.until, "words": size, "template": run.template}
                opened[run.template] = last
                spans.append(last)
        return [
            {"first": x["first"], "last": x["last"], "label": self.labels[x["template"]], "coverage": share}
            for x in spans
            if (share := min(1.0, x["words"] / self.sizes[x["template"]])) >= COVERAGE
        ]


def licences(
    text: Column, *, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> Column:
    """A struct for each text: ``n_words``, ``phrases`` found and template ``spans``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z read as a-z,
    and counted from 0. ``phrases`` has every place of a phrase with its label;
    ``spans`` has first and last word, label and covered share of each template
    recognised. Null and empty texts have neither.
    """
    scanner = Scanner(phrases, templates)

    def compute(texts: pa.Array) -> pa.Array:
        total, places, spans = [np.empty(0, np.int64)], [], []
        for part in tx.slices(texts):
            found = tx.words(part)
            total.append(np.diff(found.first))
            row = found.rows()
            code = np.searchsorted(scanner.words, found.names)
            known = scanner.words[np.minimum(code, len(scanner.words) - 1)] == found.names
            at = np.flatnonzero(known)
            # Consecutive known words of one text; fewer than any phrase has match nothing.
            new = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1
            begin, end = np.append(0, new), np.append(new, len(at))
            long = end - begin >= scanner.shortest
            by_row: dict[int, tuple[list, list]] = {}
            for i, j in zip(begin[long].tolist(), end[long].tolist()):
                own = int(row[at[i]])
                some, runs = scanner.scan(code[at[i:j]].tolist(), int(at[i] - found.first[own]))
                if some or runs:
                    mine = by_row.setdefault(own, ([], []))
                    mine[0].extend(some)
                    mine[1].extend(runs)
            for i in range(part.rows):
                some, runs = by_row.get(i, ((), ()))
                places.append([{"word": w, "label": scanner.labels[k]} for w, k in sorted(some)])
                spans.append(scanner.chain(runs) if runs else [])
        place = pa.struct([("word", pa.int32()), ("label", pa.string())])
        span = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("label", pa.string()), ("coverage", pa.float64())])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(total)), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
            ["n_words", "phrases", "spans"],
        )

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, _RESULT).asNondeterministic()(text)
