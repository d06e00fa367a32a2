"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

E-mail and IP addresses, payment cards, phone numbers and IBANs are looked for.
Cards must pass the Luhn check and IBANs the mod-97 check. Words near a span that
name its kind raise its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

#: Score of a confirmed span, and of one beside a word of its kind.
PLAIN_SCORE = 0.7
CONTEXT_SCORE = 1.0
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "móvil"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
}

#: Letters and digits of an IBAN by country, as registered under ISO 13616.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27,
    "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25,
    "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33,
    "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

# The possessive runs that start only where a run of digits starts match what the
# plain patterns match, in linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in {*IBAN_LENGTHS.values()}}
_NO_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text hold data of ``kind``."""

    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[0::2]) + sum(2 * x - 9 * (x > 4) for x in values[1::2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    return int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found[0].split(".")):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", found[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
                yield "phone", *found.span()
    for found in _IBAN.finditer(text):
        length = IBAN_LENGTHS.get(found[1])
        rest = length and _IBAN_REST[length].match(text, found.end())
        if rest and mod97((found[0] + rest[0]).replace(" ", "")):
            yield "iban", found.start(), rest.end()


def find_spans(text: str | None) -> list[Span]:
    """Every confirmed span of a text by start, then in the order of ``KINDS``; spans of two kinds may overlap."""
    spans = []
    for kind, start, end in _proposals(text or ""):
        near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
        known = any(re.search(rf"\b{re.escape(x)}", near) for x in CONTEXT_WORDS[kind])
        spans.append(Span(start, end, kind, CONTEXT_SCORE if known else PLAIN_SCORE))
    return sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind)))


def mask(text: str | None, min_score: float = 0.0) -> str | None:
    """The text with each span replaced by its kind, such as ``[email]``; overlapping ones by the first."""
    out, done = [], 0
    for span in find_spans(text):
        if span.score >= min_score and span.end > done:
            out += [text[done : max(done, span.start)], f"[{span.kind}]"]
            done = span.end
    return "".join([*out, text[done:]]) if out else text


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())])
    return pa.array([[x._asdict() for x in find_spans(t)] for t in texts.to_pylist()], pa.list_(kind))


_spans.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def personal_spans(text: Column) -> Column:
    """An array of spans for each text; null and empty texts have none."""
    return F.arrow_udf(_spans, "array<struct<start:int,end:int,kind:string,score:double>>").asNondeterministic()(text)


def masked(text: Column, min_score: float = 0.0) -> Column:
    """Each text with its personal data of at least ``min_score`` masked; null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([mask(x, min_score) for x in texts.to_pylist()], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string").asNondeterministic()(text)
