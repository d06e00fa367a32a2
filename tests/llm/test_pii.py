"""Personal data against the plain patterns."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roadlens.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    out = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and pii.luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out)


def found(text):
    return [(x.start, pii.KINDS.index(x.kind), x.end) for x in pii.find_spans(text) if x.kind != "iban"]


def test_equals_the_plain_patterns_on_made_up_text():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "é", "_", "(", ")", "300", "00", "+1 (555) 010-9999"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert found(text) == plain(text), text


def test_documents(documents):
    for row in documents.select("text", pii.personal_spans(F.col("text")).alias("s")).collect():
        got = [(x.start, pii.KINDS.index(x.kind), x.end) for x in row.s if x.kind != "iban"]
        assert got == plain(row.text or "")


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 50_000, "+1 " * 50_000, "AB12" * 50_000):
        pii.find_spans(text)


def test_iban_context_and_masks():
    # Published example numbers.
    text = "My IBAN is GB82 WEST 1234 5698 7654 32, mail me@example.org, not GB83 WEST 1234 5698 7654 32"
    assert [(x.kind, x.score) for x in pii.find_spans(text)] == [("iban", 1.0), ("email", 1.0)]
    assert pii.mask(text) == "My IBAN is [iban], mail [email], not GB83 WEST 1234 5698 7654 32"
    assert pii.mask(None) is None and pii.mask("") == ""


def test_ibans_end_where_their_country_says():
    # Published example numbers, and one with a wrong digit.
    for iban in ("AT61 1904 3002 3457 3201", "AT611904300234573201", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"):
        for text in (iban, f"{iban} BIC BKAUATWW", f"pay {iban}, {iban}", f"AB12 {iban} AB12"):
            ends = {text[x.start : x.end] for x in pii.find_spans(text) if x.kind == "iban"}
            assert ends == {iban}, text
        wrong = iban[:4] + ("1" if iban[4] != "1" else "2") + iban[5:]
        assert not [x for x in pii.find_spans(f"{wrong} BIC {iban}9") if x.kind == "iban"]


def test_masks_by_score(spark):
    rows = spark.createDataFrame([("mail a@b.org or see 10.0.0.1 " + "x " * 40,), (None,)], "text string")
    got = [x[0] for x in rows.select(pii.masked(F.col("text"), min_score=0.9)).collect()]
    assert got[0].startswith("mail [email] or see 10.0.0.1") and got[1] is None
