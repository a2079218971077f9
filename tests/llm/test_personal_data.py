"""Strict matches against Python's regular expressions, and what the trees add.
All names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from waybill.llm.personal_data import KINDS, find_personal_data, fit_trees, redact, with_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        odd, even = [int(d) for d in digits[::-1][::2]], [2 * int(d) for d in digits[::-1][1::2]]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(d - 9 * (d > 9) for d in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if right(k, m[0])]
    return sorted(spans)


def test_strict_matches(documents):
    rng = random.Random(8)
    pieces = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (529) 555-1546", " ", "é😀", "+", "12", "x_y@z-1.org", "..", "\n", "call ", "-", "5"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "7 " * 9000), (303, "7" * 100000 + "@"), (304, "1.2.3.4 " * 700), (305, "a" * 100000), (306, "a@b" + ".c" * 20000)]
    docs = documents(rows).withColumnsRenamed({"lang": "body", "source": "spans"})
    found = find_personal_data(docs, fit_trees(docs)).select("doc_id", "base", "spans").collect()
    got = {r.doc_id: [tuple(s) for s in r.base] for r in found}
    assert got == {i: plain(t) for i, t in rows}
    assert all(set(r.base) <= set(r.spans) for r in found)


def test_adds_likely_spans_and_redacts(documents):
    rng = random.Random(9)
    number = lambda: f"+{rng.randrange(1, 99)} {rng.randrange(200, 999)} {rng.randrange(200, 999)} {rng.randrange(1000, 9999)}"
    rows = [(i, f"phone {number()} or +{rng.randrange(10, 99)} {rng.randrange(9)}") for i in range(400)]
    docs = documents([*rows, (1000, "phone (529) 555-1546, mail a.b@c.de, é"), (1001, None), (1002, "nothing")])
    clean = {r.doc_id: r.text for r in redact(docs, fit_trees(docs)).where(F.col("doc_id") >= 1000).collect()}
    assert clean == {1000: "phone [PHONE], mail [EMAIL], é", 1001: None, 1002: "nothing"}


def test_wide_patterns_see_no_checked_match(documents):
    """Made-up numbers whose parts the wide patterns would match again."""
    docs = documents([(1, "call +1 (743) 555-3824, pay 4111 1111 1111 1111, mail a.b@c.de, ip 1.2.3.4"), (2, "tel (030) 555 1546")])
    wide = {r.row.doc_id: [(s.start, s.end) for s in r.wide] for r in with_spans(docs, "text").collect()}
    assert wide == {1: [], 2: [(4, 18)]}


def test_prose_and_rows_of_numbers_stay(documents):
    """Made-up addresses and numbers, some obfuscated, among prose that looks alike."""
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(400):
        phone = f"(0{rng.randrange(20, 99)}) {rng.randrange(200, 999)} {rng.randrange(1000, 9999)}"
        rows.append((i, f"{word()}@{word()}.org, {word()} (at) {word()} (dot) org; hi @{word()}. See {phone}; {rng.randrange(1900, 1990)} 1999 2000; +12 34"))
    docs = documents([*rows, (1000, "hi @maria. See 1998 1999 2000"), (1001, "write jo (at) example (dot) org; (030) 555 1546")])
    clean = {r.doc_id: r.text for r in redact(docs, fit_trees(docs)).where(F.col("doc_id") >= 1000).collect()}
    assert clean == {1000: "hi @maria. See 1998 1999 2000", 1001: "write [EMAIL]; [PHONE]"}


def test_no_rows(documents):
    docs = documents([(1, "a")]).where("false")
    assert find_personal_data(docs, fit_trees(docs)).count() == 0
