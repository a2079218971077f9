"""Line counts and rules against plain Python."""

from __future__ import annotations

import random
from collections import Counter

from waybill.llm.line_quality import clean_lines, score_lines


def plain(text):
    text = text or ""
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.split()]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts(documents):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a", "b", "é|", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(300)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n \n"), (63, "x y " * 5000), (64, "one two\n" * 3)]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in score_lines(documents(rows)).collect()}
    assert got == {i: plain(t) for i, t in rows}


def test_frequent_lines(documents):
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    menu = "Home  About us 20{} contact"
    rows = [(i, f"{menu.format(i)}\n{own(i, 30)}", None, "host") for i in range(6)]
    rows += [(10, f"{menu.format(9)}\n" * 8 + own(10, 3), None, "host"), (11, menu.format(1) + " " + own(11, 30), None, "host")]
    rows += [(20, f"{menu.format(1)}\n{own(20, 30)}", None, "other"), (21, f"{menu.format(1)}\n{own(21, 30)}", None, None)]
    scored = {r.doc_id: (r.n_removed, r.kept) for r in score_lines(documents(rows), max_documents=6, max_repeated_percent=100).collect()}
    assert scored == {**{i: (5, True) for i in range(6)}, 10: (40, False), 11: (0, True), 20: (0, True), 21: (0, True)}
    cleaned = {r.doc_id: r.text for r in clean_lines(documents(rows), max_documents=6, max_repeated_percent=100).collect()}
    assert cleaned[3] == own(3, 30) and cleaned[20] == rows[8][1] and 10 not in cleaned


def test_every_copy_counts_as_a_document(documents):
    text = " ".join(f"w{j}" for j in range(30))
    docs = documents([(i, text, None, "host") for i in range(9)] + [(0, text, None, "host"), (20, text, None, "other")])
    assert {(r.source, r.kept) for r in score_lines(docs, max_documents=9).collect()} == {("host", False), ("other", True)}
    assert all(r.kept for r in score_lines(docs, max_documents=10).collect())


def test_no_rows_and_clashing_columns(documents):
    docs = documents([(1, "a")]).withColumnsRenamed({"lang": "host", "n_chars": "kept"})
    assert score_lines(docs).where("false").count() == 0 and score_lines(docs.where("false")).count() == 0
    assert score_lines(docs).first().kept is False
    clashing = documents([(1, " ".join(f"w{i}" for i in range(30)), "x", "h")]).withColumnsRenamed({"lang": "kept", "n_chars": "frequent"})
    assert clean_lines(clashing).collect() == clashing.collect()
