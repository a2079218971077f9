"""Repeated passages against a brute-force search over every window."""

from __future__ import annotations

import random
from collections import Counter

from waybill.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, window):
    found = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in found for i in range(len(w) - window + 1))
    out = []
    for w in found:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append([x for j, x in enumerate(w) if j not in gone])
    return out


def check(docs, rows, window=35, phrase=8):
    got = {(r.doc_id, r.text): (r.n_words, r.kept) for r in remove_repeated_passages(docs, window=window, phrase=phrase).collect()}
    for (key, text, *_), kept in zip(rows, brute_force([r[1] for r in rows], window)):
        assert got[key, text] == (len((text or "").split()), kept)


def test_matches_brute_force(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(90)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 200))]
        if i % 3 == 0:  # part of a shared passage, often at its very edge
            a = rng.randrange(0, 40)
            at = rng.randrange(0, len(words) + 1)
            words[at:at] = passage[a : a + rng.randrange(33, 50)]
        rows.append((i, " ".join(words)))
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, None), (63, ""), (64, " \n\t "), (None, rows[5][1]), (66, " ".join(passage * 3))]
    check(documents(rows), rows)


def test_repeats_inside_one_text_and_small_windows(documents):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randrange(0, 60)))) for i in range(30)]
    check(documents(rows), rows, window=9, phrase=3)


def test_repeated_rows_and_no_rows(documents):
    text = " ".join(f"x{i}" for i in range(40))
    assert [r.kept for r in remove_repeated_passages(documents([(1, text), (1, text)])).collect()] == [[], []]
    assert remove_repeated_passages(documents([(1, text)]).where("false")).count() == 0


def test_clashing_columns(documents):
    docs = documents([(1, "a b")]).withColumnsRenamed({"lang": "text_id", "source": "places", "n_chars": "kept"})
    out = remove_repeated_passages(docs).first()
    assert (out.text_id, out.places, out.n_words, out.kept) == (None, None, 2, ["a", "b"])
