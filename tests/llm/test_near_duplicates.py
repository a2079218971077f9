"""Links and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from waybill.llm import near_duplicates as nd


def brute_force(rows, threshold=0.8):
    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    linked = {i: {j for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in range(len(rows))}
    group = {}
    for i in linked:
        if i not in group:
            stack = [i]
            while stack:
                k = stack.pop()
                if k not in group:
                    group[k] = i
                    stack += linked[k]
    return {rows[i][0]: (rows[group[i]][0], len(linked[i])) for i in linked}


def near_copies(rng, n, base=80, edits=6):
    text = [f"w{rng.randrange(500)}" for _ in range(base)]
    for _ in range(n):
        words = list(text)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(base)] = f"x{rng.randrange(500)}"
        yield " ".join(words)


@pytest.mark.parametrize("block", [256, 7])
def test_matches_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(4)
    texts = [*near_copies(rng, 60), *near_copies(rng, 3), *near_copies(rng, 2), "a b", "a b", "a b c", None, "", " ", *next(iter([list(near_copies(rng, 1)) * 5]))]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(documents(rows), recall=0.999999, threshold=0.8).collect()}
    assert got == brute_force(rows)


def test_one_of_each_group_stays(documents):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, None), (6, ""), (None, "q r s"), (None, "q r s"), (7, "other words here")]
    docs = documents(rows).withColumnsRenamed({"lang": "set_id", "source": "class_id"})
    kept = nd.drop_near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(2, rows[1][1]), (5, None), (6, ""), (None, "q r s"), (7, rows[7][1])], key=str)
    assert nd.near_duplicates(docs.where("false")).count() == 0


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = nd.choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99
