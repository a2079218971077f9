"""Mixing to budgets, against targets found by sharing the excess step by step."""

from __future__ import annotations

from collections import defaultdict

import pytest

from waybill.llm.source_mix import mix_sources, mixed_corpus


def shared_targets(sizes, weights=(1, 2, 3), epochs=3):
    """Share all words by weight; cut what is above its cap and share that again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, spare = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while spare > 1e-9 and left:
        total = sum(weight[s] for s in left)
        for s in left:
            target[s] += spare * weight[s] / total
        spare = 0.0
        for s in list(left):
            if target[s] >= epochs * sizes[s]:
                spare += target[s] - epochs * sizes[s]
                target[s] = float(epochs * sizes[s])
                left.discard(s)
    return target


ROWS = [(i, "w " * (i % 17), None, source) for i, source in enumerate(["b"] * 200 + ["a"] * 30 + ["é"] * 5 + [None] * 20 + ["c"] * 3)]


def test_takes_each_source_to_its_target(documents):
    rows = mix_sources(documents(ROWS)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows)
    wanted = shared_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(wanted[s]) and abs(taken[s] - target[s]) <= 1


def test_corpus_holds_what_is_taken(documents):
    docs = documents(ROWS)
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    words = defaultdict(int)
    for r in mixed_corpus(docs).collect():
        words[r.doc_id] += len(r.text.split())
    assert dict(words) == {k: n for k, n in taken.items() if n}


def test_odd_rows(documents):
    rows = [(1, None), (None, ""), (2, " \t"), (None, None)]
    assert [(r.size, r.target, r.taken) for r in mix_sources(documents(rows)).collect()] == [(0, 0.0, 0)] * 4
    assert mix_sources(documents(rows).where("false")).count() == 0
    same = mix_sources(documents([(1, "a b c", None, "s")] * 4 + [(2, "a b", None, "t")])).collect()
    assert sum(r.taken for r in same) == pytest.approx(14, abs=2) and len({r.taken for r in same if r.doc_id == 1}) == 1


def test_clashing_columns_and_reruns(documents):
    docs = documents(ROWS).withColumnsRenamed({"lang": "key", "n_chars": "target"})
    runs = [{r.doc_id: r.taken for r in mix_sources(docs.repartition(n)).collect()} for n in (2, 5)]
    assert runs[0] == runs[1]
    clashing = documents(ROWS).withColumnsRenamed({"lang": "epoch", "n_chars": "size"})
    lengths = {r.doc_id: r.size for r in clashing.collect()}
    mixed = mixed_corpus(clashing)
    assert mixed.columns == ["doc_id", "text", "source", "size", "epoch"]
    rows = mixed.collect()
    assert rows and all(r.size == lengths[r.doc_id] and r.epoch >= 1 for r in rows)
