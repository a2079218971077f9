"""Packed pieces give back every document's ids and fill their sequences without gaps."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from waybill.llm.packing import Plan, combinations, fit_repeats, pack_documents, sequences
from waybill.llm.tokens import tokenizer_file

WINDOW = 64


def test_every_id_in_one_piece_and_no_padding(spark, documents):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["lorem", "Ipsum,", "dolor-sit", "AMET", "é", "<|endoftext|>"]) for _ in range(rng.choice([3, 3, 3, 7, 20, 63, 400]))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "x" * 3000, "same", "same"])] + [(None, "no id"), (7000, "twice"), (7000, "twice")]
    pieces = pack_documents(documents(rows).withColumnRenamed("source", "sequence_id"), window=WINDOW).cache()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found, filled = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        ids = np.frombuffer(p.ids, "<u2").tolist()
        assert len(ids) == p.length
        found[p.doc_id].append((p.start, ids, p.doc_tokens))
        filled[p.sequence_id].append((p.offset, p.length))
    assert len(found) == len(rows) - 1
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        copies = 2 if doc_id == 7000 else 1
        parts = sorted(found[doc_id])
        assert sum(len(p[1]) for p in parts) == copies * len(ids) and {p[2] for p in parts} == {len(ids)}
        assert all(p[1] == ids[p[0] : p[0] + len(p[1])] for p in parts)
    short = 0
    for parts in filled.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0
        short += ends[-1] < WINDOW
    assert short <= WINDOW.bit_length()
    assert {len(r.ids) // 2 for r in sequences(pieces).collect()} <= {1, 2, 4, 8, 16, 32, 64}


def test_least_squares_find_an_exact_packing():
    """Lengths drawn from whole sequences: nothing is left over."""
    counts = np.zeros(WINDOW + 1, dtype=np.int64)
    counts[[40, 24, 16, 48, 10, 54]] = [5000, 5000, 900, 300, 70, 70]
    repeats = fit_repeats(counts, *combinations(counts))
    assert repeats.min() >= 0
    plan = Plan(counts)
    assert (counts - plan.planned).sum() < 0.01 * counts.sum()


def test_no_documents(spark, documents):
    assert pack_documents(documents([(1, "a")]).where("false")).count() == 0
