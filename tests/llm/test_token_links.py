"""Linked tokens against a plain count over every pair of every text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from waybill.llm.token_links import link_tokenizers
from waybill.llm.tokens import byte_letters, tokenizer_file


def _plain(texts: dict) -> tuple[dict, Counter]:
    """Each text's ids and groups, and in how many texts each pair is linked."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, documents = {}, Counter()
    for key, text in texts.items():
        found[key] = None
        a = [(i, spell_a(i)) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, spell_b(i)) for i in second.encode(text)] if text else []
        if not text or {b"".join(x[1] for x in side) for side in (a, b)} != {f" {text}".encode()}:
            continue
        ends = [{sum(len(x[1]) for x in side[: i + 1]): i + 1 for i in range(len(side))} for side in (a, b)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups = [
            ([x[0] for x in a[ends[0].get(p, 0) : ends[0][q]]], [x[0] for x in b[ends[1].get(p, 0) : ends[1][q]]]) for p, q in zip([0, *cuts], cuts)
        ]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        documents.update(links.keys())
        found[key] = len(a), len(b), groups, links
    return found, documents


def test_links_match_a_plain_count(spark, documents):
    rng = random.Random(8)
    words = ["alpha", "Überraschung", "naïve", "x" * 30, "42,000.50", "don't", "😀👍🏽", "漢字かな", "<s>", "<|endoftext|>", "a\nb", "tab\tstop", "é", " x"]
    texts = {i: " ".join(rng.choice(words[: 3 + i % 12]) for _ in range(rng.randrange(1, 40))) for i in range(150)}
    texts |= {900: None, 901: "", 902: " ", 903: "  two  spaces ", 904: "▁", 905: "\n\n", 906: "alpha " * 9000, 907: texts[3], 908: " lead", 909: "trail "}
    docs = documents(list(texts.items())).withColumnRenamed("source", "pair")
    found, counted = _plain(texts)
    best: dict = defaultdict(int)
    for (a, _), n in counted.items():
        best[a] = max(best[a], n)
    rows, pairs = link_tokenizers(docs)
    assert {(p.a, p.b): (p.documents, p.is_best) for p in pairs.collect()} == {p: (n, n == best[p[0]]) for p, n in counted.items()}
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert len(got) == len(texts)
    for key, own in found.items():
        if own is None:
            assert got[key] == (0, 0, 0, 0, 0, 0, ""), key
            continue
        n_a, n_b, groups, links = own
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        scores = sum(m for p, m in links.items() if counted[p] == best[p[0]]), sum(m * counted[p] for p, m in links.items())
        assert got[key] == (n_a, n_b, len(groups), sum(links.values()), *scores, hashlib.sha256(text.encode()).hexdigest()), key


def test_no_documents(spark, documents):
    rows, pairs = link_tokenizers(documents([(1, "a")]).where("false"))
    assert rows.count() == pairs.count() == 0
