"""Ids of texts put together from their words are those that the tokenizer itself gives."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from waybill.llm import tokens
from waybill.llm.tokens import WordIds, tokenizer_file


def split_ids(words: WordIds, texts: list[str]) -> list[list[int]]:
    ids, counts = words.ids(pa.array(texts, pa.string()))
    found = iter(ids.tolist())
    return [[next(found) for _ in range(n)] for n in counts.tolist()]


def test_ids_are_those_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PARTS", 300)
    monkeypatch.setattr(tokens, "TOGETHER", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    cased = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    cased.normalizer = normalizers.NFC()
    # Made up for the test: words of odd letters, blanks and control strings.
    letters = [*"abXYéßÖÿ'!.,<|>&# \t\n\x0b\x1c\x85\xa0İΩ漢🙂́²01~_", "<|endoftext|>", "don't", " The,"]
    rng = random.Random(1)
    for own, cuts in ((tokenizer, True), (cased, False)):
        words = WordIds(own)
        assert words.cuts == cuts
        for _ in range(5):
            texts = ["", *("".join(rng.choices(letters, k=rng.choice([0, 1, 5, 90]))) for _ in range(60)), " "]
            assert split_ids(words, texts) == [own.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_differ_by_capitals_or_punctuation_are_worked_out_once():
    words = WordIds(Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")))
    words.ids(pa.array(["Lorem lorem, LOREM. (ipsum", "lorem. Lorem, dolor,"]))
    assert set(words.number) == {"lorem", "dolor", "(ipsum", "", ",", "."}
