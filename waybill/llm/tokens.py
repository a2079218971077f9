"""Token ids of texts by a public tokenizer, each distinct word worked out once.

A subword tokenizer cuts a text at white space before anything else, so its ids are those
of the words in a row.  Words repeat, and most differ from others only by capitals or by the punctuation behind
them.  Arrow finds the distinct words of the texts in hand and cuts them into letters and punctuation; a table
keeps the ids of these parts.  It is emptied when it would hold more than ``MAX_PARTS`` of them, so its memory
is bounded by that and the texts in hand.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PARTS = 700_000
TOGETHER = 5_000  # parts tokenized in one call
# A word of Latin letters, with any punctuation but apostrophes behind it.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
SMALL = re.compile(r"[a-zß-öø-ÿ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` one after another."""
    ends = np.cumsum(lengths)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable characters
    stand for themselves, the others for letters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class WordIds:
    """Ids of words by ``tokenizer``.  The ids of their parts are kept in one array that grows by doubling."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # A space stays one, as it parts the words that are spelt in byte letters together.
        self.spelling = str.maketrans({byte: letter for letter, byte in byte_letters().items() if byte != 32})
        # Words are cut into parts if the tokenizer treats a few of them so.
        samples = ["The", "STRASSE,", "Größe.", "été...", "ÀÿÞ", "internationalisation", "a!?"]
        self.cuts = True
        letters, tails = (part.to_pylist() for part in self.parts(pa.array(samples)))
        self.cuts = [a + b for a, b in zip(self.encode(letters), self.encode(tails))] == self.general(samples)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.pool, self.starts, self.lengths = np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = 0

    def parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The letters of each word in small form and the punctuation behind them; any other word
        whole, and nothing behind it."""
        if not self.cuts:
            return words, pa.array([""] * len(words), pa.string())
        found = pc.extract_regex(words, PLAIN)
        return pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), words), pc.fill_null(pc.struct_field(found, "tail"), "")

    def general(self, parts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def encode(self, parts: Sequence[str]) -> list[list[int]]:
        """Small letters need none of the general treatment of texts: they can go straight to the
        vocabulary's merges, which takes a third of the time."""
        plain = [self.cuts and SMALL.fullmatch(p) is not None for p in parts]
        others = iter(self.general([p for p, small in zip(parts, plain) if not small]))
        spelt = " ".join(parts).encode("utf-8").decode("latin-1").translate(self.spelling).split(" ")
        return [[t.id for t in self.tokenizer.model.tokenize(s)] if small else next(others) for s, small in zip(spelt, plain)]

    def learn(self, parts: list[str]) -> None:
        # No cycles arise here, so the search for some, which goes through all parts, is spared.
        collects = gc.isenabled()
        gc.disable()
        try:
            found = self.encode(parts)
        finally:
            if collects:
                gc.enable()
        lengths, first = np.fromiter(map(len, found), np.int64, len(found)), len(self.number)
        last, used = first + len(parts), self.used + int(lengths.sum())
        while used > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        while last > len(self.starts):
            self.starts, self.lengths = (np.concatenate((a, np.zeros_like(a))) for a in (self.starts, self.lengths))
        self.pool[self.used : used] = np.fromiter(chain.from_iterable(found), np.int32, used - self.used)
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.number.update(zip(parts, range(first, last)))
        self.used = used

    def numbers(self, parts: list[str]) -> np.ndarray:
        """The places of distinct parts in the table; new ones are worked out together."""
        numbers = np.fromiter(map(self.number.get, parts, repeat(-1)), np.int64, len(parts))
        new = np.flatnonzero(numbers < 0)
        if len(self.number) + len(new) > MAX_PARTS:
            self.clear()
            new = np.arange(len(parts))
        numbers[new] = len(self.number) + np.arange(len(new))
        for first in range(0, len(new), TOGETHER):
            self.learn([parts[i] for i in new[first : first + TOGETHER].tolist()])
        return numbers

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        cut = pc.ascii_split_whitespace(texts)
        words = cut.flatten().dictionary_encode()
        parts = pa.concat_arrays(self.parts(words.dictionary)).dictionary_encode()
        numbers = self.numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        # Letters and tail of a word side by side.
        numbers = numbers.reshape(2, -1).T.ravel()
        pool, lengths = gather(self.pool, self.starts[numbers], self.lengths[numbers]), self.lengths[numbers].reshape(-1, 2).sum(axis=1)
        word = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths[word])))
        breaks = np.concatenate(([0], np.cumsum(pc.list_value_length(cut).to_numpy(), dtype=np.int64)))
        return gather(pool, (np.cumsum(lengths) - lengths)[word], lengths[word]), np.diff(ends[breaks])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Ids of texts by a tokenizer that drops white space, without special tokens added.

    The names of special tokens are tokens wherever they stand, so a word with one is cut by
    the tokenizer as it would be in the text."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(Tokenizer.from_file(path)).ids
