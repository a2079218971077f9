"""Vectorised word and word-window hashes of one text, for use inside tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of these are single bytes in
UTF-8, so the functions work on the encoded text: a few numpy passes per
document and no Python object per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


@lru_cache(maxsize=8)
def multipliers(bits: int, seed: int) -> np.ndarray:
    """``2**bits`` fixed random odd multipliers; a longer table starts with the shorter one."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, size=1 << bits, dtype=np.uint64) | np.uint64(1)


def word_bounds(data: bytes, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, and each word's first byte and end (exclusive);
    ``breaks`` marks the bytes that are in no word."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[raw]
    edges = np.diff(inside)
    return raw, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word: a sum of its bytes, each times the random
    multiplier of its place in the word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    total = np.concatenate(([0], np.cumsum(lengths)))
    places = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    factors = multipliers(max(12, int(lengths.max()).bit_length()), 7)[places]
    terms = factors * (raw[np.repeat(starts, lengths) + places].astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(terms, total[:-1]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive words; entry ``i`` starts at word ``i``.

    Windows of doubled length are combined until their lengths add up to
    ``size``, so the cost grows with the logarithm of the window."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    done, covered, power, length = None, 0, words, 1
    while True:
        if size & length:
            count = len(words) - covered - length + 1
            done = power[:count] if done is None else mix(done[:count] * _MIX + power[covered : covered + count])
            covered += length
            if covered == size:
                return done
        power = mix(power[:-length] * _MIX + power[length:])
        length *= 2


def sliding_least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` values in a row, of which there are enough."""
    least, length = values, 1
    while 2 * length <= count:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    places = len(values) - count + 1
    return np.minimum(least[:places], least[count - length : count - length + places])


def text_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends, hashes)`` of the words of ``text``; a null text has none."""
    raw, starts, ends = word_bounds((text or "").encode("utf-8", "surrogatepass"))
    return raw, starts, ends, word_hashes(raw, starts, ends)
