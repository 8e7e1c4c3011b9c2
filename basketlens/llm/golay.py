"""The perfect binary Golay code as a fuzzy hash of 23-bit words.

Every 23-bit word lies within 3 bits of exactly one codeword. A word's keys are the codewords
that it and its one-bit neighbours decode to, so words up to 2 bits apart share a key: both are
next to a word in between. Codewords are named by their 12 data bits.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BITS = 23


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << bit - 11
    return word


@cache
def _decoder() -> np.ndarray:
    """For each 23-bit word the data bits of its codeword."""
    errors = np.zeros(2048, np.int32)
    for size in range(4):
        for bits in combinations(range(BITS), size):
            word = sum(1 << b for b in bits)
            errors[_remainder(word)] = word
    rest = np.zeros(1, np.int32)  # remainders of all words, doubled bit by bit
    for bit in range(BITS):
        rest = np.concatenate([rest, rest ^ _remainder(1 << bit)])
    return ((np.arange(1 << BITS, dtype=np.int32) ^ errors[rest]) >> 11).astype(np.int16)


def nearest(words: np.ndarray) -> np.ndarray:
    """The data bits of each word's codeword."""
    return _decoder()[words]


def keys(words: np.ndarray, width: int = BITS) -> np.ndarray:
    """For each word a row of keys, repeated ones as -1; only the low ``width`` bits may differ."""
    found = np.stack([nearest(words), *(nearest(words ^ (1 << b)) for b in range(width))], 1)
    found.sort(axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def low_keys(words: np.ndarray, width: int = BITS) -> np.ndarray:
    """As keys, without those above the word's own codeword; enough for words 1 bit apart.

    Of two such words that decode differently, each has the other's codeword as a key, and
    the lower codeword is kept by both.
    """
    found = keys(words, width)
    return np.where(found > nearest(words)[:, None], -1, found)
