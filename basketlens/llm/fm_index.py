"""A compressed full-text index of word sequences, searched for many sequences at once.

The Burrows-Wheeler transform of the words lies in a wavelet matrix: for each bit of a word's number
a row of bits, with their counts every 64. A search goes backward through a sequence, a word at a time,
and narrows the range of text places that begin with the words seen.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, in one step for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        size = int(symbols.max(initial=0)) + 1
        order = symbols.astype(np.int64)
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (order >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % WORD_BITS + WORD_BITS, bool)), bitorder="little")
            packed = packed.view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            order = np.concatenate([order[~ones], order[ones]])
        self.first = np.zeros(size, np.int64)  # where each symbol's run starts behind the last level
        self.first = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            block, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where((symbols >> bit) & 1 == 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._walk(symbols, places) - self.first[symbols]


class FMIndex:
    """An index of sequences with an owner each, for matches of up to ``depth`` words.

    ``text`` has the sequences as numbers from 1, each followed by a 0; ``owners`` has a number for
    each place. Suffixes are sorted by their first words only, as far as matches can reach.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, depth: int):
        n, self.depth = len(text), depth
        ranks, span = [np.unique(text, return_inverse=True)[1].astype(np.int64)], 1
        while span <= depth:
            ahead = np.append(ranks[-1][span:] + 1, np.zeros(min(span, n), np.int64))
            ranks.append(np.unique(ranks[-1] * (n + 2) + ahead, return_inverse=True)[1])
            span *= 2
        places = np.argsort(ranks[-1], kind="stable")
        self.bwt = WaveletMatrix(text[places - 1])
        self.before = np.append(0, np.cumsum(np.bincount(text)))  # places whose word has a smaller number
        self._find_common(places, ranks, n)
        self.least = [owners[places]]  # least owner of 1, 2, 4 ... places from each on
        while 2 << len(self.least) - 1 <= n:
            row, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-step], row[step:]))

    def _find_common(self, places: np.ndarray, ranks: list[np.ndarray], n: int) -> None:
        """How many words neighbouring suffixes share, and the nearest place on each side that shares less."""
        a, b = places[:-1].copy(), places[1:].copy()
        shared = np.zeros(n - 1, np.int64)
        for level in reversed(range(len(ranks))):
            inside = np.maximum(a, b) < n
            same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
            step = same.astype(np.int64) << level
            a, b, shared = a + step, b + step, shared + step
        self.common = np.concatenate([[-1], shared, [-1]])
        self.left, self.right = np.zeros(n + 1, np.int64), np.full(n + 1, n)
        for value in np.unique(shared):
            at, less = np.flatnonzero(self.common == value), np.flatnonzero(self.common < value)
            next_less = np.searchsorted(less, at)
            self.left[at], self.right[at] = less[next_less - 1], less[next_less]

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least owner of each range of places; ranges must not be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            at = level == k
            row = self.least[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger ranges, and how many words their places share."""
        a, b = self.common[low], self.common[high]
        return (np.where(a >= b, self.left[low], low), np.where(b >= a, self.right[high], high), np.maximum(a, b))

    def matches(self, sequences: list[np.ndarray], owners: np.ndarray) -> list[np.ndarray]:
        """Matching statistics: for each place of each sequence, how many words from there on also
        stand somewhere in a sequence of a smaller owner, up to ``depth``."""
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        width = int(sizes.max(initial=0))
        words = np.zeros((len(sequences), width), np.int64)
        found = np.zeros((len(sequences), width), np.int64)
        for row, sequence in zip(words, sequences, strict=True):
            row[width - len(sequence):] = sequence  # all end together, as the search goes backward
        n = len(self.common) - 1
        low, high, length = np.zeros(len(words), np.int64), np.full(len(words), n), np.zeros(len(words), np.int64)
        for column in reversed(range(width)):
            trying = np.flatnonzero(sizes >= width - column)
            full = trying[length[trying] == self.depth]
            a, b, shared = self._shorten(low[full], high[full])
            wider = shared >= self.depth - 1  # else one word less leaves the same range
            low[full], high[full] = np.where(wider, a, low[full]), np.where(wider, b, high[full])
            length[full] -= 1
            while len(trying):
                word = words[trying, column]
                a = self.before[word] + self.bwt.rank(word, low[trying])
                b = self.before[word] + self.bwt.rank(word, high[trying])
                longer = a < b
                longer[longer] = self._least_owner(a[longer], b[longer]) < owners[trying[longer]]
                grown = trying[longer]
                low[grown], high[grown] = a[longer], b[longer]
                length[grown] += 1
                trying = trying[~longer & (length[trying] > 0)]
                low[trying], high[trying], length[trying] = self._shorten(low[trying], high[trying])
            found[:, column] = length
        return [row[width - size:] for row, size in zip(found, sizes, strict=True)]
