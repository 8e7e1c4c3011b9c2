"""Spelling variants: words that differ by one code point, and the common form that each leads to.

Words one edit apart agree in two of three parts: the edit lies in one. So words are dealt out by
pairs of parts, and only words with equal ones meet. There their code points form padded matrices,
compared block by block: two words are one edit apart if their common prefix and suffix together
reach the longer length minus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from basketlens.session import stored


LETTERS = re.compile("[a-zÀ-ÿ]+")
TILE = 64  # words on each side of a tile; fewer where words are very long
TILE_CODES = 1 << 22
COUNTED_AT_ONCE = 200_000


def count_words(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of all texts as (word, n), if they are long and frequent enough.

    Words are runs of LETTERS, with A to Z in lower case. A null text has none. Each task adds up
    its words before they are dealt out, so a frequent word is a row for each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0]:
                if text.is_valid:  # bytes.lower() changes A to Z only
                    counts.update(LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        words, numbers = zip(*kept, strict=True) if kept else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    counted = documents.select(text_col).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _parts(word: Column, longer: Column) -> Column:
    """The keys of a word for pairs whose longer word has a given length: all but one of three parts.

    With thirds ending at a and b, the edit lies before a, from a to b, or from b on.
    """
    third = F.round(longer / 3).cast("int")
    length = F.length(word)
    suffix = lambda size: F.substring(word, length - size + 1, size)
    key = lambda spared, text: F.struct(longer.alias("longer"), F.lit(spared).alias("spared"), text.alias("key"))
    return F.array(key(0, suffix(longer - third)), key(1, F.concat(F.substring(word, F.lit(1), third), suffix(third))),
                   key(2, F.substring(word, F.lit(1), longer - third)))


def _codes(words: list[str], width: int, from_end: bool) -> np.ndarray:
    """A row of code points for each word, padded with zeros before or behind it."""
    place = str.rjust if from_end else str.ljust
    joined = "".join(place(w, width, "\0") for w in words)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each row of one matrix shares with each of the other, from the left."""
    differs = np.ones((len(a), len(b), a.shape[1] + 1), bool)
    np.not_equal(a[:, None], b[None], out=differs[:, :, :-1])
    return differs.argmax(2)


def single_edits(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of words of two blocks: whether one edit leads from one to the other, and
    the length of their common prefix."""
    longest = max(map(len, a + b))
    la, lb = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
    shorter, longer = np.minimum.outer(la, lb), np.maximum.outer(la, lb)
    prefix = np.minimum(_common(_codes(a, longest, False), _codes(b, longest, False)), shorter)
    suffix = _common(_codes(a, longest, True)[:, ::-1], _codes(b, longest, True)[:, ::-1])
    same = (prefix == longer) & (la[:, None] == lb)
    return (prefix + np.minimum(suffix, shorter) >= longer - 1) & (longer - shorter <= 1) & ~same, prefix


def _near_in_groups(words: list[str], counts: np.ndarray, longer: np.ndarray, spared: np.ndarray,
                    group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (both ways) of near words within groups of neighbouring rows."""
    pairs = []
    ends = np.searchsorted(group, group, "right")
    start = 0
    while start < len(words):
        tile = max(1, min(TILE, isqrt(TILE_CODES // int(longer[start]))))
        stop = min(start + tile, len(words))
        for other in range(start, int(ends[stop - 1]), tile):
            # Behind the first tile, only the group that reaches beyond it goes on.
            rows = slice(start if other == start else int(np.searchsorted(group, group[other])), stop)
            rows = slice(max(rows.start, start), stop)
            until = min(other + tile, int(ends[stop - 1]))
            near, prefix = single_edits(words[rows], words[other:until])
            third = np.round(longer[rows] / 3).astype(np.int64)[:, None]
            part = (prefix >= third).astype(np.int64) + (prefix >= longer[rows][:, None] - third)
            size = np.fromiter(map(len, words[rows]), np.int64)[:, None], np.fromiter(map(len, words[other:until]), np.int64)
            near &= (group[rows][:, None] == group[other:until]) & (part == spared[rows][:, None])
            near &= np.maximum(*size) == longer[rows][:, None]  # two shorter words meet elsewhere
            i, j = np.nonzero(near)
            i, j = i + rows.start, j + other
            pairs.append((i, j))
            if other != start:
                pairs.append((j, i))
        start = stop
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) for distinct words with their counts.

    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them, if at
    least twice as frequent as the word; of equal ones the first in order of code points.
    """
    keys = F.explode(F.concat(_parts(F.col("word"), F.length("word")), _parts(F.col("word"), F.length("word") + 1)))
    dealt = (words.select("word", "n", keys.alias("k")).select("word", "n", "k.*")
             .repartition("longer", "spared", "key").sortWithinPartitions("longer", "spared", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole groups are compared; one that may go on waits for the next batch."""
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            group = groups(waiting)
            if start := int(np.searchsorted(group, group[-1])):
                yield from compared(waiting.slice(0, start), group[:start])
                waiting = waiting.slice(start).combine_chunks()
        if waiting is not None:
            yield from compared(waiting, groups(waiting))

    def groups(table: pa.Table) -> np.ndarray:
        changes = np.zeros(len(table), bool)
        for name in ("longer", "spared", "key"):
            values = table[name].combine_chunks()
            changes[1:] |= pa.compute.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        return np.cumsum(changes)

    def compared(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each word, how many near ones this group holds, and the best."""
        alone = np.bincount(group)[group] == 1
        table, group = table.filter(pa.array(~alone)), group[~alone]
        words = table["word"].to_pylist()
        counts, longer, spared = (table[c].to_numpy().astype(np.int64) for c in ("n", "longer", "spared"))
        i, j = _near_in_groups(words, counts, longer, spared, group)
        if not len(i):
            return
        rank = np.argsort(np.argsort(np.array([w.encode() for w in words]), kind="stable"))
        order = np.lexsort((rank[j], -counts[j], i))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
        text = table["word"].combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [text.take(pa.array(i[first])), pa.array(np.diff(np.r_[first, len(i)])), text.take(pa.array(j[first])),
             pa.array(counts[j[first]])], ["word", "n_near", "form", "form_n"])

    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    near = (dealt.mapInArrow(run, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    common = -F.col("best.rank") >= 2 * F.col("n")
    return words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"))


def group_variants(words: DataFrame) -> DataFrame:
    """near_words() with ``root``, the last word when forms are followed from each word on.

    A form is at least twice as frequent, so chains are short, and each pass doubles the steps taken.
    """
    near = stored(near_words(stored(words.select("word", "n"), "words")), "near-words")
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
