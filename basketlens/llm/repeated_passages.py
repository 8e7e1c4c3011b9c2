"""Removes long passages of words that also stand in an earlier document.

Every window of words has a least phrase, by a hash, and equal windows have the same one. So neighbouring
windows with one least phrase form a passage, and only passages with equal phrases can share a window.
Of passages that are equal as a whole, the first document's stands for all. Those that share only a part
are indexed, phrase by phrase, and each is searched for in the index of its shard: matching statistics
tell how far every place goes on as in an earlier document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.fm_index import FMIndex
from basketlens.llm.shared import SPACES
from basketlens.session import stored

WINDOW = 50
#: Different passages around one phrase that are indexed together; windows around more common ones are dealt out singly.
CROWD = 2000
INDEXED = 200_000  # words in an index, but for the last phrase
SLICE = 1 << 16  # bytes hashed at once
_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES.encode(), np.uint8))
_NEXT_SPACE = re.compile(f"[{SPACES}]".encode())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base)), dtype=np.uint64)


_RISING, _FALLING = _powers(_FACTOR, 2 * SLICE), _powers(_INVERSE, 2 * SLICE)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: the bytes times rising powers, added up."""
    out, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        stop = start + SLICE
        if stop < len(text):
            space = _NEXT_SPACE.search(text, stop)
            stop = space.start() if space else len(text)
        part = np.frombuffer(text[start:stop], np.uint8)
        long = len(part) >= len(_RISING)  # a word without end
        rising = _powers(_FACTOR, len(part)) if long else _RISING
        falling = _powers(_INVERSE, len(part)) if long else _FALLING
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        ends = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.append(np.uint64(0), np.cumsum((part + np.uint64(1)) * rising[:len(part)], dtype=np.uint64))
        out.append(_mixed((sums[ends[1::2]] - sums[ends[::2]]) * falling[ends[::2]]))
        start = stop
    return np.concatenate(out)


def _over(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """Values joined over each ``size`` neighbours, of which some may count twice."""
    span = 1
    while 2 * span <= size:
        values, span = join(values[:-span], values[span:]), 2 * span
    return join(values[:len(values) - size + span], values[size - span:]) if size > span else values


def passages(text: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text: hash of their least phrase, of the whole, first word, and number of windows."""
    words = word_hashes(text)
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    phrase = max(1, window // 3)
    chain = lambda a, b: _mixed(a * _FACTOR + b)
    least = _over(_over(words, phrase, chain), window - phrase + 1, np.minimum)
    whole = _over(words, window, chain)
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    since = np.arange(len(least)) - np.repeat(new, np.diff(np.append(new, len(least))))
    starts = np.flatnonzero(since % window == 0)  # a phrase may repeat on and on; then first and last window don't meet
    sizes = np.diff(np.append(starts, len(least)))
    return (least[starts].view(np.int64), chain(whole[starts], whole[starts + sizes - 1] + sizes.astype(np.uint64)).view(np.int64),
            starts, sizes)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def _find_passages(documents: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            split = [t.split() for t in texts]  # bytes are split at the same characters as here
            found = list(zip(*(passages(t, window) for t in texts), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array([len(words) for words in split], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(words)).hexdigest() for words in split]),
                 *(_lists(column, kind) for column, kind in zip(found, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True))],
                ["id", "hash", "n_words", "words_sha256", "phrase", "passage", "start", "windows"])

    key = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {key}, hash bigint, n_words bigint, words_sha256 string, phrase array<bigint>, "
                                     "passage array<bigint>, start array<int>, windows array<int>")


def _search_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Windows that also stand in an earlier document, as (id, hash, start, windows).

    ``pieces`` has the words of passages, which are dealt out by phrase. An index holds some phrases.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, phrase, size = [], None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != phrase and size > INDEXED:
                    yield search(waiting)
                    waiting, size = [], 0
                phrase = row[0]
                waiting.append(row)
                size += len(row[4]) // 6  # about as many words
        if waiting:
            yield search(waiting)

    def search(rows: list[tuple]) -> pa.RecordBatch:
        numbers: dict[str, int] = {}
        texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words.split(" ")]) for *_, words in rows]
        owners = np.unique([row[1] for row in rows], return_inverse=True)[1]
        index = FMIndex(np.concatenate([np.append(t, 0) for t in texts]), np.repeat(owners, [len(t) + 1 for t in texts]), window)
        out = []
        for (_, key, code, start, _), lengths in zip(rows, index.matches(texts, owners), strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], lengths == window, [0]])))
            out += [(key, code, start + a, b - a) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = pieces.select("id", "hash", "start").schema.add("windows", "integer")
    names, kinds = schema.names, [None, pa.int64(), pa.int32(), pa.int32()]
    kinds[0] = pa.string() if schema["id"].dataType.typeName() == "string" else pa.int64()
    dealt = pieces.repartition("phrase").sortWithinPartitions("phrase")
    return dealt.select("phrase", "id", "hash", "start", "words").mapInArrow(run, schema)


def _cut_pieces(held: DataFrame, window: int, crowded: bool) -> DataFrame:
    """The words of passages to be searched; of crowded phrases, each window by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, code, text, parts in zip(*(batch[c].to_pylist() for c in ("id", "hash", "text", "parts")), strict=True):
                words = text.encode().split()
                for part in parts:
                    if part["phrase"] is None or part["crowded"] != crowded:
                        continue
                    size, step = (window, 1) if crowded else (window + part["windows"] - 1, part["windows"])
                    for at in range(part["start"], part["start"] + part["windows"], step):
                        out.append((part["phrase"], key, code, at, b" ".join(words[at:at + size]).decode()))
            for i in range(0, len(out), 5000):
                columns = zip(*out[i:i + 5000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = held.select(F.lit(0).cast("bigint").alias("phrase"), "id", "hash", F.lit(0).alias("start"), F.lit("").alias("words")).schema
    names = schema.names
    kinds = [pa.int64(), pa.string() if schema["id"].dataType.typeName() == "string" else pa.int64(), pa.int64(), pa.int32(), pa.string()]
    return held.mapInArrow(run, schema)


def _remove(held: DataFrame, window: int) -> DataFrame:
    """Take the covered words out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, kept = [], [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words, covered = text.encode().split(), []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    start, stop = span["start"], span["start"] + span["windows"] + window - 1
                    if covered and start <= covered[-1][1]:
                        covered[-1][1] = max(stop, covered[-1][1])
                    else:
                        covered.append([start, stop])
                left = [w for a, b in zip([0, *(b for _, b in covered)], [*(a for a, _ in covered), len(words)], strict=True)
                        for w in words[a:b]]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                kept.append(b" ".join(left).decode() if covered else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "words_sha256", "kept_text"])

    key = held.schema["id"].dataType.simpleString()
    return held.mapInArrow(run, f"id {key}, n_words bigint, n_removed bigint, words_sha256 string, kept_text string")


def find_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its id, n_words, n_removed, words_sha256 and kept_text.

    A word is removed if a window around it also starts in a document with a smaller id; texts are
    judged as they came. ``kept_text`` has the other words joined by a space; it is null where
    nothing is removed, so that unchanged texts needn't be moved. ``words_sha256`` is the digest of all
    words joined so. Null texts have no words. Equal ids count as one document, and documents without
    an id are left whole. Ids are integers or strings.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    known = stored(_find_passages(texts, window), "passages")
    each = known.filter("id is not null").select(
        "id", "hash", F.inline(F.arrays_zip("phrase", "passage", "start", "windows")))

    shared = each.groupBy("phrase").agg(F.min("id").alias("first"), F.max("id").alias("_last"),
                                        (F.min("passage") != F.max("passage")).alias("mixed")).filter("first < _last").drop("_last")
    found = stored(each.join(shared, "phrase"), "shared-phrases")
    # Phrases in passages that aren't all equal: the first document is another for each passage.
    mixed = found.filter("mixed").drop("first", "mixed")
    firsts = stored(mixed.groupBy("phrase", "passage").agg(F.min("id").alias("first")), "first-passages")
    crowds = firsts.groupBy("phrase").agg((F.count("*") > CROWD).alias("crowded"))
    mixed = stored(mixed.join(firsts.join(crowds, "phrase"), ["phrase", "passage"]), "mixed-passages")

    none = F.lit(None).cast("bigint").alias("phrase")
    columns = ["id", "hash", "start", "windows"]
    whole = found.filter("not mixed and id > first").select(none, F.lit(False).alias("crowded"), *columns).unionByName(
        mixed.filter("id > first").select(none, F.lit(False).alias("crowded"), *columns))
    parts = whole.unionByName(mixed.filter("id = first").select("phrase", "crowded", *columns)).groupBy("id", "hash").agg(
        F.collect_list(F.struct("phrase", "crowded", "start", "windows")).alias("parts"))
    held = stored(texts.join(parts, ["id", "hash"]), "texts-with-shared-phrases")

    single = stored(_cut_pieces(held.filter("exists(parts, p -> p.crowded)"), window, True)
                    .select("id", "hash", "start", F.sha2("words", 256).alias("words")), "single-windows")
    first = stored(single.groupBy("words").agg(F.min("id").alias("first")), "first-windows")
    searched = _search_shards(_cut_pieces(held, window, False), window).unionByName(
        single.join(first, "words").filter("id > first").select("id", "hash", "start", F.lit(1).alias("windows")))
    spans = searched.groupBy("id", "hash").agg(F.collect_list(F.struct("start", "windows")).alias("more"))
    covered = F.transform(F.filter("parts", lambda p: p["phrase"].isNull()), lambda p: F.struct(p["start"], p["windows"]))
    cut = held.join(spans, ["id", "hash"], "left").select(
        "id", "text", F.concat(covered, F.coalesce("more", F.expr("cast(array() as array<struct<start:int,windows:int>>)"))).alias("spans"))
    others = known.join(held.select("id", "hash").distinct(), ["id", "hash"], "left_anti").select(
        "id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "words_sha256", F.lit(None).cast("string").alias("kept_text"))
    return _remove(cut, window).unionByName(others).withColumnRenamed("id", id_col)
