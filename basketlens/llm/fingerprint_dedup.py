"""Near-duplicate documents by SimHash fingerprints, joined through Golay-code keys.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most 4 bits,
some two segments differ in at most 2 bits together: one equal and the other up to 2 bits apart, or
both 1 bit apart. Each segment is decoded to nearby Golay codewords, and pairs of segments give the
keys that such fingerprints must share. Fingerprints that share a key are compared exactly.

Equal fingerprints are one node, whatever their number. A key shared by many fingerprints gives one
edge for each of them and never their pairs. Beyond CROWD, where comparing all with all is too much
for a task, they are linked through the words between them: any two at most 4 bits apart have a word
at most 2 bits from both, and all fingerprints within 2 bits of one word belong together. That costs
a fixed number of rows for each fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm import golay
from basketlens.operators.components import connected_components
from basketlens.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Keys with up to FEW fingerprints give pairs; those with more than CROWD go through the words in between.
FEW = 8
CROWD = 2048
_WIDTHS = (22, 21, 21)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text: each bit by majority over the hashes of its shingles."""
    found = _WORD.findall((text or "").translate(_LOWER))
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(found[i:i + shingle_words]), 42) for i in range(n)),
                         np.uint64, n)
    # In blocks, as one byte for each bit of all hashes of a long text takes much memory.
    ones = sum(np.unpackbits(hashes[i:i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
               .sum(0, dtype=np.int64) for i in range(0, n, 8192))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, text_col: str = "text", *, shingle_words: int = SHINGLE_WORDS,
                 name: str = "fingerprint") -> DataFrame:
    """The documents' other columns with the fingerprint of the text as a (signed) bigint."""
    others = [c for c in documents.columns if c not in (text_col, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch[text_col]),
                                 np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(values)], [*others, name])

    kind = documents.select(*others).schema.add(name, "long")
    return documents.select(*others, text_col).mapInArrow(run, kind)


def segment_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for all keys of an array of fingerprints."""
    values = values.view(np.uint64)
    parts, shift = [], 0
    for width in _WIDTHS:
        parts.append((values >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64))
        shift += width
    wide = [golay.keys(p, w).astype(np.int64) for p, w in zip(parts, _WIDTHS, strict=True)]
    low = [golay.low_keys(p, w).astype(np.int64) for p, w in zip(parts, _WIDTHS, strict=True)]
    rows, out = [], []
    for i in range(3):
        for j in range(3):
            if i != j:  # one segment equal, the other up to 2 bits apart
                row, at = np.nonzero(wide[j] >= 0)
                rows.append(row)
                out.append((i * 3 + j) << 40 | parts[i][row] << 12 | wide[j][row, at])
    for i, j in combinations(range(3), 2):  # both 1 bit apart
        row, a, b = np.nonzero((low[i] >= 0)[:, :, None] & (low[j] >= 0)[:, None, :])
        rows.append(row)
        out.append((9 + i + j) << 40 | low[i][row, a] << 12 | low[j][row, b])
    return np.concatenate(rows), np.concatenate(out)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["value"].to_numpy(zero_copy_only=False)
        for start in range(0, len(values), 2000):
            row, key = segment_keys(values[start:start + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[start:start + 2000][row])], ["key", "value"])


def _links_of_key(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge for each value that is linked, to the first value of its group."""
    near = np.stack([np.bitwise_count((v ^ values).view(np.uint64)) <= MAX_BITS for v in values])
    group = np.arange(len(values), dtype=np.int32)
    while True:
        least = np.where(near, group, len(values)).min(1).astype(np.int32)
        least = least[least]
        if (least == group).all():
            linked = group != np.arange(len(values))
            return values[linked], values[group[linked]]
        group = least


def _links_of_keys(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """Links between the values of each key, given whole keys in order."""
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    size = np.diff(np.append(start, len(key)))
    few = np.repeat(size <= FEW, size)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, FEW):
        at = np.flatnonzero((key[step:] == key[:-step]) & few[step:]) + step
        at = at[np.bitwise_count((value[at] ^ value[at - step]).view(np.uint64)) <= MAX_BITS]
        left.append(value[at])
        right.append(value[at - step])
    for first, n in zip(start[size > FEW], size[size > FEW], strict=True):
        a, b = _links_of_key(value[first:first + n])
        left.append(a)
        right.append(b)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _compare_within_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key of a sorted partition; a crowded key's values come as (value, value)."""
    key, value, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        key = np.concatenate([key, batch["key"].to_numpy(zero_copy_only=False)])
        value = np.concatenate([value, batch["value"].to_numpy(zero_copy_only=False)])
        last = int(np.searchsorted(key, key[-1])) if len(key) else 0  # this key may go on in the next batch
        over = int(np.searchsorted(key, crowded, "right")) if crowded is not None else 0
        alone = [value[:over]]
        if last >= over:
            yield _links_of_keys(key[over:last], value[over:last])
            crowded = None
            if len(key) - last > CROWD:
                crowded = key[-1]
                alone.append(value[last:])
                last = len(key)
        else:
            last = len(key)
        for part in alone:
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(part)], ["a", "b"])
        key, value = key[last:], value[last:]
    yield _links_of_keys(key, value)


def _words_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value with all words at most 2 bits away."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    flips = np.concatenate([[np.uint64(0)], one, [a | b for a, b in combinations(one, 2)]]).astype(np.uint64).view(np.int64)
    for batch in batches:
        values = batch["value"].to_numpy(zero_copy_only=False)
        for start in range(0, len(values), 100):
            part = values[start:start + 100]
            yield pa.RecordBatch.from_arrays(
                [pa.array((part[:, None] ^ flips).ravel()), pa.array(part.repeat(len(flips)))], ["between", "value"])


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most MAX_BITS apart, from distinct ``value``s.

    Every edge returned is a true link, or joins two members of a chain of true links.
    """
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = values.mapInArrow(_emit_keys, "key bigint, value bigint")
    found = stored(keyed.repartition(n, "key").sortWithinPartitions("key")
                   .mapInArrow(_compare_within_keys, "a bigint, b bigint").distinct(), "links")
    crowded = found.filter("a = b").select(F.col("a").alias("value"))
    between = (crowded.mapInArrow(_words_between, "between bigint, value bigint")
               .groupBy("between").agg(F.min("value").alias("a"), F.max("value").alias("top")))
    # Only words with two fingerprints or more connect anything.
    shared = stored(between.filter("a < top").select("between", "a"), "words-between")
    through = (crowded.mapInArrow(_words_between, "between bigint, value bigint")
               .join(shared, "between").filter("value > a").select("a", F.col("value").alias("b")))
    return found.filter("a <> b").unionByName(through)


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached by links between fingerprints at most
    MAX_BITS apart. Documents without words have the fingerprint zero and link like any other.
    Repeated rows give repeated rows; a null id never names a component unless all its ids are null.
    """
    marked = stored(fingerprints(documents.select(F.col(id_col).alias("_id"), text_col), text_col,
                                 shingle_words=shingle_words, name="_value"), "fingerprints")
    nodes = stored(marked.groupBy("_value").agg(F.min("_id").alias("_least")), "fingerprint-nodes")
    groups = connected_components(fingerprint_links(nodes.select(F.col("_value").alias("value"))))
    named = nodes.join(groups.withColumnRenamed("node", "_value"), "_value", "left").withColumn(
        "_group", F.coalesce("component", "_value"))
    least = stored(named.groupBy("_group").agg(F.min("_least").alias("component_id")), "group-ids")
    labelled = stored(named.select("_value", "_group").join(least, "_group").select("_value", "component_id"),
                      "labelled-fingerprints")
    return marked.join(labelled, "_value").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_value"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                           shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near-duplicates: of each group exactly one row stays, that of the smallest id.

    Columns stay as they are. Where an id is repeated, the smallest hash of the whole row decides.
    """
    row = F.xxhash64(*documents.columns)
    hashed = documents.withColumn("_key", F.struct(F.col(id_col).alias("id"), row.alias("row")))
    groups = near_duplicate_groups(hashed, "_key", text_col, shingle_words=shingle_words)
    best = stored(groups.filter(F.col("_key") == F.col("component_id")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
                  .select(F.col("_key.id").alias("_id"), F.col("_key.row").alias("_best"), "_n"), "kept-rows")
    kept = documents.withColumn("_row", row).join(
        best, (F.col("_row") == F.col("_best")) & F.col(id_col).eqNullSafe(F.col("_id")))
    # Only rows that occur more than once are shuffled to leave one of them.
    once = kept.filter("_n = 1").select(*documents.columns)
    return once.unionByName(kept.filter("_n > 1").dropDuplicates(["_row", "_id"]).select(*documents.columns))
