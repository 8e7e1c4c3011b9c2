"""Token ids as Parquet list columns, laid out for selective reads.

Documents are encoded with a tokenizer of the tokenizers library and written in ascending order of
id. Row groups and pages have a set size, and Parquet's page index holds the ids of each page, so a
reader of some documents or of the counts alone skips the other pages and the token column.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

TEXT_BYTES = 10 << 20  # of texts encoded together
#: Bytes of words that a worker remembers, and of parts of words; those seen first stay, as they are the frequent ones.
REMEMBERED_BYTES = 16 << 20
#: How a byte-level tokenizer splits a text before it merges, and how it writes the bytes.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPACE = "Ġ"
_BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_PRINTED)))}


def _lists(sizes: list[int], ids: array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


class _Remembered:
    """The ids of strings, of which each different one is encoded once."""

    def __init__(self, encode: Callable[[pa.StringArray], pa.ListArray]):
        self.encode = encode
        self.strings = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def look_up(self, strings: pa.StringArray) -> pa.ListArray:
        different = strings.dictionary_encode()
        places = pc.index_in(different.dictionary, self.strings)
        new = different.dictionary.filter(places.is_null())
        ids = pa.concat_arrays([self.ids, self.encode(new)])
        places = places.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self.strings), len(ids))
        if self.strings.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
            self.strings, self.ids = pa.concat_arrays([self.strings, new]), ids
        return ids.take(pa.array(places[different.indices.to_numpy()]))


class WordCodec:
    """Encodes texts word by word, remembering words; equal to encoding the whole text at once.

    A byte-level tokenizer never joins a space, or what follows it, to a character before the space.
    Only within a run of white space does the rest of the run matter, so a text with such a run
    before a space is encoded as a whole, as is one with a token that the tokenizer finds before it
    splits. New words in Latin letters are split here, and only their parts given to the tokenizer's
    model, which takes half the time. Others are left to the whole tokenizer, as it may know other
    letters than this Python does.
    """

    def __init__(self, tokenizer: str, end_id: int | None):
        about = json.loads(tokenizer)
        split = about["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError("not a byte-level tokenizer that splits texts by itself")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        # A separator or control character before a space, or an added token, which is found anywhere in a text.
        self.unsplit = "|".join([r"[\pZ\pC] ", *(re.escape(token["content"]) for token in about["added_tokens"])])
        self.end = [] if end_id is None else [end_id]
        self.words = _Remembered(lambda words: self._words(pc.binary_join_element_wise("", words, " ")))
        self.parts = _Remembered(self._parts)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _parts(self, parts: pa.StringArray) -> pa.ListArray:
        sizes, out = [], array("i")
        for part in parts.to_pylist():
            if part.isascii() and part.isprintable():
                ids = [t.id for t in self.model.tokenize(part.replace(" ", _SPACE))]
            elif max(part) < "\u0250":
                ids = [t.id for t in self.model.tokenize(part.encode().decode("latin-1").translate(_BYTES))]
            else:
                ids = self._whole(part)
            sizes.append(len(ids))
            out.extend(ids)
        return _lists(sizes, out)

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        bounds, parts = [0], []
        for word in words.to_pylist():
            letters = word.rstrip(punctuation)
            if not word.isascii() and max(word) >= "\u0250":
                parts.append(word)
            elif letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):  # most words, with or without marks behind
                parts += [letters, word[len(letters):]] if len(letters) < len(word) else [letters]
            else:
                parts += _SPLIT.findall(word)
            bounds.append(len(parts))
        found = self.parts.look_up(pa.array(parts, pa.string()))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(bounds)), found.values)

    def encode(self, texts: pa.StringArray | list[str | None]) -> list[np.ndarray]:
        """The ids of each text, with the end id."""
        texts = pa.array(texts, pa.string()).fill_null("")
        unsplit = pc.match_substring_regex(texts, self.unsplit)
        split = pc.split_pattern(pc.if_else(unsplit, "", texts), " ")
        bounds = split.offsets.to_numpy()
        first = self._words(split.values.take(pa.array(bounds[:-1])))  # no space before these
        words = self.words.look_up(split.values)
        ids, offsets = words.values.to_numpy(), words.offsets.to_numpy()
        rest = zip(offsets[bounds[:-1] + 1], offsets[bounds[1:]], strict=True)
        out = [np.concatenate([start, ids[a:b], self.end], dtype=np.int32, casting="unsafe")
               for start, (a, b) in zip(first.to_pylist(), rest, strict=True)]
        for i in np.flatnonzero(unsplit):
            out[i] = np.array(self._whole(texts[i].as_py()) + self.end, np.int32)
        return out


@cache
def _codec(tokenizer: str, end_id: int | None) -> WordCodec:
    """One codec for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordCodec(tokenizer, end_id)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", *, end_id: int | None = 0, encoding: str = "dictionary",
                 row_group_bytes: int = 32 << 20, page_rows: int = 2000) -> None:
    """Write (id, n_tokens, token_ids) for all documents, in ascending order of id, to a new folder.

    ``encoding`` is "dictionary" or "delta", the better one for ids that rise. The tokenizer file is
    read on the driver; by default it is byte_bpe_50k.json in $TOKENIZER_DIR. A null text counts as
    empty; documents with equal ids lie side by side; null ids come first.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding}")
    spark = documents.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value, end_id)
        for batch in batches:
            rows = batch.num_rows // (batch.nbytes // TEXT_BYTES + 1) + 1
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = codec.encode(part[text_col])
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))],
                    [id_col, "n_tokens", "token_ids"])

    columns = documents.select(id_col, text_col)
    kind = T.StructType([columns.schema[0], T.StructField("n_tokens", T.LongType()),
                         T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sorted before they are encoded: range partitioning reads its input twice.
    (columns.repartitionByRange(n, id_col).sortWithinPartitions(id_col).mapInArrow(run, kind)
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", encoding == "dictionary")
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with their place: the number of their file and of the row in it.

    Where the token column isn't selected, it isn't read.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return spark.read.parquet(path).select("*", part.alias("file"), F.col("_metadata.row_index").alias("row"))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before, to rows of read_tokens().

    Starts are a running sum over the files and one within each file. Drop the token column first.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("_ids")).select(
        "file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inner", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .withColumn("start", F.col("_before") + F.col("_inner")).drop("_before", "_inner"))


def with_checksums(tokens: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """The other columns, with the CRC-32 of the token ids as little-endian 32-bit integers."""
    others = [c for c in tokens.columns if c not in ("token_ids", name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(v.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for v in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(sums, pa.int64())], [*others, name])

    return tokens.select(*others, "token_ids").mapInArrow(run, tokens.select(*others).schema.add(name, "long"))
