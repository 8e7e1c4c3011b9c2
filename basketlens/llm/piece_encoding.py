"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Symbols merge by a score-ordered agenda: of all adjacent pairs that form a piece, the one with the
best score merges first, the leftmost of equal ones. No piece holds a line feed, or a space behind
another character, and most marks never follow a letter in a piece. There a text falls apart, first
into words with the spaces before them, and those into chunks that are encoded one by one. Each Arrow
batch encodes its new chunks together and checks them, and the new words joined from them, against the
sentencepiece library, ids and decoded text alike.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"  # stands for a space
#: Chunks remembered by a worker, twice: the recent ones and those before them.
REMEMBERED = 400_000
ROWS_OUT = 500
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialized sentencepiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        plain = [i for i in range(len(names)) if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        if any(MARK in names[i].lstrip(MARK) or "\n" in names[i] or self.library.is_unused(i) for i in plain):
            raise ValueError("the vocabulary has pieces that reach over a space or a line, or unused ones")
        behind_letters = {b for i in plain for a, b in pairwise(names[i]) if a.isalpha()}
        apart = re.escape("".join(c for c in string.punctuation if c not in behind_letters))
        # Some numerals, such as a superscript two, are neither letters nor decimal digits, but \w holds them.
        numerals = "".join({c for c in "".join(names) if c.isnumeric() and not c.isalpha() and not c.isdecimal()})
        letters, others = rf"[^\W\d_{numerals}]*", rf"(?:(?![\n{MARK}])[\W\d_{numerals}])"
        self.chunks = re.compile(
            rf"\n+|(?!\Z){MARK}*{others}*{letters}(?:(?![{apart}]){others}+{letters})*").findall
        self.ids = {names[i]: i for i in plain}
        self.order = {names[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Decoded, a byte over 127 is a lone surrogate until its neighbours are known.
        self.texts = ["" if self.library.is_control(i) else n.replace(MARK, " ") for i, n in enumerate(names)]
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b]).decode("utf-8", "surrogateescape")
        self.line = self.merge(MARK + "\n")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk."""
        symbols: list[str] = list(chunk)
        right = [*range(1, len(symbols)), -1]
        left = [*range(-1, len(symbols) - 1)]
        order = self.order
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, chunk, chunk[1:])) if pair in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = right[i]
            if not symbols[i] or j < 0 or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = pair, ""
            right[i] = after = right[j]
            if after >= 0:
                left[after] = i
                if (new := pair + symbols[after]) in order:
                    heapq.heappush(agenda, (order[new], i, new))
            if (before := left[i]) >= 0 and (new := symbols[before] + pair) in order:
                heapq.heappush(agenda, (order[new], before, new))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.byte_ids[b] for b in symbol.encode())
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks and remember them; fails if the library gives other ids or other text."""
        new = [c for c in chunks if c not in self.recent]
        if len(self.recent) + len(new) > REMEMBERED:
            self.older, self.recent = self.recent, {}
            new = list(chunks)
        known = [c for c in new if c in self.older]
        self.recent.update((c, self.older[c]) for c in known)
        new = [c for c in new if c not in self.recent]
        if not new:
            return
        ids = [self.merge(c) for c in new]
        self.check(new, ids)
        self.recent.update((c, np.array(i, np.int32).tobytes()) for c, i in zip(new, ids, strict=True))

    def check(self, parts: list[str], ids: list[list[int]]) -> None:
        """Fails if the library gives other ids for parts of a text, or other text for the ids."""
        # On a new line, as the library puts a space before a text.
        plain = ["\n" + p.replace(MARK, " ") for p in parts]
        behind = [self.line + i for i in ids]
        if behind != self.library.encode(plain, num_threads=1) or plain != self.library.decode(behind, num_threads=1):
            raise AssertionError("the encoding differs from that of the sentencepiece library")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end ids."""
        gc.disable()  # it would walk the many short lists made here again and again; none is in a cycle
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [_words(t) for t in texts]
        words = set().union(*split)
        chunks = {w: self.chunks(w) for w in words if w not in self.recent}
        self.learn(words.difference(chunks).union(*chunks.values()))
        ids = self.recent.__getitem__
        joined = {w: b"".join(map(ids, parts)) for w, parts in chunks.items() if len(parts) > 1}
        if joined:  # the cuts between chunks are checked too
            self.check([*joined], [np.frombuffer(i, np.int32).tolist() for i in joined.values()])
        self.recent.update(joined)
        return [np.frombuffer(b"".join(map(ids, found)), np.int32) for found in split]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        text = "".join(map(self.texts.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it."""
    if not text:
        return []
    marked = MARK + text.replace(" ", MARK)
    if MARK * 2 in marked or marked[-1] == MARK:
        return _WORD.findall(marked)
    return [MARK + word for word in marked[1:].split(MARK)]


@cache
def _codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker."""
    return PieceCodec(model)


def encode_documents(documents: DataFrame, model_file: str | None = None, text_col: str = "text", *,
                     ids_col: str = "token_ids", decoded_col: str = "decoded_text") -> DataFrame:
    """All columns, with the token ids of each whole text and the text decoded from them.

    ``model_file`` is read on the driver; by default it is piece_bpe_32k.model in $TOKENIZER_DIR. A
    null text counts as empty and has no tokens. Columns named like the new ones are replaced.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in documents.columns if c not in (ids_col, decoded_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = codec.encode([t or "" for t in part[text_col].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([codec.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), lists, decoded], [*kept, ids_col, decoded_col])

    kind = T.StructType([*documents.select(*kept).schema, T.StructField(ids_col, T.ArrayType(T.IntegerType())),
                         T.StructField(decoded_col, T.StringType())])
    return documents.select(*dict.fromkeys([*kept, text_col])).mapInArrow(run, kind)
