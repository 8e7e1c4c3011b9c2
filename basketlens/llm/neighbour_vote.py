"""Quality scores by vote of the most similar labelled documents.

Documents become latent-semantic vectors: weighted counts of their sequences of three bytes, projected
on the main directions of a bounded sample of labelled documents. The sample's vectors are broadcast.
Each batch of documents is multiplied with all of them, which gives exact cosines, and the
nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERMS = 4096  # sequences of three bytes are hashed to so many terms
BLOCK = 256  # documents whose cosines are held at a time


@dataclass(frozen=True)
class VoteModel:
    """What the workers need: a term weighting, directions, and labelled vectors of length 1."""

    weights: np.ndarray     # TERMS
    directions: np.ndarray  # TERMS x dimensions
    vectors: np.ndarray     # dimensions x labelled documents
    labels: np.ndarray      # labelled documents, 0 to 1
    neighbours: int


def term_counts(text: np.ndarray) -> np.ndarray:
    """Damped counts of the terms of a whole text, given as an array of bytes."""
    if len(text) < 3:
        return np.zeros(TERMS, np.float32)
    code = text.astype(np.uint32)
    mixed = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
    return np.log1p(np.bincount(mixed >> 20, minlength=TERMS)).astype(np.float32)


def _bytes(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column.cast(pa.large_binary()):
        yield np.frombuffer(value.as_buffer() or b"" if value.is_valid else b"", np.uint8)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit_vote(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", max_labelled: int = 4000, dimensions: int = 64,
             neighbours: int = 7, prepare: Callable[[Column], Column] = lambda text: text) -> VoteModel:
    """Learn from at most ``max_labelled`` documents with a label, chosen by a hash of their id.

    ``prepare`` is applied to their texts, as it was to those to be scored. Only ids and whole texts of
    those documents are read, and only their term counts reach the driver. Rows without an id or label are ignored; an id with several labels has their mean.
    Without any labelled document every score is 0.5.
    """
    marked = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.avg(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    texts = (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(marked), "_id").withColumn("_text", prepare(F.col("_text"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(x).astype(np.float16).tobytes() for x in _bytes(batch["_text"])]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_label"], pa.array(rows, pa.binary())],
                                             ["_id", "_label", "_counts"])

    # Repeated documents can give more rows than there are labels, so the bound is set again.
    kind = T.StructType([texts.schema["_id"], texts.schema["_label"], T.StructField("_counts", T.BinaryType())])
    found = (texts.mapInArrow(count, kind).orderBy(F.xxhash64("_id"), F.xxhash64("_counts")).limit(max_labelled)
             .select("_label", "_counts").collect())
    if not found:
        empty = np.zeros((dimensions, 0), np.float32)
        return VoteModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, dimensions), np.float32), empty,
                         np.zeros(0, np.float32), neighbours)
    counts = np.frombuffer(b"".join(r["_counts"] for r in found), np.float16).reshape(-1, TERMS).astype(np.float32)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    directions = _main_directions(_unit(counts * weights), dimensions)
    vectors = _unit(_unit(counts * weights) @ directions).T
    return VoteModel(weights, directions, vectors, np.array([r["_label"] for r in found], np.float32), neighbours)


def _main_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], dimensions)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def vote(model: VoteModel, counts: np.ndarray) -> np.ndarray:
    """Scores of documents, given the term counts of each."""
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    near = _unit(_unit(counts * model.weights) @ model.directions) @ model.vectors
    k = min(model.neighbours, near.shape[1])
    at = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, at, 1), 0).astype(np.float64)
    total = weight.sum(1)
    score = (weight * model.labels[at]).sum(1) / np.where(total > 0, total, 1)
    return np.clip(np.where(total > 0, score, model.labels.mean()), 0, 1)


def score_documents(documents: DataFrame, model: VoteModel, text_col: str = "text",
                    score_col: str = "score") -> DataFrame:
    """All columns and rows, with the score of each whole text added (or replaced).

    A text that is null or has under three bytes resembles nothing and gets the mean label.
    """
    kept = [c for c in documents.columns if c != score_col]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                counts = np.stack([term_counts(x) for x in _bytes(part[text_col])])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vote(shared.value, counts), pa.float64())],
                                                 [*part.schema.names, score_col])

    kind = T.StructType([*documents.select(*kept).schema, T.StructField(score_col, T.DoubleType())])
    return documents.select(*kept).mapInArrow(score, kind)


def held_out(id_column: Column) -> Column:
    """Whether an id belongs to the third of ids from which no label is learnt; false for null."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))
