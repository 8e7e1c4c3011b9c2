"""From raw documents to a tokenized training mixture, in five stages.

Each stage takes (spark, docs, folder) and returns what the next one works on. Rejected documents and
near-duplicates are gone after their stage, and the mixture repeats documents taken more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import fingerprint_dedup, line_cleaning, neighbour_vote, piece_encoding, source_mixing
from basketlens.session import work_folder


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove noisy lines, and documents that fail the rules or lose too much text."""
    return line_cleaning.keep_clean_documents(docs)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents whose labelled neighbours are mostly of low quality."""
    texts = spark.read.parquet(f"{folder}/documents.parquet")  # rejected documents teach what is bad
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = neighbour_vote.fit_vote(texts, labels, prepare=line_cleaning.clean_text)  # as the first stage left them
    return neighbour_vote.score_documents(docs, model, score_col="_quality").filter("_quality >= 0.5").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return fingerprint_dedup.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from the sources to their target weights, some of them repeatedly."""
    return source_mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids and their number; the text decoded from them was checked and is left out.

    Columns of these names that the documents had before get the prefix ``document_``.
    """
    docs = docs.withColumnsRenamed({c: f"document_{c}" for c in ("token_ids", "n_tokens", "decoded_text")})
    encoded = piece_encoding.encode_documents(docs)
    return encoded.select(*docs.columns, "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
