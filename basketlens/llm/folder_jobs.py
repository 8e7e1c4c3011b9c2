"""The operators applied to a folder of tables, each as a function of (spark, folder).

``documents``, ``embeddings``, ``pages`` and ``labels`` are read from Parquet; every row takes part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (fingerprint_dedup, lattice_dedup, line_cleaning, neighbour_vote, piece_encoding,
                            repeated_passages, shard_shuffle, source_mixing, template_extract, token_tables)
from basketlens.session import stored, work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_first_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes the line-first quality rules."""
    return line_cleaning.measure_documents(_table(spark, folder, "documents")).drop("clean_text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    encoded = piece_encoding.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return fingerprint_dedup.near_duplicate_groups(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from each document."""
    return source_mixing.mixture(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labels of two thirds of the ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~neighbour_vote.held_out(F.col("doc_id")))
    scored = neighbour_vote.score_documents(documents, neighbour_vote.fit_vote(documents, labels))
    return scored.select("doc_id", neighbour_vote.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards by a global shuffle, and return where each lies."""
    written = shard_shuffle.write_shards(_table(spark, folder, "documents"), work_folder(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return written.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of each embedding with the same label, and their component."""
    linked = lattice_dedup.link_embeddings(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def token_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, and return where each lies in it and a checksum."""
    path = work_folder(spark, "tokens")
    token_tables.write_tokens(_table(spark, folder, "documents"), path)
    rows = stored(token_tables.with_checksums(token_tables.read_tokens(spark, path)), "token-rows")
    return token_tables.with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    return template_extract.extract_main_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document also stand in an earlier one, and a digest of the others."""
    found = repeated_passages.find_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.coalesce(F.sha2("kept_text", 256), F.col("words_sha256")).alias("kept_sha256"))
