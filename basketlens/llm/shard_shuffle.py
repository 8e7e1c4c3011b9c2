"""A reproducible global shuffle into shards, by a Feistel permutation of row numbers.

Rows are numbered in a fixed order. A keyed Feistel network permutes the numbers, walking on while a
result lies beyond the last row. The permuted number gives shard and slot by division, so anyone who
knows the seed and the number of rows can compute where a row is, or which row is somewhere.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.sequence import number_rows
from basketlens.session import stored

ROUNDS = 6
#: The domain exceeds the rows by under a square root of them, so even one step on is rare.
STEPS = 24


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """A pseudo-random permutation of 0 .. rows-1, given as bigint.

    The halves of the network are number // b and number % b with a * b >= rows, so few results
    lie beyond the rows. Fails rather than repeat a place if a walk doesn't end in STEPS.
    """
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    b = -(-max(rows, 1) // a)
    network = f"""aggregate(sequence(1, {ROUNDS}), struct(v div {b}L as l, v % {b}L as r), (s, k) ->
        if(k % 2 = 1, struct((s.l + pmod(xxhash64(s.r, k, {seed}L), {a}L)) % {a}L as l, s.r as r),
                      struct(s.l as l, (s.r + pmod(xxhash64(s.l, k, {seed}L), {b}L)) % {b}L as r)),
        s -> s.l * {b}L + s.r)"""
    walk = f"""n -> aggregate(sequence(1, {STEPS}), n, (v, i) -> if(i > 1 and v < {rows}L, v, {network}),
        v -> if(v < {rows}L, v, cast(raise_error('the permutation did not end') as bigint)))"""
    return F.call_function("transform", F.array(number.cast("bigint")), F.expr(walk))[0]


def shard_documents(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", *,
                    seed: int = 0) -> DataFrame:
    """All rows and columns, with shard and slot; columns of these names are replaced.

    Shards differ by one row at most, and the slots of a shard count from 0 without gaps. Rows are
    numbered by a hash of id and text, then by their other columns. Only equal rows are interchangeable,
    and they are dealt to many tasks, however many there are. A null text counts as empty.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keys = {"_hash": F.xxhash64(id_col, text), "_id": F.col(id_col), "_crc": F.crc32(text), "_all": F.xxhash64(*kept),
            "_row": F.monotonically_increasing_id()}
    numbered = number_rows(documents.select(*kept).withColumns(keys), [*keys], "_number")
    return _placed(numbered, F.col("_number") - 1, numbered.count(), shards, seed).select(*kept, "shard", "slot")


def _placed(rows: DataFrame, number: Column, total: int, shards: int, seed: int) -> DataFrame:
    """Add shard and slot, given each row's number from 0 on."""
    return rows.withColumn("_place", permuted(number, total, seed)).select(
        *rows.columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("bigint").alias("slot"))


def _file_places(documents: DataFrame) -> DataFrame | None:
    """The rows of a table read from Parquet, numbered from 0 by file name and place; null for other frames.

    The number of rows in each file is known from its footer, so no text is read for it.
    """
    try:
        rows = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored(rows.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")), "file-starts")
    return rows.join(files, "_file").withColumn("_number", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def write_shards(documents: DataFrame, path: str, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", *,
                 seed: int = 0) -> DataFrame:
    """Write the shuffled documents as Parquet, a folder for each shard, and return them as written.

    Fails if the path exists. Rows of a Parquet table are numbered as they lie in its files, so that each
    moves only once; those of other frames as in shard_documents(). Rows are sorted by slot within a
    file, and a shard's files follow each other in order of their names.
    """
    spark = documents.sparkSession
    tasks, total = int(spark.conf.get("spark.sql.shuffle.partitions")), documents.count()
    numbered = _file_places(documents.select(*[c for c in documents.columns if c not in ("shard", "slot")]))
    placed = (shard_documents(documents, shards, id_col, text_col, seed=seed) if numbered is None else
              _placed(numbered, F.col("_number"), total, shards, seed).drop("_number"))
    before = F.col("shard") * F.lit(total // shards) + F.least("shard", F.lit(total % shards)) + F.col("slot")
    task = F.floor(before * tasks / max(total, 1)).cast("int")
    placed.repartitionById(tasks, task).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
