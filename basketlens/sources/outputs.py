"""Writers that replace an earlier output, and only an output Spark wrote.

Replacing a table means Spark deletes the folder at the output path first. To
keep that from removing a folder a user placed there, a path is replaced only
when it is missing or holds nothing but what Spark writes: part files,
partition folders named column=value, and entries starting with "_" or "."
(_SUCCESS, _spark_metadata, _temporary, .spark-staging, checksum files).
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _spark_written(name: str) -> bool:
    return name.startswith(("part-", "_", ".")) or "=" in name


class OutputConflict(ValueError):
    """The output path holds something that was not written by Spark."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise OutputConflict unless path is missing, empty or a Spark-written output."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return
    if not fs.getFileStatus(hpath).isDirectory():
        raise OutputConflict(f"{path} is a file, not a table folder")
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    if all(_spark_written(n) for n in names):
        return
    raise OutputConflict(f"{path} exists and was not written by Spark; refusing to replace it")


def check_not_source(df: DataFrame, path: str) -> None:
    """Raise OutputConflict if df reads files at path: replacing it would delete them first."""
    fs, hpath = _fs(df.sparkSession, path)
    target = fs.makeQualified(hpath).toUri().getPath().rstrip("/")
    for name in df.inputFiles():
        source = unquote(urlsplit(name).path)
        if source == target or source.startswith(target + "/"):
            raise OutputConflict(f"{path} holds the rows to be written; choose another target")


def replace_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    only_written_partitions: bool = False) -> None:
    """Write df as Parquet at path, replacing an earlier Spark output there.

    With only_written_partitions, only the partitions present in df are replaced
    and the table's other partitions stay as stored.
    """
    check_replaceable(df.sparkSession, path)
    check_not_source(df, path)
    writer = df.write.mode("overwrite")
    if only_written_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: How NULL is written in CSV of one column, where an empty line would be no row at all.
LONE_NULL = "\\N"
#: Text is kept as it is: untrimmed, quotes doubled, backslashes plain, line breaks within quotes.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def replace_csv(df: DataFrame, path: str) -> None:
    """Write df as CSV with a header row at path, replacing an earlier Spark output there.

    NULL is an empty field and empty text a pair of quotes. In a single column NULL is LONE_NULL, and
    text that looks like it gets one more backslash.
    """
    check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").options(**CSV_FORMAT)
    if len(df.columns) == 1:
        kind, name = df.dtypes[0][1], df.columns[0]
        if kind == "string":
            df = df.select(F.regexp_replace(F.col(f"`{name}`"), r"^(\\+N)$", r"\\$1").alias(name))
        writer = df.write.mode("overwrite").options(**CSV_FORMAT, nullValue=LONE_NULL)
    writer.csv(path)
