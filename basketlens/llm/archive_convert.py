"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a version block that names the fields of its record headers; each record is
one header line and as many bytes as the line declares. WARC records get what ARC lacks: an
identifier, an ISO date, a type and digests. Of records with equal payloads one is stored as a
response, and the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import stored

#: Field names of record headers by the version of an ARC file, for files that don't list them.
ARC_FIELDS = {
    b"1": "URL IP-address Archive-date Content-type Archive-length",
    b"2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_OUT = 200
RECORDS_PER_FILE = 5_000

_ARC_ROW = "record_id string, url string, ip string, archived_at string, content_type string, http_header binary, payload binary, payload_digest string"
_WARC_ROW = ("record_type string, record_id string, refers_to string, url string, archived_at string, http_header binary, "
             "payload binary, payload_bytes bigint, payload_digest string")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> IO[bytes]:
    """The archive as a stream, so that only the record being read is held decompressed."""
    file = io.BytesIO(content)
    return gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload; a block that isn't HTTP is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, gap, payload = block.partition(b"\r\n\r\n")
    return header + gap, payload


def parse_arc(content: bytes, name: str = "") -> Iterator[dict]:
    """The records of an ARC file of version 1 or 2, compressed or not."""
    file, after, fields = _opened(content), 0, []
    while whole_line := file.readline():
        at, line = after, whole_line.strip()
        after += len(whole_line)
        if not line:
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = file.read(length)
        if len(block) < length or not whole_line.endswith(b"\n"):
            raise ValueError(f"{name} ends within the record at byte {at}")
        after += length
        if line.startswith(b"filedesc:"):
            about = block.split(b"\n")
            listed = about[1].decode("latin-1").strip() if len(about) > 1 else ""
            fields = (listed or ARC_FIELDS[about[0][:1]]).split()
        else:
            # Only the URL, the first field, can hold spaces.
            value = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1), strict=True))
            header, payload = _split_http(block)
            date = value["Archive-date"].ljust(14, "0")
            yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>", "url": value["URL"],
                   "ip": value["IP-address"], "content_type": value["Content-type"], "http_header": header,
                   "archived_at": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                   "payload": payload, "payload_digest": digest(payload)}


def parse_warc(content: bytes, name: str = "") -> Iterator[dict]:
    """The responses and revisits of a WARC file, compressed or not."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):  # empty lines between records
            continue
        value = {}
        while (line := file.readline()).strip():
            key, _, text = line.decode().rstrip("\r\n").partition(": ")
            value[key.lower()] = text
        length = int(value["content-length"]) if line else 0
        block = file.read(length)
        if not line or len(block) < length:
            raise ValueError(f"{name} ends within a record")
        if value["warc-type"] not in ("response", "revisit"):
            continue
        header, payload = _split_http(block)
        sha1 = value["warc-payload-digest"].removeprefix("sha1:")
        if value["warc-type"] == "response" and digest(payload) != sha1:
            raise ValueError(f"{name}: the payload of {value['warc-record-id']} differs from its digest")
        yield {"record_type": value["warc-type"], "record_id": value["warc-record-id"], "refers_to": value.get("warc-refers-to"),
               "url": value["warc-target-uri"], "archived_at": value["warc-date"], "http_header": header,
               "payload": payload if value["warc-type"] == "response" else None,
               "payload_bytes": int(value.get("payload-length", len(payload))), "payload_digest": sha1}


def _read(spark: SparkSession, path: str, parse, kind: str) -> DataFrame:
    arrow = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    schema = pa.schema([(c.split()[0], arrow[c.split()[1]]) for c in kind.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                # The name without its folder, so that ids don't change when archives move.
                for record in parse(content.as_py(), name.as_py().rsplit("/", 1)[-1]):
                    rows.append(record)
                    if len(rows) == RECORDS_OUT:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, kind)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of ARC files; a file is read by one task, which holds it as stored and decompresses record by record."""
    return _read(spark, path, parse_arc, _ARC_ROW)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of a folder of WARC files; payload_bytes counts a revisit's full payload."""
    return _read(spark, path, parse_warc, _WARC_ROW)


def write_warc(records: DataFrame, path: str, first: Column) -> None:
    """Write records of read_arc() as WARC files to a new folder.

    Of records with equal payloads, the one with the greatest ``first`` is the response; equal values
    are told apart by record id. Payloads are compared by their digests.
    """
    chosen = stored(records.groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("record_id", F.struct(first, "record_id")).alias("_original"))
        .filter("_n > 1").drop("_n"), "repeated-payloads")
    typed = records.join(chosen, "payload_digest", "left").withColumn(
        "_refers", F.when(F.col("_original") != F.col("record_id"), F.col("_original")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
    full = F.concat("http_header", F.when(F.col("_refers").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("_refers").isNull(), "response").otherwise("revisit"),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("archived_at")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Payload-Length", F.octet_length("payload")),
        F.coalesce(F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.col("_refers"))), F.lit("")),
        F.when(F.octet_length("http_header") > 0, line("Content-Type", F.lit("application/http;msgtype=response")))
        .otherwise(line("Content-Type", F.col("content_type"))),
        line("Content-Length", F.octet_length(full)), F.lit("\r\n\r\n"))
    # The text writer stores the bytes of a string as they are, and ends each record as WARC does.
    (typed.select(F.concat(header.cast("binary"), full).cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
