"""WARC archives without repeated payloads.

``write_archives`` shuffles the headers of all captures by payload digest.  Of
captures with equal payloads the one with the greatest ``capture_id`` is written
as a response; all others become revisit records that refer to it, with fresh
headers and no payload.  Payloads of copies are folded before they are
shuffled, so a page captured a million times moves once per task.

An archive is a folder of files, each a row of gzip members with one WARC/1.1
record per member.  A member ends with the high byte of its record's length,
which is zero below 16 MiB; an empty member follows longer records, so that
every record ends with a zero byte.  Spark's text writer can then write them,
with that byte as its separator, to any store it knows.

Defined results: a missing payload counts as an empty one; a missing address is
replaced by the record's id; captures equal in id, address and payload are told
apart by a running number in their record ids.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_type string, capture_id bigint, record_id string, target_uri string, refers_to bigint, " \
          "payload_digest string, payload_bytes bigint, payload binary"
_CHUNK = 1 << 14


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32: 5 bytes make 8 digits."""
    digest = F.sha1(payload)
    digits = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(capture: dict) -> str:
    number = "" if capture["capture_id"] is None else capture["capture_id"]
    return f"urn:capture:{number}:{capture['copy']}"


def _record(row: dict, date: str) -> bytes:
    revisit = row["original"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row['content_type']}\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    record_id = _record_id(row)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": quote(row["uri"] or record_id, safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<{_record_id(row['original'])}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _members(date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                record = _record(batch.slice(i, 1).to_pylist()[0], date)
                member = gzip.compress(record, level, mtime=0)
                if member[-1]:
                    member += gzip.compress(b"", mtime=0)
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])
    return run


def write_archives(
    captures: DataFrame, path: str, date: str, content_type: str = "text/html; charset=utf-8", level: int = 4
) -> None:
    """Write ``captures`` (capture_id, uri, payload as text or bytes) as WARC
    archives at ``path``.  ``date`` is the records' capture time in ISO format."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    captures = captures.select("capture_id", "uri", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    order = F.struct("capture_id", "uri")
    originals = captures.groupBy("digest").agg(F.max(order).alias("original"), F.max("payload").alias("payload"))
    responses = originals.select(
        "original.*", F.lit(0).alias("copy"), "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload", F.lit(None).cast("struct<capture_id: bigint, copy: int>").alias("original"))

    headers = captures.groupBy("capture_id", "uri", "digest").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.max(F.octet_length("payload")).cast("bigint").alias("payload_bytes"))
    chosen = captures.groupBy("digest").agg(F.max(order).alias("original"))
    same = order.eqNullSafe(F.col("original"))
    revisits = (
        headers.join(chosen, "digest").withColumn("first", F.when(same, 1).otherwise(0))
        .where("first < copies").withColumn("copy", F.explode(F.sequence(F.col("first"), F.col("copies") - 1)))
        .select("capture_id", "uri", "copy", "digest", "payload_bytes", F.lit(None).cast("binary").alias("payload"),
                F.struct("original.capture_id", F.lit(0).alias("copy")).alias("original"))
    )
    records = responses.unionByName(revisits).withColumn("content_type", F.lit(content_type))
    members = records.mapInArrow(_members(date, level), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _unpacked(archive: memoryview) -> Iterator[bytes]:
    at = 0
    while at < len(archive):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            chunk = archive[at:at + _CHUNK]
            if not chunk:
                raise ValueError("an archive ends inside a record")
            parts.append(member.decompress(chunk))
            at += len(chunk) - len(member.unused_data)
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _capture_id(record_id: str | None) -> int | None:
    number = record_id.strip("<>").split(":")[2] if record_id else ""
    return int(number) if number else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in _RECORD.split(", ")]
    for batch in batches:
        for archive in batch.column(0):
            for record in filter(None, _unpacked(memoryview(archive.as_buffer()))):
                lines, rest = record.split(b"\r\n\r\n", 1)
                head = _headers(lines)
                http, payload = rest[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
                kind = head["WARC-Type"]
                values = [kind, _capture_id(head["WARC-Record-ID"]), head["WARC-Record-ID"], head["WARC-Target-URI"],
                          _capture_id(head.get("WARC-Refers-To")), head["WARC-Payload-Digest"].removeprefix("sha1:"),
                          int(_headers(http)["Content-Length"]), payload if kind == "response" else None]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives at ``path``: record_type, capture_id,
    record_id, target_uri, refers_to (capture id of a revisit's response),
    payload_digest, payload_bytes, payload (null for revisits)."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, _RECORD)


def with_payloads(records: DataFrame) -> DataFrame:
    """Records of ``read_archives``, revisits with the payload they refer to."""
    originals = records.where("record_type = 'response'").select("payload_digest", F.col("payload").alias("original"))
    return records.join(originals, "payload_digest", "left").withColumn("payload", F.coalesce("payload", "original")).drop("original")
