"""Conversion of legacy ARC web archives to WARC, and reading of WARC records.

ARC files state their version and the fields of their header lines in their first record; every
further record is such a line and as many bytes as it declares. Both kinds of file are read and
written as a stream, record by record, so their size does not matter. Files whose names end in
.gz are compressed record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import new_folder, store

#: Bytes of payloads that are handed on at once.
OUT_BYTES = 1 << 23


class ArcRecord(NamedTuple):
    url: str
    ip: str
    captured: str
    mime: str
    block: bytes


def read_arc(stream) -> Iterator[ArcRecord]:
    """The records of an open ARC stream, its version record first.

    The version record's third line names the header fields: five in version 1, ten in version 2.
    A URL may hold blanks, so a line is divided from its end. An archive that breaks off inside a
    record yields what is there.
    """
    fields = 5
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        own = len(parts) if parts[0].startswith("filedesc://") else fields
        url = " ".join(parts[: len(parts) - own + 1])
        ip, captured, mime = (parts[len(parts) - own + 1 :] + ["-"] * 3)[:3]
        size = int(parts[-1]) if parts[-1].isdigit() else 0
        block = stream.read(size)
        if parts[0].startswith("filedesc://"):
            lines = block.split(b"\n")
            fields = len(lines[1].split(b" ")) if len(lines) > 1 and lines[1].startswith(b"URL") else 5
        yield ArcRecord(url, ip, captured, mime, block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the blank line that ends it, and its payload; no head if it is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def warc_date(captured: str) -> str:
    """An ARC time of up to 14 digits as WARC writes it; missing parts are the earliest."""
    digits = captured if captured.isdigit() and len(captured) >= 4 else "1970"
    t = (digits + "00000101000000"[len(digits) :])[:14]
    return f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:]}Z"


def record_id(archive: str, number: int) -> str:
    """The same identifier for the same record of an archive, whoever converts it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def to_warc(record: ArcRecord, archive: str, number: int, original: dict | None) -> bytes:
    """The WARC record for an ARC record; a revisit of `original` (archive, number, url, captured) if given."""
    head, payload = split_http(record.block)
    fields = {"WARC-Record-ID": record_id(archive, number), "WARC-Date": warc_date(record.captured)}
    block = record.block
    if record.url.startswith("filedesc://"):
        kind, mime = "warcinfo", "application/warc-fields"
        fields["WARC-Filename"] = record.url.removeprefix("filedesc://")
        block = b"description: converted from an ARC archive\r\n"
    else:
        kind, mime = ("response", "application/http; msgtype=response") if head else ("resource", record.mime)
        fields |= {"WARC-Target-URI": record.url, "WARC-IP-Address": record.ip, "WARC-Payload-Digest": _digest(payload)}
    if original:
        kind, block = "revisit", head
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(original["archive"], original["number"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date(original["captured"]),
        }
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Type": mime, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record of an open WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def open_archive(path: str):
    store_, name = fs.FileSystem.from_uri(path)
    stream = store_.open_input_stream(name, compression=None)
    return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


def _each_alone(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def arc_records(archives: DataFrame) -> DataFrame:
    """(archive, number, url, captured, head, size, digest) of the records in the files `path`:
    the payload's bytes and its SHA-1 in hexadecimal, without the payload itself."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_archive(path) as stream:
                    for number, record in enumerate(read_arc(stream)):
                        head, payload = split_http(record.block)
                        rows.append((path, number, record.url, record.captured, head.decode("utf-8", "replace"), len(payload), hashlib.sha1(payload).hexdigest()))
                        if len(rows) == 10_000:
                            yield _records(rows)
                            rows = []
                if rows:
                    yield _records(rows)

    def _records(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["archive", "number", "url", "captured", "head", "size", "digest"])

    return _each_alone(archives.select("path")).mapInArrow(
        scan, "archive string, number long, url string, captured string, head string, size long, digest string"
    )


def convert_archives(archives: DataFrame, prefer: Column | None = None, min_payload: int = 1000, folder: str | None = None) -> DataFrame:
    """Write a WARC file for each ARC file (column path) and return their paths (path).

    Of records whose payloads are equal and have at least `min_payload` bytes, one is written
    whole and the others as revisits of it: that with the largest value of `prefer`, a column of
    `arc_records`; by default the earliest capture. folder must be open to all executors; it is
    new by default. Only the files returned count, so a repeated task leaves none half-written.
    """
    folder = folder or new_folder(archives.sparkSession, "warc")
    if prefer is None:
        prefer = -F.coalesce(F.try_to_number("captured", F.lit("99999999999999")), F.lit(0))
    records, _ = store(arc_records(archives).withColumn("prefer", prefer).drop("head"), "arc-records")
    whole = F.struct("prefer", "archive", "number", "url", "captured")
    equal = (
        records.where((F.col("size") >= min_payload) & ~F.col("url").startswith("filedesc://"))
        .groupBy("digest", "size")
        .agg(F.max(whole).alias("original"), F.count("*").alias("times"))
        .where("times > 1")
    )
    revisits = (
        records.where(~F.col("url").startswith("filedesc://"))
        .join(equal, ["digest", "size"])
        .where((F.col("archive") != F.col("original.archive")) | (F.col("number") != F.col("original.number")))
        .groupBy("archive")
        .agg(F.collect_list(F.struct("number", "original")).alias("revisits"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                originals = {r["number"]: r["original"] for r in again or ()}
                target, root = fs.FileSystem.from_uri(folder)
                target.create_dir(root, recursive=True)
                name = f"{path.rpartition('/')[2].partition('.')[0]}-{uuid.uuid4().hex}.warc.gz"
                with open_archive(path) as stream, target.open_output_stream(f"{root}/{name}", compression=None) as out:
                    for number, record in enumerate(read_arc(stream)):
                        out.write(gzip.compress(to_warc(record, path, number, originals.get(number)), 1))
                yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["path"])

    jobs = archives.select("path").join(revisits, F.col("path") == F.col("archive"), "left").select("path", "revisits")
    return store(_each_alone(store(jobs, "conversions")[0]).mapInArrow(write, "path string"), "warc-files")[0]


def warc_records(files: DataFrame) -> DataFrame:
    """(record_id, type, url, captured, refers_to, digest, head, payload) of the records in the
    WARC files `path`; digest is the payload's SHA-1 in hexadecimal. A revisit has no payload."""
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "url", "captured", "refers_to", "digest", "head")] + [("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_archive(path) as stream:
                    for fields, block in read_warc(stream):
                        head, payload = split_http(block)
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                        names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
                        digest = base64.b32decode(digest).hex() if digest else None
                        kept = None if fields["warc-type"] == "revisit" else payload
                        rows.append((*map(fields.get, names), digest, head.decode("utf-8", "replace"), kept))
                        held += len(block)
                        if held > OUT_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return _each_alone(files.select("path")).mapInArrow(
        read, "record_id string, type string, url string, captured string, refers_to string, digest string, head string, payload binary"
    )
