"""Token ids in compressed binary files, and back.

Ids lie in blocks of a fixed size. Each block is transposed into planes: the first bytes of all
its ids, then the second bytes, and so on (or the same bit by bit), so that planes of high bits,
nearly constant, compress to almost nothing. Every plane is a zstandard frame of its own.

A file holds: the frames; a frame with the document ids and one with their token counts; the
index, three unsigned 64-bit numbers per frame (position, bytes, ids in its block); and at the
end the number of frames, the planes per block, and the mark below.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.pieces import tokenizer
from orderlens.llm.storage import new_folder, store

MARK = b"IDPLANES"
BLOCK = 1 << 16
_NO_ID = -(1 << 63)
_FRAME, _END = struct.Struct("<QQQ"), struct.Struct("<QQ8s")


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """A block of unsigned 32-bit ids as 4 byte planes or 32 bit planes."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == 32:
        return [np.packbits(column).tobytes() for column in np.unpackbits(rows, axis=1, bitorder="little").T]
    return [column.tobytes() for column in rows.T]


def from_planes(planes: list[bytes], size: int) -> np.ndarray:
    columns = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        columns = np.packbits(np.unpackbits(columns, axis=1, count=size), axis=0, bitorder="little")
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


class PlaneWriter:
    """Writes one file of documents' ids to an open stream."""

    def __init__(self, stream, planes: int = 4, block: int = BLOCK):
        self.stream, self.planes, self.block = stream, planes, block
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.held, self.size, self.at = [], 0, 0
        self.index: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        self.docs.append((doc, len(ids) // 4))
        self.held.append(ids)
        self.size += len(ids) // 4
        if self.size >= self.block:
            self._flush(last=False)

    def _frame(self, data: bytes, size: int) -> None:
        packed = self.pack(data)
        self.stream.write(packed)
        self.index.append((self.at, len(packed), size))
        self.at += len(packed)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        full = len(ids) if last else len(ids) // self.block * self.block
        for i in range(0, full, self.block):
            part = ids[i : min(i + self.block, full)]
            for plane in to_planes(part, self.planes):
                self._frame(plane, len(part))
        self.held, self.size = [ids[full:].tobytes()], len(ids) - full

    def close(self) -> None:
        self._flush(last=True)
        for column in zip(*self.docs, strict=True) if self.docs else ((), ()):
            self._frame(np.array([_NO_ID if x is None else x for x in column], "<i8").tobytes(), len(column))
        for entry in self.index:
            self.stream.write(_FRAME.pack(*entry))
        self.stream.write(_END.pack(len(self.index), self.planes, MARK))


def read_documents(file) -> Iterator[tuple[int | None, bytes]]:
    """Each document of an open, seekable file with its ids, holding one block at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    end = file.seek(0, 2) or file.tell()
    file.seek(end - _END.size)
    frames, planes, mark = _END.unpack(file.read(_END.size))
    if mark != MARK:
        raise ValueError("not a file of token-id planes")
    file.seek(end - _END.size - frames * _FRAME.size)
    index = list(_FRAME.iter_unpack(file.read(frames * _FRAME.size)))

    def frame(entry: tuple[int, int, int]) -> bytes:
        file.seek(entry[0])
        return unpack(file.read(entry[1]))

    docs, sizes = (np.frombuffer(frame(e), "<i8").tolist() for e in index[-2:])
    held, block = b"", 0
    for doc, size in zip(docs, sizes, strict=True):
        parts, missing = [], 4 * size
        while missing:
            if not held:
                own = index[block : block + planes]
                held, block = from_planes([frame(e) for e in own], own[0][2]).tobytes(), block + planes
            parts.append(held[:missing])
            held, missing = held[missing:], missing - len(parts[-1])
        yield (None if doc == _NO_ID else doc), b"".join(parts)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, planes: int = 4
) -> DataFrame:
    """Encode all texts, append `end_id` to each, and write them in ascending order of their ids.

    Returns the manifest: one row per file (path, first_id, n_docs, n_ids, start: the ids in all
    files before it). Only files in the manifest count; a task that is repeated writes a new file,
    so a lost executor leaves no half-written one behind in it. folder must be open to all
    executors; it is new by default. Null texts are empty; rows without an id come first; repeated
    rows are written each.
    """
    folder = folder or new_folder(docs.sparkSession, "token-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = tokenizer(tokenizer_path), None
        tail = int(end_id).to_bytes(4, "little")
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                if writer is None:
                    store_, root = fs.FileSystem.from_uri(folder)
                    store_.create_dir(root, recursive=True)
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.ids"
                    stream = store_.open_output_stream(f"{root}/{name}")
                    writer = PlaneWriter(stream, planes)
                writer.add(key.as_py(), encoder.encode(text.as_py() or "") + tail)
        if writer:
            writer.close()
            stream.close()
            row = {"path": f"{folder}/{name}", "first_id": writer.docs[0][0], "n_docs": len(writer.docs), "n_ids": sum(n for _, n in writer.docs)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files, _ = store(ordered.mapInArrow(write, "path string, first_id long, n_docs long, n_ids long"), "token-manifest")
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) per document of the files: the ids of all documents before it, and its
    own as little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store_, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store_.open_input_file(name) as file:
                    for doc, ids in read_documents(file):
                        rows.append((doc, start, ids))
                        start += len(ids) // 4
                        held += len(ids)
                        if held > 1 << 23:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = manifest.select("path", "start")
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "id long, start long, ids binary").withColumnRenamed("id", id_col)
