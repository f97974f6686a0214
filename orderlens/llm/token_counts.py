"""Token counts of documents without encoding them: each distinct pre-token is counted once.

Pre-tokens are dealt by hash to buckets. Every batch of documents sends each bucket its distinct
pre-tokens and where they stand; a bucket counts the tokens of each of its pre-tokens once, joins
them with the places, and returns sums per document. Neither ids nor a row per word arise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import KEPT, PieceTokenizer, tokenizer

BUCKETS = 1024
#: Documents and characters of a batch; places fit in 16 bits.
BATCH, BATCH_CHARS = 16_384, 48_000_000
#: A pre-token that stands more than once in so many documents of a batch is counted on the spot,
#: so no bucket gets much more than the others.
HOT = 64
#: Batches whose sums a bucket's task holds at once.
OPEN = 256

_SENT = pa.schema(
    [
        ("bucket", pa.int32()), ("block", pa.int64()), ("pieces", pa.list_(pa.string())), ("times", pa.binary()), ("places", pa.binary()),
        ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("sums", pa.binary()),
    ]
)
_SENT_SQL = "bucket int, block long, pieces array<string>, times binary, places binary, ids array<long>, sizes array<long>, sums binary"


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
    """The rows (id, text) in groups of bounded size."""
    rows, chars = [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            rows.append((key.as_py(), text.as_py() or ""))
            chars += len(rows[-1][1])
            if len(rows) >= BATCH or chars >= BATCH_CHARS:
                yield rows
                rows, chars = [], 0
    if rows:
        yield rows


def _parts(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as binary values."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


class _Counter:
    """Tokens per pre-token, remembered up to a bound."""

    def __init__(self, encoder: PieceTokenizer):
        self.encoder, self.known = encoder, {}

    def __call__(self, pieces: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KEPT:
            known.clear()
        for p in pieces:
            if p not in known:
                known[p] = len(self.encoder.piece_ids(p))
        return np.fromiter((known[p] for p in pieces), np.int64, len(pieces))


def _send(rows: list[tuple[int | None, str]], block: int, encoder: PieceTokenizer, tokens: _Counter) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the batch's pre-tokens, and one with what is counted already."""
    code: dict[str, int] = defaultdict(count().__next__)
    codes, sums = [], np.zeros(len(rows), np.int64)
    for _, text in rows:
        pieces = encoder.pieces(text)
        codes.append(np.fromiter(map(code.__getitem__, pieces), np.int32, len(pieces)))
    places = np.repeat(np.arange(len(rows), dtype=np.uint16), [len(c) for c in codes])
    codes = np.concatenate(codes)
    names = np.array(list(code), dtype=object)
    times = np.bincount(codes, minlength=len(names))
    hot = times > max(len(rows) / HOT, 1)
    counts = np.zeros(len(names), np.int64)
    counts[hot] = tokens(names[hot].tolist())
    sums += np.bincount(places, weights=counts[codes], minlength=len(rows)).astype(np.int64)
    sizes = [len(text.encode()) for _, text in rows]
    first = [block % BUCKETS], [block], [[]], [b""], [b""], [[key for key, _ in rows]], [sizes], [sums.tobytes()]
    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(first, _SENT, strict=True)], schema=_SENT)
    if hot.all():
        return
    bucket = np.where(hot, BUCKETS, pd.util.hash_array(names, categorize=False) % BUCKETS).astype(np.int64)
    order = np.argsort(bucket, kind="stable")[: len(names) - int(hot.sum())]
    rank = np.full(len(names), len(order))
    rank[order] = np.arange(len(order))
    ranks = rank[codes]
    cold = np.flatnonzero(ranks < len(order))
    places = places[cold[np.argsort(ranks[cold], kind="stable")]]
    times = times[order].astype(np.int32)
    used, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    pieces = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(names[order], pa.string()))
    empty = [pa.nulls(len(used), f.type) for f in list(_SENT)[5:]]
    columns = [pa.array(used, pa.int32()), pa.array([block] * len(used)), pieces, _parts(times, ends), _parts(places, np.cumsum(times)[ends - 1])]
    yield pa.record_batch([*columns, *empty], schema=_SENT)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per row, without begin, end or other added special tokens.

    Null texts are empty and have no tokens. Special tokens that a text writes out count as one.
    Rows are counted each for itself, so repeated rows and rows without an id are like any other.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokenizer(tokenizer_path), TaskContext.get().partitionId()
        tokens = _Counter(encoder)
        for number, rows in enumerate(_batches(batches)):
            yield from _send(rows, (task << 24) + number, encoder, tokens)

    result = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("sums", pa.binary())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums per batch of documents over the buckets of this task."""
        tokens, held = _Counter(tokenizer(tokenizer_path)), {}

        def closed() -> pa.RecordBatch:
            rows = [{"block": b, "sums": s.tobytes()} for b, s in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, result)

        for batch in batches:
            ready = batch.filter(pc.is_valid(batch["sums"]))
            if ready.num_rows:
                yield ready.select(result.names)
            for bucket in batch.filter(pc.is_null(batch["sums"])).select(["block", "pieces", "times", "places"]).to_pylist():
                counts = tokens(bucket["pieces"])
                places = np.frombuffer(bucket["places"], np.uint16)
                weights = np.repeat(counts, np.frombuffer(bucket["times"], np.int32))
                own = np.bincount(places, weights=weights).astype(np.int32)
                sums = held.get(bucket["block"])
                if sums is None or len(sums) < len(own):
                    held[bucket["block"]] = own if sums is None else own + np.pad(sums, (0, len(own) - len(sums)))
                else:
                    sums[: len(own)] += own
                if len(held) > OPEN:
                    yield closed()
        if held:
            yield closed()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch's documents with their sums; its rows follow each other."""
        block, ids, sizes, total = None, [], [], np.zeros(1 << 16, np.int64)

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in (ids, sizes, total[: len(ids)])], names=["id", "n_bytes", "n_tokens"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if block is not None:
                        yield done()
                    block, total = row["block"], np.zeros(1 << 16, np.int64)
                if row["ids"] is not None:
                    ids, sizes = row["ids"], row["sizes"]
                own = np.frombuffer(row["sums"], np.int32 if row["ids"] is None else np.int64)
                total[: len(own)] += own
        if block is not None:
            yield done()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sums = (
        rows.mapInArrow(send, _SENT_SQL)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(add, "block long, ids array<long>, sizes array<long>, sums binary")
    )
    counted = sums.repartition("block").sortWithinPartitions("block").mapInArrow(finish, "id long, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
