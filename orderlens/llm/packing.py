"""Packing of documents into training sequences by minimum bin slack.

A document longer than a sequence fills whole sequences; what remains of it waits in a pool.
From the pool, each sequence takes the lengths whose sum comes closest to its room, found by
dynamic programming over the sums that the pool can reach.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import tokenizer

#: Remainders that wait in a task's pool before sequences are filled from it.
POOL = 4096
#: Sequences that one task may number.
PER_TASK = 1 << 33
#: Bytes of ids that are handed on at once.
OUT_BYTES = 1 << 23

Piece = tuple[int | None, int, bytes, int]


def best_fill(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The multiset of lengths (length, how often) with the largest sum that is at most `room`.

    counts: how many pieces of each length there are. Bit s of a number says whether sum s can be
    reached; each length enters in groups of 1, 2, 4 ... pieces, longest first, until the room is
    filled exactly or all have entered. Going back over the states gives the counts used.
    """
    reach, states, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(group, left)
            states.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, group = left - take, group * 2
        if reach >> room:
            break
    target = reach.bit_length() - 1
    used: dict[int, int] = defaultdict(int)
    for before, length, take in reversed(states):
        if not before >> target & 1:
            used[length] += take
            target -= length * take
    return list(used.items())


class Packer:
    """Fills sequences from the documents of one task, in the order in which they come."""

    def __init__(self, room: int):
        self.room, self.sequence, self.waiting = room, 0, 0
        self.pool: dict[int, deque[Piece]] = defaultdict(deque)

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // 4, 4 * self.room
        whole = len(ids) // step * step
        for i in range(0, whole, step):
            yield from self._fill([(doc, i // 4, ids[i : i + step], total)])
        if whole < len(ids):
            self.pool[total % self.room].append((doc, whole // 4, ids[whole:], total))
            self.waiting += 1
        if self.waiting >= POOL:
            while self.waiting > POOL // 2:
                yield from self._next()

    def _next(self) -> Iterator[tuple]:
        pieces = []
        for length, times in best_fill({k: len(v) for k, v in self.pool.items()}, self.room):
            pieces += [self.pool[length].popleft() for _ in range(times)]
            if not self.pool[length]:
                del self.pool[length]
        self.waiting -= len(pieces)
        return self._fill(pieces)

    def _fill(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def close(self) -> Iterator[tuple]:
        """Fill sequences until the pool is empty. The last, short of ids, is cut into sequences
        whose lengths are powers of two, which need no padding."""
        while self.waiting:
            filled = list(self._next())
            size = sum(len(p[2]) // 4 for p in filled)
            if self.waiting or size == self.room:
                yield from filled
                continue
            self.sequence -= 1
            left, part = size, []
            for doc, start, ids, total, _, _ in filled:
                while ids:
                    room = (1 << (left.bit_length() - 1)) - sum(len(p[2]) // 4 for p in part)
                    part.append((doc, start, ids[: 4 * room], total))
                    start, ids = start + room, ids[4 * room :]
                    if len(part[-1][2]) == 4 * room:
                        yield from self._fill(part)
                        left, part = left - (1 << (left.bit_length() - 1)), []


def pack_documents(
    docs: DataFrame, tokenizer_path: str, room: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: id, start (its document's ids before it), ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence).

    Every document ends with `end_id`; null texts hold nothing else. Each task packs its own
    rows in their order, so neither texts nor ids are shuffled and an order by training position
    is kept up to the pool's size. Repeated rows and rows without an id are packed like others.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, first = tokenizer(tokenizer_path), Packer(room), TaskContext.get().partitionId() * PER_TASK
        tail = int(end_id).to_bytes(4, "little")

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for key, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield from packer.add(key.as_py(), encoder.encode(text.as_py() or "") + tail)
            yield from packer.close()

        rows, held = [], 0
        for doc, start, ids, total, sequence, offset in pieces():
            rows.append((doc, start, ids, total, first + sequence, offset))
            held += len(ids)
            if held > OUT_BYTES:
                yield _batch(rows, schema)
                rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = texts.mapInArrow(run, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
