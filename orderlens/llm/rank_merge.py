"""Byte-pair encoding and decoding of whole texts by merging parts in order of their ranks.

A short word keeps its part boundaries and the ranks of neighbouring parts in two plain lists.
The smallest rank is looked for again and again, its boundary deleted and the ranks beside it
renewed. Scanning costs the square of the length, so long words keep their ranks in a heap.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceTokenizer, byte_letters, tokenizer

#: Characters up to which a word's ranks are scanned.
SHORT = 96
#: Words whose ids a worker keeps; beyond it starts anew.
KEPT = 200_000
#: Texts that are held at once.
ROWS = 256
#: The rank of two parts that never merge.
NEVER = 1 << 62


class RankMerger:
    """Encodes and decodes as the tokenizers library does with a byte-level BPE file."""

    def __init__(self, path: str):
        self.path = path
        parts = self._read()
        model = parts["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _read(self) -> dict:
        with open(self.path) as file:
            return json.load(file)

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """The rank of each two parts that merge; only encoding needs them."""
        merges = (m.split(" ") if isinstance(m, str) else m for m in self._read()["model"]["merges"])
        return {tuple(pair): rank for rank, pair in enumerate(merges)}

    @cached_property
    def cutter(self) -> PieceTokenizer:
        return tokenizer(self.path)

    @cached_property
    def content(self) -> list[bytes]:
        """What each id stands for; only decoding needs it."""
        names = {i: name for name, i in (self.ids | self.special).items()}
        return [self._bytes(names[i]) if i in names else b"" for i in range(max(names, default=-1) + 1)]

    def _bytes(self, name: str) -> bytes:
        """What a token stands for; names outside the byte letters stand for themselves."""
        values = {letter: byte for byte, letter in self.letters.items()}
        return bytes(values[c] for c in name) if all(c in values for c in name) else name.encode()

    def merge_short(self, word: str) -> list[str]:
        """The parts of a word: boundaries and adjacent ranks in lists, scanned for the minimum."""
        bounds, rank_of = list(range(len(word) + 1)), self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(word, word[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            del ranks[i], bounds[i + 1]
            for j in (i - 1, i):
                if 0 <= j < len(ranks):
                    a, b, c = bounds[j : j + 3]
                    ranks[j] = rank_of((word[a:b], word[b:c]), NEVER)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: str) -> list[str]:
        """The same parts, the ranks in a heap; ends[i] is the end of the part at i, 0 if none starts there."""
        size, rank_of = len(word), self.ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank_of(pair, NEVER), i, i + 1, i + 2) for i, pair in enumerate(zip(word, word[1:]))]
        heap = [entry for entry in heap if entry[0] < NEVER]
        heapify(heap)
        while heap:
            _, a, b, c = heappop(heap)
            if ends[a] != b or ends[b] != c:  # one of the two parts has merged since
                continue
            ends[a], ends[b], before[c] = c, 0, a
            for start in (before[a], a):
                if start >= 0 and ends[start] < size:
                    middle = ends[start]
                    end = ends[middle]
                    rank = rank_of((word[start:middle], word[middle:end]), NEVER)
                    if rank < NEVER:
                        heappush(heap, (rank, start, middle, end))
        parts, at = [], 0
        while at < size:
            parts.append(word[at : ends[at]])
            at = ends[at]
        return parts

    def word_ids(self, word: str) -> bytes:
        """The ids of one pre-token, as little-endian unsigned 32-bit numbers."""
        if word in self.special:
            return array("I", [self.special[word]]).tobytes()
        letters = word.encode().decode("latin-1").translate(self.letters)
        parts = self.merge_short(letters) if len(letters) <= SHORT else self.merge_long(letters)
        return array("I", [self.ids[p] for p in parts]).tobytes()

    def encode(self, text: str) -> bytes:
        known, out = self.known, []
        for word in self.cutter.pieces(text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= KEPT:
                    known.clear()
                ids = known[word] = self.word_ids(word)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens written out; unknown ids are skipped, broken characters replaced."""
        content = self.content
        numbers = np.frombuffer(ids, "<u4")
        return b"".join(map(content.__getitem__, numbers[numbers < len(content)].tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def merger(path: str) -> RankMerger:
    """One merger per worker process and file."""
    return RankMerger(path)


def _change(rows: DataFrame, column: str, kind: str, each) -> DataFrame:
    """The rows with one column replaced by each(batch's values), other columns untouched."""
    at = rows.columns.index(column)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {kind if i == at else f.dataType.simpleString()}" for i, f in enumerate(rows.schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                columns = part.columns
                columns[at] = pa.array(each(part.column(at)), pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) per row: the text's token ids as little-endian unsigned 32-bit numbers.

    Special tokens are recognised where a text writes them out, none are added. Null texts are
    empty. Repeated rows and rows without an id are encoded like any other.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("ids"))
    return _change(rows, "ids", "binary", lambda texts: [merger(tokenizer_path).encode(t.as_py()) for t in texts])


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """The rows with their token ids replaced by the text that they stand for, as column `text`.

    Null ids give an empty text. Any other columns stay, but for an earlier `text`.
    """
    rows = encoded.drop("text").withColumn(ids_col, F.coalesce(ids_col, F.lit(b"")))
    decoded = _change(rows, ids_col, "string", lambda ids: [merger(tokenizer_path).decode(i.as_py()) for i in ids])
    return decoded.withColumnRenamed(ids_col, "text")
