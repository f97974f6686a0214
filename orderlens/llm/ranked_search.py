"""Ranked search over texts with a K2-treap of terms and documents.

A block of documents is a grid with a row per term and a column per document; a cell holds how
much the term counts there. The grid is stored as a quadtree without its empty parts, each node
with the largest value below it. A query follows the paths of its terms' rows together, always
into the documents whose largest values promise the most, until no part of the grid can hold a
better document than those found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderlens.llm.storage import store

#: Documents of a grid.
COLUMNS = 8192
#: Queries that are searched for together; more are taken in turns.
QUERIES = 20_000
#: Ranges of documents that a search opens at once.
OPEN = 512
#: Stands for a document without an id: behind all others.
NO_ID = (1 << 63) - 1

#: Terms are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_TERM_BYTES).split()


class GridTree:
    """A quadtree over the cells (row, column, value) of a square grid.

    Nodes lie level by level: 0 stands for all empty ones, 1 is the root. `children` has a bit for
    each quadrant that is not empty, `first` the place of the first of them, `most` the largest
    value below the node.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        codes = _interleave(rows) << np.uint64(1) | _interleave(columns)
        order = np.argsort(codes)
        codes, most = codes[order], values[order]
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64), most)]
        for _ in range(self.depth):
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            children = np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts)
            codes, most = above[starts], np.maximum.reduceat(most, starts)
            levels.append((children, starts, most))
        levels.append((np.zeros(1, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64)))
        levels.reverse()
        ends = np.cumsum([len(level[0]) for level in levels])
        self.children = np.concatenate([level[0] for level in levels])
        self.first = np.concatenate([level[1] + end for level, end in zip(levels, ends, strict=True)]).astype(np.int32)
        self.most = np.concatenate([level[2] for level in levels])

    def quadrant(self, nodes: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The nodes' quadrants (2 * lower half + right half)."""
        place = _PLACES[self.children[nodes], which]
        return np.where(place < 0, 0, self.first[nodes] + place)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, sums) with the `count` largest weighted sums over the rows, and all equal to the
        last of them; only sums of `least` or more."""
        inside = rows >> self.depth == 0
        rows, weights = rows[inside], weights[inside]
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        column, level = np.zeros(1, np.int64), np.zeros(1, np.int64)
        nodes = np.ones((1, len(rows)), np.int32)
        bound = np.array([self.most[1] * weights.sum()])
        while len(column):
            open_ = np.argpartition(-bound, OPEN)[:OPEN] if len(bound) > OPEN else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[open_] = False
            step = self.depth - 1 - level[open_]
            lower = (rows >> step[:, None] & 1) << 1
            new = np.concatenate([self.quadrant(nodes[open_], lower | right) for right in (0, 1)])
            sides = np.concatenate([column[open_] * 2, column[open_] * 2 + 1])
            value = self.most[new] @ weights
            deep = np.tile(level[open_] + 1, 2)
            done = (deep == self.depth) & (value >= least)
            found, sums = np.append(found, sides[done]), np.append(sums, value[done])
            if len(sums) > count:
                least = max(least, int(np.partition(sums, -count)[-count]))
                found, sums = found[sums >= least], sums[sums >= least]
            more = deep < self.depth
            column, level = np.append(column[rest], sides[more]), np.append(level[rest], deep[more])
            nodes, bound = np.concatenate([nodes[rest], new[more]]), np.append(bound[rest], value[more])
            worth = bound >= least
            column, level, nodes, bound = column[worth], level[worth], nodes[worth], bound[worth]
        return found, sums


#: Where a quadrant lies among those that are there, by their bits; -1 if it is empty.
_PLACES = np.array([[(bits & ((1 << q) - 1)).bit_count() if bits >> q & 1 else -1 for q in range(4)] for bits in range(16)], np.int32)


def _interleave(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a zero before each."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, size, terms, times) per document with a term: its number of terms, and which of the asked ones it has how often."""
    asked = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = asked.value.get
        for batch in batches:
            columns = [], [], [], []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                words = terms(text.as_py() or b"")
                if words:
                    times = Counter(map(number, words))
                    times.pop(None, None)
                    for column, value in zip(columns, (key.as_py(), len(words), list(times), list(times.values())), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.mapInArrow(count, "id long, size long, terms array<int>, times array<long>")


def impact(times: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How much a term counts in a document of `sizes` terms that holds it `times` times."""
    length = 50 + 50 * sizes * documents // words
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """(query id, rank, document id, score): the `count` best documents for each query.

    The score sums over the query's distinct terms how rare the term is times how much it counts
    in the document, which grows with its occurrences and falls with the document's length.
    Documents without a common term are no result. Equal scores go by document id.

    Null and empty texts match nothing. Rows that repeat a query id are one query with the terms
    of all; queries without an id are left out. Repeated document rows are ranked each for itself,
    those without an id behind others of the same score. Any number of queries works: they are
    searched for in groups of 20,000, each with one pass over the documents.
    """
    asked = queries.where(F.col(query_id_col).isNotNull()).select(F.col(query_id_col).alias("query"), F.col(query_text_col).cast("binary").alias("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    groups = max(math.ceil(asked.count() / QUERIES), 1)
    found = None
    for group in range(groups):
        own: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toLocalIterator():
            own.setdefault(row["query"], set()).update(terms(row["text"] or b""))
        part = _search(texts, own, count, asked.schema["query"].dataType)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
    )


def _search(texts: DataFrame, queries: dict, count: int, query_type) -> DataFrame:
    """(query, id, score): candidates for the queries' best documents, `count` from each task."""
    spark = texts.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    postings, _ = store(_postings(texts, numbers), "postings")
    documents, words = postings.agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    rows = {query: np.array(sorted(numbers[t] for t in own), np.int64) for query, own in queries.items()}
    rows = {query: own[weights[own] > 0] for query, own in rows.items()}
    names = [query for query, own in rows.items() if len(own)]
    shared = spark.sparkContext.broadcast((weights, [rows[query] for query in names]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for ids, tree in _grids(batches, documents, words):
            for i, own in enumerate(asked):
                keys, scores = best[i]
                least = int(scores.min()) if len(scores) >= count else 1
                columns, sums = tree.best(own, weights[own], count, least)
                keys, scores = np.append(keys, ids[columns]), np.append(scores, sums)
                order = np.lexsort((keys, -scores))[:count]
                best[i] = keys[order], scores[order]
        for i, (keys, scores) in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(keys), i)), pa.array(keys, mask=keys == NO_ID), pa.array(scores)], names=["number", "id", "score"])

    found = postings.where(F.size("terms") > 0).mapInArrow(search, "number long, id long, score long")
    about = spark.createDataFrame(list(enumerate(names)), StructType().add("number", LongType()).add("query", query_type))
    return found.join(about, "number").select("query", "id", "score")


def _grids(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[tuple[np.ndarray, GridTree]]:
    """The documents' ids and their tree, COLUMNS documents at a time."""
    waiting, held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, COLUMNS):
            part = batch.slice(start, COLUMNS)
            if held + part.num_rows > COLUMNS:
                yield _grid(waiting, documents, words)
                waiting, held = [], 0
            waiting.append(part)
            held += part.num_rows
    if held:
        yield _grid(waiting, documents, words)


def _grid(parts: list[pa.RecordBatch], documents: int, words: int) -> tuple[np.ndarray, GridTree]:
    table = pa.Table.from_batches(parts).combine_chunks()
    ids = table["id"].fill_null(NO_ID).to_numpy()
    lists = table["terms"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    terms_, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
    columns = np.repeat(np.arange(len(ids)), lengths)
    return ids, GridTree(terms_, columns, impact(times, np.repeat(table["size"].to_numpy(), lengths), documents, words))
