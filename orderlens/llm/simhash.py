"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bit_trie import near_pairs
from orderlens.llm.components import Forest, connected_components
from orderlens.llm.storage import store

#: Fingerprints that one task aims to hold from each side of a join.
BLOCK = 16_384
#: Shingles whose bits are counted at once.
STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without a word.

    Words end at ASCII white space, and A-Z count as a-z. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    hash_, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, STEP):
        spans = zip(starts[i : min(i + STEP, n)].tolist(), ends[i + size - 1 : i + STEP + size - 1].tolist())
        hashes = np.array([hash_(joined[x:y], 42) for x, y in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, bits) per row; bits is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, bits long"
    )


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_bits` bits of each other into groups.

    prints: distinct fingerprints (bits) with a document (id) each. If two fingerprints differ
    in k bits, then in one of k // 2 + 1 segments they differ in at most one bit. So each segment
    in turn heads the trie with an error budget of one bit. Tasks take pairs of subtrees below a
    short prefix; subtrees that hold far more than their share are cut and compared piece by
    piece, so no task grows with the data. Tasks return a spanning forest, not all pairs.
    """
    segments = max_bits // 2 + 1
    head_bits = max_bits // segments
    width = 64 // segments
    total = prints.count()
    prefix = min(width, max(1, math.ceil(math.log2(max(total, 1) / BLOCK)))) if total else 1
    turned = None
    for k in range(segments):
        shift = k * width
        bits = F.shiftleft("bits", shift).bitwiseOR(F.shiftrightunsigned("bits", 64 - shift)) if k else F.col("bits")
        part = prints.select(F.lit(k).alias("turn"), bits.alias("bits"), "id")
        turned = part if turned is None else turned.union(part)
    turned = turned.withColumn("node", F.shiftrightunsigned("bits", 64 - prefix))
    sizes = turned.groupBy("turn", "node").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("pieces"))
    near = [F.col("node")] + [F.col("node").bitwiseXOR(F.lit(1 << i)) for i in range(prefix if head_bits else 0)]
    rows = (
        turned.join(sizes, ["turn", "node"])
        .withColumn("piece", F.pmod(F.xxhash64("bits"), F.col("pieces")).cast("int"))
        .drop("pieces")
        .withColumn("other", F.explode(F.array(*near)))
        .join(sizes.withColumnRenamed("node", "other"), ["turn", "other"])
        .withColumn("other_piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    )
    mine, theirs = F.struct("node", "piece"), F.struct(F.col("other").alias("node"), F.col("other_piece").alias("piece"))
    rows = rows.select(
        "turn", F.least(mine, theirs).alias("x"), F.greatest(mine, theirs).alias("y"), (mine > theirs).alias("second"), "bits", "id"
    )

    def join(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("bits", key=lambda b: b.to_numpy().view(np.uint64))
        second = block["second"].to_numpy()
        values, ids = block["bits"].to_numpy().view(np.uint64), block["id"].to_numpy()
        own = block["x"].iloc[0] == block["y"].iloc[0]
        if not own and (second.all() or not second.any()):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        forest = Forest(len(ids))
        near_pairs(
            values[left],
            None if own else values[right],
            max_bits,
            width,
            head_bits,
            lambda a, b: forest.link(left[a], left[b] if own else right[b]),
        )
        a, b = forest.edges()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return rows.groupBy("turn", "x", "y").applyInPandas(join, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per row: groups of documents whose fingerprints chain
    together in steps of at most `max_bits` differing bits.

    fingerprint has 16 hexadecimal digits; component_id is the smallest id of the group. Null
    and blank texts have the fingerprint zero and link like any other. A row with a null id
    keeps its fingerprint; its component is that of the documents that share the fingerprint,
    null if none has an id. Repeated rows repeat their result. Other columns are not read.
    """
    prints, _ = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct, _ = store(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.where("id is not null"), max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows that share an id are one document. Rows without an id stay.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(first, id_col).dropDuplicates([id_col]).select(docs.columns)
    return kept.union(docs.where(F.col(id_col).isNull()))
