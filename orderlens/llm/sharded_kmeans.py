"""K-means whose vectors and centroids are cut into blocks of columns.

Vectors are stored in chunks of rows, each chunk as one matrix per block of columns. A block's
task holds its own slice of the centroids and computes exact partial distances. They are added up
per chunk, which gives every vector its nearest centroid. Each block then takes the means of its
own columns: only cluster numbers travel back to it, no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import discard, store

#: Vectors of a chunk.
ROWS = 4096
#: Size that components may have, so that squared distances fit in 64 bits.
LARGEST = 1 << 27

_SHARDS = "chunk long, block int, size int, ids array<long>, values binary"
_PARTIAL = "chunk long, size int, least binary, above binary"
_NEAREST = "chunk long, clusters binary, distances binary"


def column_blocks(vectors: DataFrame, width: int, block_width: int) -> DataFrame:
    """Vectors (id, vector array<long> of `width` numbers) as chunks of rows, one row per block of columns.

    values is a matrix of the smallest integers that hold it; the first block carries the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                table = part.column(1).flatten().to_numpy().reshape(-1, width)
                rows = []
                for block, column in enumerate(range(0, width, block_width)):
                    own = table[:, column : column + block_width]
                    kind = np.promote_types(np.min_scalar_type(own.min()), np.min_scalar_type(-abs(own.max()) - 1))
                    ids = part.column(0).to_pylist() if block == 0 else None
                    rows.append({"chunk": number, "block": block, "size": len(own), "ids": ids, "values": own.astype(kind).tobytes()})
                number += 1
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("chunk", pa.int64()), ("block", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("values", pa.binary())])
    return vectors.select("id", "vector").mapInArrow(cut, _SHARDS)


def _matrix(values: bytes, size: int, width: int) -> np.ndarray:
    return np.frombuffer(values, f"i{len(values) // (size * width)}").reshape(size, width).astype(np.int64)


def partial_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (points x centres) over some columns, exact."""
    largest = max(abs(points).max(), abs(centres).max())
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # doubles are exact up to there
    a, b = points.astype(kind), centres.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest_centres(shards: DataFrame, centres: np.ndarray, block_width: int) -> DataFrame:
    """(chunk, clusters, distances): each vector's nearest centroid, the smallest number among equals."""
    slices = shards.sparkSession.sparkContext.broadcast([centres[:, i : i + block_width] for i in range(0, centres.shape[1], block_width)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = slices.value[row["block"]]
                far = partial_distances(_matrix(row["values"], row["size"], own.shape[1]), own)
                least = far.min(axis=1)
                above = far - least[:, None]
                above = above.astype(np.min_scalar_type(above.max()))
                out = [row["chunk"]], [row["size"]], [least.tobytes()], [above.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                                 names=["chunk", "size", "least", "above"])

    def add(blocks: pa.Table) -> pa.Table:
        total = 0
        for row in blocks.to_pylist():
            above = np.frombuffer(row["above"], f"u{len(row['above']) // (row['size'] * len(centres))}").reshape(row["size"], -1)
            total = total + above.astype(np.int64) + np.frombuffer(row["least"], np.int64)[:, None]
        clusters = total.argmin(axis=1)
        found = np.take_along_axis(total, clusters[:, None], axis=1)
        return pa.table({"chunk": blocks["chunk"][:1], "clusters": [clusters.astype(np.int32).tobytes()], "distances": [found.tobytes()]})

    parts = shards.select("chunk", "block", "size", "values").mapInArrow(measure, _PARTIAL)
    return parts.groupBy("chunk").applyInArrow(add, _NEAREST)


def moved_centres(shards: DataFrame, nearest: DataFrame, centres: np.ndarray, block_width: int) -> np.ndarray:
    """The floored means of every cluster, each block of columns on its own; empty clusters stay."""
    width = centres.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centres.shape, np.int64), np.zeros(centres.shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                columns = slice(row["block"] * block_width, min((row["block"] + 1) * block_width, width))
                clusters = np.frombuffer(row["clusters"], np.int32)
                order = np.argsort(clusters, kind="stable")
                used, starts = np.unique(clusters[order], return_index=True)
                points = _matrix(row["values"], row["size"], columns.stop - columns.start)
                sums[used, columns] += np.add.reduceat(points[order], starts)
                sizes[used, columns] += np.diff(np.append(starts, len(order)))[:, None]
        cluster, column = np.nonzero(sizes)
        yield pa.record_batch([pa.array(v) for v in (cluster, column, sums[cluster, column], sizes[cluster, column])], names=["cluster", "column", "total", "size"])

    parts = shards.select("chunk", "block", "size", "values").join(nearest.select("chunk", "clusters"), "chunk")
    sums = parts.mapInArrow(add, "cluster long, column long, total long, size long").groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    out = centres.copy()
    for row in sums.select("cluster", "column", F.expr("(total - pmod(total, size)) div size").alias("mean")).collect():
        out[row["cluster"], row["column"]] = row["mean"]
    return out


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    width: int,
    scale: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 2,
    block_width: int = 32,
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) per vector, in integers throughout.

    Components count as floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of `seed:id`. Each of `rounds` rounds assigns all vectors to the nearest centroid by
    squared distance, the smallest number among equals, and moves every centroid that has vectors
    to the floor of their mean. centroid holds the components of the final one. cluster_inertia
    and inertia add the distances of the vector's cluster and of all.

    Left out are vectors that are null, have another length than `width`, hold null or non-finite
    components, or such as exceed 2^27 once scaled. Rows that repeat an id are vectors of their
    own; those without an id come last among the first centroids. Fewer vectors than `clusters`
    give as many clusters. Centroids, `clusters` x `width` numbers, are all that the driver holds.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    sound = (F.size(vector_col) == width) & F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.where(sound).select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    shards, path = store(column_blocks(rows, width, block_width), "column-blocks")
    centres = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        moved = moved_centres(shards, nearest_centres(shards, centres, block_width), centres, block_width)
        if (moved == centres).all():  # later rounds would change nothing either
            break
        centres = moved

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = np.frombuffer(row["clusters"], np.int32), np.frombuffer(row["distances"], np.int64)
                yield pa.record_batch([pa.array(row["ids"], pa.int64()), *map(pa.array, found)], names=["id", "cluster", "distance"])

    ids = shards.where("block = 0").select("chunk", "ids")
    found = ids.join(nearest_centres(shards, centres, block_width), "chunk").mapInArrow(unpack, "id long, cluster int, distance long")
    found, _ = store(found, "clusters")
    discard(spark, path)
    sums = {row["cluster"]: row["sum"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = pd.DataFrame({"cluster": range(len(centres)), "cluster_inertia": [sums.get(i, 0) for i in range(len(centres))], "centroid": centres.tolist()})
    about = spark.createDataFrame(about.assign(inertia=sum(sums.values())), "cluster int, cluster_inertia long, centroid array<long>, inertia long")
    joined = found.join(F.broadcast(about), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
