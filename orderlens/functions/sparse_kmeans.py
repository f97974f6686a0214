"""K-means over sparse vectors with many columns, such as weighted term counts.

The driver keeps each cluster's column sums. A pass sends it only what changed in them: the
vectors that moved to another cluster, added up per cluster and column. Late passes move few
vectors, so what the driver receives hardly depends on how many passes a fit takes.

Values are summed as whole numbers, so centers depend neither on the order of rows nor on how
they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values are rounded to multiples of 1 / UNIT; 2^33 vectors of length 1 can be summed.
UNIT = 1 << 30

_CHANGES = "cluster int, slot int, total long, size long"


def _parts(batch: pa.RecordBatch, features: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, column and whole-number value of all entries of a batch's sparse vectors."""
    vectors = batch.column(features)
    slots, values = vectors.field("indices"), vectors.field("values")
    counts = np.diff(slots.offsets.to_numpy())
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, slots.flatten().to_numpy(), np.rint(values.flatten().to_numpy() * UNIT).astype(np.int64)


def _nearest(parts: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, centers: np.ndarray) -> np.ndarray:
    """The nearest center of each of n vectors, ties to the lower number."""
    rows, slots, values = parts
    products = [np.bincount(rows, weights=values / UNIT * center[slots], minlength=n) for center in centers]
    return ((centers**2).sum(axis=1)[:, None] - 2 * np.array(products)).argmin(axis=0)


def _changes(vectors: DataFrame, features: str, centers: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """What the sums (and, in slot -1, the sizes) of clusters gain and lose from ``before`` to ``centers``."""
    shared = vectors.sparkSession.sparkContext.broadcast((centers, before))

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, last = shared.value
        sums, sizes = np.zeros(now.shape, np.int64), np.zeros(len(now), np.int64)
        touched = np.zeros(now.shape, bool)
        for batch in batches:
            parts, n = _parts(batch, features), batch.num_rows
            own = _nearest(parts, n, now)
            old = np.full(n, -1) if last is None else _nearest(parts, n, last)
            rows, slots, values = parts
            for clusters, sign in ((own, 1), (old, -1)):
                change = (own != old) & (clusters >= 0)
                entry = change[rows]
                np.add.at(sums, (clusters[rows[entry]], slots[entry]), sign * values[entry])
                np.add.at(sizes, clusters[change], sign)
                touched[clusters[rows[entry]], slots[entry]] = True
        cluster, slot = np.nonzero(touched & (sums != 0))
        some = np.nonzero(sizes)[0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([cluster, some]), pa.int32()),
                pa.array(np.concatenate([slot, np.full(len(some), -1)]), pa.int32()),
                pa.array(np.concatenate([sums[cluster, slot], np.zeros(len(some), np.int64)])),
                pa.array(np.concatenate([np.zeros(len(cluster), np.int64), sizes[some]])),
            ],
            names=["cluster", "slot", "total", "size"],
        )

    found = vectors.select(features).mapInArrow(moved, _CHANGES).groupBy("cluster", "slot")
    return found.agg(F.sum("total").alias("total"), F.sum("size").alias("size")).where("total != 0 OR size != 0")


def fit_centers(vectors: DataFrame, features: str, start: np.ndarray) -> np.ndarray:
    """Lloyd's passes from the ``start`` centers until none changes the clusters' sums any more.

    ``features`` holds Spark ML sparse vectors. Clusters that lose all their vectors keep their center.
    """
    centers, before = np.asarray(start, dtype=float), None
    sums, sizes, seen = np.zeros(centers.shape, np.int64), np.zeros(len(centers), np.int64), set()
    while True:
        changed = _changes(vectors, features, centers, before).toArrow()
        cluster, slot, total, size = (changed.column(i).to_numpy() for i in range(4))
        whole = slot < 0
        np.add.at(sizes, cluster[whole], size[whole])
        np.add.at(sums, (cluster[~whole], slot[~whole]), total[~whole])
        # Equal sums give equal centers. Sums from earlier passes can only return by rounding.
        state = hash(sums.tobytes())
        if state in seen:
            return centers
        seen.add(state)
        before, centers = centers, np.where(sizes[:, None] > 0, sums / UNIT / np.maximum(sizes, 1)[:, None], centers)


def with_cluster(vectors: DataFrame, key: str, features: str, centers: np.ndarray) -> DataFrame:
    """Each vector's key and the number of its nearest center in ``cluster``."""
    shared = vectors.sparkSession.sparkContext.broadcast(centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _nearest(_parts(batch, features), batch.num_rows, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(own, pa.int32())], names=[key, "cluster"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, features).mapInArrow(assign, f"{key} {kind}, cluster int")
