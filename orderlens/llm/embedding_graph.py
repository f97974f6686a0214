"""Near-duplicate embeddings by range search over a flat, robustly pruned neighbour graph.

Vectors are dealt to overlapping clusters. Each cluster builds a graph in which a vector keeps
its nearest neighbours except those that a kept one already leads to; the neighbour lists that a
vector got in its clusters are united. Every vector is then searched for: greedily from the
cluster's medoid, and from wherever the search is in range it widens to all neighbours in range.
What it finds is checked by the exact cosine. A sample compared with all vectors shows the share
of links found; while that is too small, vectors go to more clusters and searches keep more open.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import Forest, connected_components
from orderlens.llm.storage import store

#: Vectors that a cluster aims at; one with over twice as many is cut into pieces.
CLUSTER = 2048
#: Cluster centres at most; beyond, clusters grow and are cut.
CENTRES = 16_384
#: Pairs that a search looks at together; the others wait, so memory stays bounded.
OPEN_PAIRS = 1 << 20
#: Nearest neighbours that link back, so that a search can reach every vector.
BACK = 4
#: Cosine from which two centres count as one.
APART = 0.8
#: Vectors whose true links are counted to measure the share found.
AUDITED = 1024
#: Groups that a vector joins to meet its neighbours when a cluster's graph is built.
GROUPS = 4
#: Rows whose neighbours are gathered at once.
STEP = 512


@dataclass(frozen=True)
class GraphSettings:
    """degree: neighbours kept; candidates: nearest ones they are chosen from; slack: how much
    closer a kept neighbour must be to another candidate to replace it; beam: how many of the
    best found so far a search keeps open."""

    degree: int = 16
    candidates: int = 48
    slack: float = 1.2
    beam: int = 8


def prune(vectors: np.ndarray, near: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Neighbours of each vector (-1: none) from its candidates, nearest first."""
    n, width = near.shape
    out = np.full((n, settings.degree), -1)
    for i in range(0, n, STEP):
        own = near[i : i + STEP]
        points = vectors[own]
        away = 2 - 2 * (points @ vectors[i : i + STEP, :, None])[:, :, 0]
        between = 2 - 2 * (points @ points.transpose(0, 2, 1))
        open_, at = own >= 0, np.arange(len(own))
        for k in range(settings.degree):
            first = open_.argmax(axis=1)
            some = open_[at, first]
            if not some.any():
                break
            out[i : i + STEP, k] = np.where(some, own[at, first], -1)
            open_ &= settings.slack**2 * between[at, first] > away
            open_[at, first] = False
    return out


def near_candidates(vectors: np.ndarray, width: int) -> np.ndarray:
    """For each vector the `width` nearest others that share a group with it, nearest first (-1: none).

    Each vector joins the groups of its nearest pivots, and only vectors of one group are compared:
    for n vectors about n * sqrt(n) pairs instead of all. A group of copies is compared whole.
    """
    n = len(vectors)
    pivots = vectors[:: math.isqrt(n)]
    groups = min(GROUPS, len(pivots))
    joined = np.argpartition(-(vectors @ pivots.T), groups - 1, axis=1)[:, :groups]
    near = np.full((n, groups * width), -1)
    alike = np.full((n, groups * width), -np.inf)
    order = np.argsort(joined, axis=None, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(joined.ravel()[order])) + 1):
        members, places = np.divmod(group, groups)
        kept = min(width, len(members) - 1)
        if kept < 1:
            continue
        table = vectors[members]
        for i in range(0, len(members), STEP):
            rows = members[i : i + STEP, None]
            scores = table[i : i + STEP] @ table.T
            scores[np.arange(len(rows)), np.arange(i, i + len(rows))] = -np.inf
            best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            columns = places[i : i + STEP, None] * width + np.arange(kept)
            near[rows, columns], alike[rows, columns] = members[best], np.take_along_axis(scores, best, axis=1)
    order = np.argsort(near, axis=1)
    near, alike = np.take_along_axis(near, order, axis=1), np.take_along_axis(alike, order, axis=1)
    alike[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf  # met in an earlier group
    order = np.argsort(-alike, axis=1, kind="stable")[:, :width]
    return np.where(np.isneginf(np.take_along_axis(alike, order, axis=1)), -1, np.take_along_axis(near, order, axis=1))


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """The pruned neighbours of every vector of a cluster; vectors have length one."""
    width = min(settings.candidates, len(vectors) - 1)
    if width < 1:
        return np.full((len(vectors), settings.degree), -1)
    return prune(vectors, near_candidates(vectors, width), settings)


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, settings: GraphSettings) -> np.ndarray:
    """For each query the `beam` best vectors met on the way from `start` through the graph."""
    q, beam = len(queries), settings.beam
    best = np.full((q, beam), -1)
    best[:, 0] = start
    score = np.full((q, beam), -np.inf)
    score[:, 0] = queries @ vectors[start]
    closed = best < 0
    at = np.arange(q)
    while not closed.all():
        nearest = np.where(closed, -np.inf, score).argmax(axis=1)
        live = ~closed[at, nearest]
        closed[at, nearest] = True
        rows = at[live]
        new = graph[best[rows, nearest[live]]]
        known = (new[:, :, None] == best[rows][:, None, :]).any(axis=2) | (new < 0)
        gained = np.where(known, -np.inf, (vectors[new] @ queries[rows][:, :, None])[:, :, 0])
        both, scores = np.concatenate([best[rows], new], axis=1), np.concatenate([score[rows], gained], axis=1)
        shut = np.concatenate([closed[rows], known], axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best[rows], score[rows], closed[rows] = (np.take_along_axis(v, order, axis=1) for v in (both, scores, shut))
        closed |= np.isneginf(score)
    return best


def range_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of all vectors with a cosine of at least `least` that are reached from the
    starts (query x vectors, -1: none) through others in range."""
    q = len(queries)
    seen = np.zeros((q, len(vectors)), bool)
    rows, found = np.repeat(np.arange(q), starts.shape[1]), starts.ravel()
    hits, waiting = [], []
    slice_ = max(1, OPEN_PAIRS // graph.shape[1])
    while True:
        rows, found = rows[found >= 0], found[found >= 0]
        keys = rows * len(vectors) + found
        keys = np.unique(keys[~seen.ravel()[keys]])
        seen.ravel()[keys] = True
        rows, found = np.divmod(keys, len(vectors))
        inside = np.concatenate(
            [np.einsum("pd,pd->p", queries[rows[i : i + 65536]], vectors[found[i : i + 65536]]) >= least for i in range(0, len(rows), 65536)] or [np.zeros(0, bool)]
        )
        rows, found = rows[inside], found[inside]
        hits.append((rows, found))
        waiting += [(rows[i : i + slice_], found[i : i + slice_]) for i in range(0, len(rows), slice_)]
        if not waiting:
            return tuple(np.concatenate(v) for v in zip(*hits, strict=True))
        rows, found = waiting.pop()
        rows, found = np.repeat(rows, graph.shape[1]), graph[found].ravel()


def _stack(vectors: pd.Series) -> np.ndarray:
    table = np.stack(vectors.to_numpy()).astype(np.float64)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _apart(centres: np.ndarray) -> np.ndarray:
    """The centres without those too close to an earlier one: they would part a dense group."""
    kept = np.empty_like(centres)
    n = 0
    for centre in centres:
        if not n or (kept[:n] @ centre).max() < APART:
            kept[n], n = centre, n + 1
    return kept[:n]


def _centres(vectors: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """The cluster centres of each label.

    Centres are vectors drawn by a hash of their ids, for each label in proportion to its number:
    at most CENTRES in all, so every task can hold them. A label with fewer than two is one cluster.
    """
    sizes = vectors.groupBy("label").agg(F.count("*").alias("size"))
    share = F.greatest(F.lit(CLUSTER / 2), F.sum("size").over(Window.partitionBy()) / CENTRES)
    sizes = sizes.withColumn("centres", F.floor(F.col("size") / share)).where("centres > 1")
    heads = (
        vectors.groupBy("label", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(CENTRES)).alias("slot"))
        .agg(F.min_by("vector", "id").alias("centre"))
        .join(sizes, "label")
        .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("slot")))
        .where("rank <= centres")
        .select("label", "centre")
        .toPandas()
    )
    return {k: _apart(_stack(part["centre"])) for k, part in heads.groupby("label")}


def _clusters(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """Each vector (id, label, vector, times) with the `overlap` clusters whose centres are nearest."""
    centres = vectors.sparkSession.sparkContext.broadcast(centres)

    def nearest(batches):
        for batch in batches:
            batch = batch.reset_index(drop=True)
            best = np.zeros((len(batch), overlap), np.int64)
            for label, part in batch.groupby("label"):
                own = centres.value.get(label)
                if own is not None and len(own) > 1:
                    near = np.argsort(-(_stack(part["vector"]) @ own.T), axis=1, kind="stable")[:, :overlap]
                    best[part.index] = np.pad(near, ((0, 0), (0, overlap - near.shape[1])), mode="edge")
            yield batch.assign(clusters=list(best))

    return vectors.select("id", "label", "vector", "times").mapInPandas(
        nearest, "id long, label long, vector array<float>, times long, clusters array<long>"
    )


def _cells(members: DataFrame) -> DataFrame:
    """Members once for each cell that they are compared in: a cluster, or two pieces of a large one."""
    spread = members.withColumn("cluster", F.explode(F.array_distinct("clusters")))
    sizes = spread.groupBy("label", "cluster").agg(F.ceil(F.count("*") / (2 * CLUSTER)).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    return (
        spread.join(sizes, ["label", "cluster"])
        .withColumn("piece", piece)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("low", F.least("piece", "other"))
        .withColumn("high", F.greatest("piece", "other"))
        .drop("pieces", "other")
    )


CELL = ["label", "cluster", "low", "high"]


def linked_vectors(
    vectors: DataFrame, least: float, settings: GraphSettings, centres: dict[int, np.ndarray], overlap: int
) -> tuple[DataFrame, DataFrame]:
    """Per vector (id) how many others it links with, their copies counted, and links that join each group.

    vectors: distinct ones (id, label, vector, times). A pair that meets in several cells counts
    in the first of them only, but joins its group in each. One that either search finds is a link
    of both.
    """
    members, _ = store(_cells(_clusters(vectors, centres, overlap)), "cells")

    def build(cell: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(_stack(cell["vector"]), settings)
        ids = cell["id"].to_numpy()
        near = [row[row >= 0].tolist() for row in graph]
        for i, own in enumerate([row[:BACK] for row in near]):
            for j in own:
                near[j].append(i)
        return pd.DataFrame({"id": ids, "near": [ids[row] for row in near]})

    lists = members.groupBy(CELL).applyInPandas(build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id", ignore_index=True)
        table, ids, times = _stack(cell["vector"]), cell["id"].to_numpy(), cell["times"].to_numpy()
        width = max(map(len, cell["near"]))
        graph = np.full((len(ids), max(width, 1)), -1)
        for i, near in enumerate(cell["near"]):
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            graph[i, : len(near)] = np.where(ids[at] == near, at, -1)
        medoid = int((table @ table.mean(axis=0)).argmax())
        piece, clusters = cell["piece"].to_numpy(), np.stack(cell["clusters"].to_numpy())
        here, across = cell["cluster"].iloc[0], cell["low"].iloc[0] != cell["high"].iloc[0]
        near, forest = np.zeros((len(ids), len(ids)), bool), Forest(len(ids))
        for i in range(0, len(ids), STEP):
            own = np.arange(i, min(i + STEP, len(ids)))
            starts = np.concatenate([greedy_search(table, graph, table[own], medoid, settings), own[:, None]], axis=1)
            a, b = range_search(table, graph, table[own], starts, least)
            near[own[a], b] = True
            forest.link(own[a], b)
        near |= near.T
        np.fill_diagonal(near, False)
        counted = [piece == p for p in np.unique(piece)] if across else []
        counted += [(clusters == c).any(axis=1) for c in np.unique(clusters[clusters < here])]
        for together in map(np.flatnonzero, counted):  # these pairs count in another cell
            near[np.ix_(together, together)] = False
        links = np.concatenate([near[i : i + STEP] @ times for i in range(0, len(ids), STEP)])
        return pd.DataFrame({"id": ids, "n_links": links, "joined": ids[forest.root]})

    found = members.join(united, "id").groupBy(CELL).applyInPandas(search, "id long, n_links long, joined long")
    found, _ = store(found, "vector-links")
    return found.groupBy("id").agg(F.sum("n_links").alias("n_links")), found.select(F.col("id").alias("a"), F.col("joined").alias("b"))


def near_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    settings: GraphSettings = GraphSettings(),
    seed: int = 1,
    least_recall: float = 0.99,
) -> DataFrame:
    """(id, n_links, component_id, kept) per row: with how many other vectors of its label each
    has a cosine of at least `least`, the smallest id it reaches over such links, and whether that
    is its own.

    The search is repeated with twice the overlap of clusters and twice the beam until it finds
    `least_recall` of the links of a sample, or all clusters of a label overlap; the share found is
    logged, as a warning if it is still too small.

    Equal vectors are searched once and count as often as they occur. Vectors that are null, zero,
    empty or hold null or non-finite parts link with nothing, nor do those without a label or an
    id. Vectors of different lengths never link. Rows that repeat an id are vectors of
    their own to others, but share one component.
    """
    values = F.col(vector_col).cast("array<double>")
    sound = (
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.exists(values, lambda x: x != 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), (F.shiftleft(F.col(label_col).cast("long"), 32) + F.size(vector_col)).alias("label"),
        F.when(sound, F.col(vector_col).cast("array<float>")).alias("vector"),
    )
    whole = rows.where("vector is not null")
    distinct, _ = store(whole.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("times")), "vectors")
    centres, overlap = _centres(distinct, seed), 2
    while True:
        counts, links = linked_vectors(distinct, least, settings, centres, overlap)
        recall = audit_recall(distinct, counts, least)
        if recall >= least_recall or overlap >= max(map(len, centres.values()), default=1):
            break
        overlap, settings = 2 * overlap, replace(settings, beam=2 * settings.beam)
    level = logging.INFO if recall >= least_recall else logging.WARNING
    logging.getLogger(__name__).log(level, "%.4f of the sampled links found, with %d clusters a vector", recall, overlap)
    groups = connected_components(links)
    named = (
        distinct.join(counts, "id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("l"), F.col("vector").alias("v"), (F.col("n_links") + F.col("times") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    out = rows.join(named, (rows["label"] == named["l"]) & (rows["vector"] == named["v"]), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def audit_recall(vectors: DataFrame, counts: DataFrame, least: float, queries: int = AUDITED) -> float:
    """The share of the true links of up to `queries` sampled vectors that `counts` (id, n_links) holds.

    vectors: distinct ones (id, label, vector, times). The sample is compared with every vector; it
    is drawn by a hash of the id and broadcast.
    """
    asked = vectors.orderBy(F.xxhash64("id"), "id").limit(queries).toPandas()
    if asked.empty:
        return 1.0
    sample = vectors.sparkSession.sparkContext.broadcast({k: (part["id"].to_numpy(), _stack(part["vector"])) for k, part in asked.groupby("label")})

    def compare(batches):
        for batch in batches:
            for label, part in batch.groupby("label"):
                if label in sample.value:
                    ids, table = sample.value[label]
                    near = (_stack(part["vector"]) @ table.T >= least) & (part["id"].to_numpy()[:, None] != ids)
                    yield pd.DataFrame({"id": ids, "links": part["times"].to_numpy() @ near})

    true = vectors.mapInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    row = true.join(counts, "id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return row[0] / row[1] if row[1] else 1.0
