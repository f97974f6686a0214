"""Multi-start k-means (k-means++ seeding, Lloyd iterations) over cells of points.

Points are gathered in cells of a grid, each with its number of points, their sums, their sums of
squares and their outermost values. All starts run on the cells' means, which are few enough for
the driver whatever the number of points. The best start is then made exact on the points: a cell
that lies wholly nearest to one center counts by its sums, and only points of cells that a border
between centers cuts are read.

Random draws depend on the seed alone, so the result does not depend on how the points are
partitioned.

The passes end when one assigns every point exactly as the pass before, which makes the centers
the means of their own points and every point nearest to its own center (ties to the lower
index): a local optimum of Lloyd's algorithm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.storage import materialize

# Passes without a lower cost after which a start counts as settled.
STALE_PASSES = 20
# Cells of the grid at most; the driver holds one row for each.
CELLS = 1 << 14


@dataclass
class KMeansResult:
    centers: list[list[float]]
    cost: float
    iterations: int
    start: int
    costs: list[float]


def _sqdist(features, center) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def assign_expr(features, centers) -> Column:
    """Index of the nearest of a few literal centers, ties to the lower index."""
    if len(centers) <= 1:
        return F.lit(0)
    dists = [_sqdist(features, c) for c in centers]
    best = F.least(*dists)
    expr = None
    for j, d in enumerate(dists):
        expr = F.when(d == best, F.lit(j)) if expr is None else expr.when(d == best, F.lit(j))
    return expr.otherwise(F.lit(0))


def _sql_double(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)" if v < 0 else f"{float(v)!r}D"


def _sql_centers(v) -> str:
    if v is None:
        return "CAST(NULL AS ARRAY<ARRAY<DOUBLE>>)"
    return "array(" + ", ".join(
        "array(" + ", ".join(_sql_double(x) for x in c) + ")" for c in v
    ) + ")"


def _sql_distances(k: int, d: int, centers: str) -> list[str]:
    """Squared distance from the point (columns x0..) to each of ``k`` centers in ``centers``.

    Written out term by term with constant indexes, so it compiles to plain arithmetic
    inside whole-stage code generation.
    """
    out = []
    for j in range(k):
        terms = [f"(x{i} - {centers}[{j}][{i}]) * (x{i} - {centers}[{j}][{i}])" for i in range(d)]
        out.append("(" + " + ".join(terms) + ")")
    return out


def _sql_nearest(dists: list[str]) -> str:
    """0-based index of the smallest distance; the first one on ties."""
    k = len(dists)
    if k == 1:
        return "0"
    cases = []
    for j in range(k - 1):
        cond = " AND ".join(f"{dists[j]} <= {dists[m]}" for m in range(j + 1, k))
        cases.append(f"WHEN {cond} THEN {j}")
    return "CASE " + " ".join(cases) + f" ELSE {k - 1} END"


def _sql_min(dists: list[str]) -> str:
    return dists[0] if len(dists) == 1 else "least(" + ", ".join(dists) + ")"


def _with_centers(points: DataFrame, rows) -> DataFrame:
    """Pair every point with each start's centers, given as one constant array.

    The centers are a few numbers per start, so they travel inside the plan as a
    literal that Catalyst folds once, written as one SQL expression so building the
    plan costs a single call into the JVM.
    """
    table = "array(" + ", ".join(
        f"named_struct('s', {int(s)}, 'c', {_sql_centers(c)}, 'p', {_sql_centers(p)})"
        for s, c, p in rows
    ) + ")"
    return points.selectExpr("*", f"inline({table})")


@dataclass
class Cells:
    """One row per cell: weight, sums and sums of squares of its points, and their smallest and largest values."""

    ids: np.ndarray
    weight: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def owners(self, centers) -> np.ndarray:
        """The center that is nearest to all of a cell's points, -1 where borders cut the cell."""
        c = np.array(centers, dtype=float)
        out = np.full(len(self.ids), -1)
        size = 1 + np.maximum(self.low**2, self.high**2).sum(axis=1) + (c * c).sum(axis=1).max()
        for j in range(len(c)):
            wins = np.ones(len(self.ids), bool)
            for m in range(len(c)):
                if m != j:
                    slope = 2 * (c[m] - c[j])
                    worst = np.maximum(slope * self.low, slope * self.high).sum(axis=1) + (c[j] ** 2).sum() - (c[m] ** 2).sum()
                    wins &= worst < -1e-9 * size  # closer calls are left to the points
            out[wins] = j
        return out

    def best_start(self, k: int, seed: int, n_init: int) -> tuple[np.ndarray, int, list[float]]:
        """K-means on the cells' means: centers of the best start, its number, and all costs."""
        means, inside = self.sums / self.weight[:, None], self.squares.sum() - ((self.sums**2).sum(axis=1) / self.weight).sum()
        found = []
        for start in range(n_init):
            draw = np.random.default_rng([seed, start])
            centers = means[[draw.choice(len(means), p=self.weight / self.weight.sum())]]
            while len(centers) < k:
                far = self.weight * _distances(means, centers).min(axis=1)
                pick = draw.choice(len(means), p=far / far.sum()) if far.sum() > 0 else 0
                centers = np.append(centers, means[[pick]], axis=0)
            before = None
            while True:
                own = _distances(means, centers).argmin(axis=1)
                if before is not None and (own == before).all():
                    break
                before = own
                total = np.bincount(own, weights=self.weight, minlength=k)
                sums = np.stack([np.bincount(own, weights=column, minlength=k) for column in self.sums.T], axis=1)
                centers = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centers)
            found.append((float(inside + self.weight @ _distances(means, centers).min(axis=1)), start, centers))
        cost, start, centers = min(found, key=lambda f: f[:2])
        return centers, start, [f[0] for f in found]


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers) ** 2).sum(axis=2)


def _gather_cells(points: DataFrame, d: int) -> tuple[DataFrame, Cells | None]:
    """The points with their ``cell``, and the cells. Cells are narrow around the mean and wide far out."""
    stats = [e for i in range(d) for e in (F.min(f"x{i}"), F.max(f"x{i}"), F.avg(f"x{i}"), F.stddev_pop(f"x{i}"))]
    values = points.agg(*stats).first()
    if values[0] is None:
        return points, None
    bins = max(int(CELLS ** (1 / d)), 1)
    cell = F.lit(0)
    for i in range(d):
        low, high, mean, deviation = values[4 * i : 4 * i + 4]
        if high > low and deviation > 0:
            bend = lambda x: math.asinh(4 * (x - mean) / deviation)
            place = (F.asinh((F.col(f"x{i}") - mean) * (4 / deviation)) - bend(low)) / (bend(high) - bend(low))
            cell = cell * bins + F.greatest(F.least(F.floor(place * bins), F.lit(bins - 1)), F.lit(0))
    points = points.withColumn("cell", cell.cast("int")).persist()
    xs = [F.col(f"x{i}") for i in range(d)]
    sums = [F.sum("w"), *(F.sum(F.col("w") * x) for x in xs), *(F.sum(F.col("w") * x * x) for x in xs), *map(F.min, xs), *map(F.max, xs)]
    rows = np.array(sorted(map(tuple, points.groupBy("cell").agg(*sums).collect())), dtype=float)
    parts = np.split(rows, [1, 2, 2 + d, 2 + 2 * d, 2 + 3 * d], axis=1)
    return points, Cells(parts[0][:, 0].astype(int), parts[1][:, 0], *parts[2:])


def _farthest_point(points: DataFrame, centers, d: int) -> list[float]:
    """The point farthest from its nearest center (restarts an empty segment)."""
    pairs = _with_centers(points, [(0, centers, None)])
    dist = _sql_min(_sql_distances(len(centers), d, "c"))
    xs = ", ".join(f"x{i}" for i in range(d))
    return list(pairs.agg(F.expr(f"max_by(array({xs}), struct({dist}, {xs}))")).collect()[0][0])


def _lloyd_pass(points: DataFrame, cells: Cells, centers, before) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Weights and sums per center, the cost, and how many points or whole cells changed their center."""
    k, d = len(centers), len(centers[0])
    own = cells.owners(centers)
    last = own if before is None else cells.owners(before)
    whole = (own >= 0) & (last >= 0)
    weights = np.bincount(own[whole], weights=cells.weight[whole], minlength=k)
    sums = np.stack([np.bincount(own[whole], weights=column[whole], minlength=k) for column in cells.sums.T], axis=1)
    c = np.array(centers, dtype=float)
    cost = cells.squares[whole].sum() - 2 * (sums * c).sum() + (weights * (c * c).sum(axis=1)).sum()
    changed = int((own[whole] != last[whole]).sum())
    if whole.all():
        return weights, sums, float(cost), changed
    cut = points.where(f"cell IN ({', '.join(map(str, cells.ids[~whole]))})")
    dists = _sql_distances(k, d, "c")
    seg = _sql_nearest(dists)
    moved = f"CAST(p IS NOT NULL AND ({_sql_nearest(_sql_distances(k, d, 'p'))}) != ({seg}) AS INT)"
    rows = (
        _with_centers(cut, [(0, centers, before)])
        .selectExpr("w", *[f"x{i}" for i in range(d)], f"{seg} AS seg", f"{moved} AS moved", f"{_sql_min(dists)} AS dist")
        .groupBy("seg")
        .agg(F.sum("moved"), F.sum(F.col("w") * F.col("dist")), F.sum("w"), *[F.sum(F.col("w") * F.col(f"x{i}")) for i in range(d)])
        .collect()
    )
    for segment, n, part, weight, *own_sums in rows:
        weights[segment] += weight
        sums[segment] += own_sums
        cost, changed = cost + part, changed + n
    return weights, sums, float(cost), changed


def fit_kmeans(
    df: DataFrame,
    key: str,
    features,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
) -> KMeansResult:
    """Fit k-means on ``features`` of ``df`` (one row per ``key``); keep the best start.

    Starts are compared on the cells of points; the one with the lowest total within-segment
    squared distance (ties to the earlier start) is then iterated on the points until none
    changes segment, which makes it an exact fixed point. Its centers are returned sorted
    ascending by feature values.

    Rows with equal features are one point with their number as weight. There is no limit on the
    passes: they end when the cost can fall no further.
    """
    d = len(features)
    xs = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    distinct = materialize(df.where(F.col(key).isNotNull()).groupBy(*xs).agg(F.count(F.lit(1)).cast("double").alias("w")))
    points, cells = _gather_cells(distinct, d)
    if cells is None:
        return KMeansResult([], 0.0, 0, 0, [])
    start_centers, start, costs = cells.best_start(k, seed, n_init)
    centers, before, lowest, stale, passes = start_centers.tolist(), None, math.inf, 0, 0
    while True:
        weights, sums, cost, changed = _lloyd_pass(points, cells, centers, before)
        passes += 1
        # Equal costs with points still moving are rounding noise, not progress.
        stale = 0 if cost < lowest else stale + 1
        lowest = min(lowest, cost)
        if before is not None and (changed == 0 or stale > STALE_PASSES):
            break
        new = [(sums[j] / weights[j]).tolist() if weights[j] else centers[j] for j in range(k)]
        if not weights.all():
            new[int(np.argmin(weights > 0))] = _farthest_point(points, centers, d)
        before, centers = centers, new
    points.unpersist()
    return KMeansResult(sorted(centers, key=tuple), cost, passes, start, costs)


def total_cost(df: DataFrame, features, centers) -> float:
    """Total squared distance of each row to its nearest center."""
    d = F.least(*[_sqdist(features, c) for c in centers])
    v = df.agg(F.sum(d)).collect()[0][0]
    return float(v) if v is not None else float("nan")
