"""K-means whose result is a fixed point: each centre is the mean of its rows, each row is at its nearest centre.

Good starting centres come from a weighted sample of bounded size (a coreset), which the driver
clusters from several starts. Passes over all rows then find the exact sums of the clusters and the
rows near their borders, with which the centres move until no row changes its cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# About so many rows are sampled for the starting centres.
CORESET_ROWS = 20_000
# About so many rows, most of them near the borders between clusters, are drawn in each pass.
BORDER_ROWS = 100_000


def coreset(df: DataFrame, columns: Sequence[str], rows: int = CORESET_ROWS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """About ``rows`` points and their weights. Half of a point's chance is even, half grows with its squared distance from 0.

    The columns are standardised, so 0 is their mean.
    """
    size = sum(F.col(c) * F.col(c) for c in columns)
    total = df.agg(F.count("*").alias("n"), F.sum(size).alias("size")).first()
    chance = F.least(F.lit(1.0), F.lit(rows / 2) * (1 / F.lit(max(total["n"], 1)) + size / F.lit(total["size"] or 1.0)))
    drawn = df.select(*columns, chance.alias("chance")).where(F.rand(seed) < F.col("chance")).toPandas().to_numpy(float)
    return drawn[:, :-1], 1 / drawn[:, -1]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point (the first of equal ones), and the squared distance."""
    # The squared distances less each point's own square, which all centres share.
    found = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return found, ((points - centres[found]) ** 2).sum(axis=1)


def _settled(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, passes: int) -> tuple[np.ndarray, float]:
    """The centres after at most ``passes`` moves to the means of their points, and the last sum of squares."""
    before = None
    for _ in range(passes):
        found, squares = nearest(points, centres)
        if before is not None and (found == before).all():
            break
        mass = np.bincount(found, weights, len(centres))
        sums = np.stack([np.bincount(found, weights * x, len(centres)) for x in points.T], axis=1)
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)
        before = found
    return centres, float(weights @ squares)


def starting_centres(points: np.ndarray, weights: np.ndarray, k: int, tries: int = 8) -> np.ndarray:
    """Centres of the weighted points: the best of ``tries`` short runs, continued until it settles.

    Each run starts from points that lie far apart: of a few drawn by their squared distance to the
    centres so far, the one that lowers the sum of squares most is the next centre.
    """
    if not len(points):
        return np.zeros((k, points.shape[1]))
    runs = []
    for seed in range(tries):
        rng = np.random.default_rng(seed)
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        left = nearest(points, centres)[1]
        while len(centres) < k:
            chances = weights * left if left.any() else weights
            drawn = points[rng.choice(len(points), 2 + k // 2, p=chances / chances.sum())]
            lowered = [np.minimum(left, ((points - c) ** 2).sum(axis=1)) for c in drawn]
            chosen = int(np.argmin([weights @ x for x in lowered]))
            centres, left = np.vstack([centres, drawn[chosen]]), lowered[chosen]
        runs.append(_settled(points, weights, centres, 20))
    return _settled(points, weights, min(runs, key=lambda run: run[1])[0], 500)[0]


def drawing(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, reach: float, rows: int) -> tuple[float, float]:
    """Up to which distance from a border :func:`pass_over` draws rows evenly, and the chance, for about ``rows`` drawn rows.

    At least up to ``reach``, and farther if all rows up to there can be drawn.
    """
    if weights.sum() <= rows:
        return np.inf, 1.0
    margins = assigned(points, centres)[2]

    def expected(width: float) -> float:
        return float(weights @ np.maximum(1, margins / width) ** -2.0)

    width = max(reach, 1e-12)
    while width < 1 and expected(1.25 * width) <= rows:
        width *= 1.25
    return width, min(1.0, rows / expected(width))


def assigned(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`nearest`, and how much farther the next centre is that lies elsewhere."""
    found, squares = nearest(points, centres)
    apart = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    same = (centres[:, None] == centres).all(axis=2)
    second = np.where(same[found], np.inf, apart).min(axis=1, initial=np.inf)
    return found, squares, np.maximum(np.sqrt(np.maximum(second, 0)) - np.sqrt(squares), 0)


def pass_over(batches: Iterable[np.ndarray], centres: np.ndarray, width: float, chance: float, seed: int) -> np.ndarray:
    """One row for each centre with the number, squares and sums of its points, then points drawn near the borders.

    Columns: whether it is a drawn point, cluster, number or weight, sum of squares, coordinates. Points within
    ``width`` of a border are drawn with the given chance, others the less often the farther they are. Copies are
    drawn as one.
    """
    k, size = centres.shape
    total, drawn, rng = np.zeros((k, size + 4)), [np.zeros((0, size + 4))], np.random.default_rng(seed)
    total[:, 1] = range(k)
    for points in batches:
        found, squares, margins = assigned(points, centres)
        for i, x in enumerate([np.ones(len(points)), squares, *points.T], 2):
            total[:, i] += np.bincount(found, x, k)
        one_of = np.maximum(1, margins / width) ** 2 / chance
        near = rng.random(len(points)) * one_of < 1
        more = one_of[near]
        rows = np.column_stack([np.ones(len(more)), found[near], np.zeros(len(more)), np.zeros(len(more)), points[near]])
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        rows[:, 2] = np.bincount(which.ravel(), more, len(rows))
        drawn.append(rows)
    return np.vstack([total, *drawn])


def moved_on(centres: np.ndarray, total: np.ndarray, drawn: np.ndarray, width: float, passes: int = 1000) -> tuple[np.ndarray, float, bool]:
    """The centres after the drawn points have settled, how far they moved, and whether no point farther than ``width``
    from a border can have changed its cluster.

    ``total`` has the number and sums of all points by centre; drawn points that change their cluster take
    their weight along. A point can only change if centres move by half its distance from a border.
    """
    first, weights, points = drawn[:, 1].astype(int), drawn[:, 2], drawn[:, 4:]
    weighted = np.column_stack([weights, weights[:, None] * points])
    found, now, settled = first, centres, False
    for _ in range(passes):
        changed = np.flatnonzero(found != first)
        sums = total.copy()
        np.add.at(sums, found[changed], weighted[changed])
        np.subtract.at(sums, first[changed], weighted[changed])
        now = np.where(sums[:, :1] > 0.5, sums[:, 1:] / np.maximum(sums[:, :1], 0.5), now)
        before, found = found, nearest(points, now)[0]
        settled = bool((found == before).all())
        if settled:
            break
    apart = len(np.unique(centres, axis=0)) == len(centres)
    move = float(np.sqrt(((now - centres) ** 2).sum(axis=1).max()))
    return now, move, settled and apart and 2 * move < width


def kmeans(df: DataFrame, columns: Sequence[str], k: int, rows: int = CORESET_ROWS, border_rows: int = BORDER_ROWS) -> np.ndarray:
    """Centres of ``k`` clusters of the standardised ``columns``; each is the mean of the rows nearest to it.

    A pass over all rows sums up each cluster and draws about ``border_rows`` rows, most of them near the borders
    between clusters. Only such rows change their cluster when centres move a little, so the driver moves the
    centres until the drawn rows settle. Ends when no other row can have changed, or when the sum of squares no
    longer falls, as rounding alone keeps rows of equal distance changing. The number of passes hardly grows
    with the rows. A cluster without rows keeps its centre, which happens only with fewer different rows than
    clusters. An empty table has all centres at 0. ``df`` is read once for each pass and should be persisted.
    """
    columns = list(columns)
    names = ["drawn", "cluster", "n", "cost", *[f"s{i}" for i in range(len(columns))]]
    points, weights = coreset(df, columns, rows)
    centres = starting_centres(points, weights, k)
    # The centres will move about as far as they last did, or less; the first time, by the error of the sample.
    means, least, move = centres, np.inf, 0.25
    while True:
        width, chance = drawing(points, weights, centres, move, border_rows)

        def summed(batches: Iterator[pa.RecordBatch], now=centres, width=width, chance=chance) -> Iterator[pa.RecordBatch]:
            arrays = (np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns], axis=1) for b in batches)
            found = pass_over(arrays, now, width, chance, TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], names)

        parts = df.select(*columns).mapInArrow(summed, ", ".join(f"{c} double" for c in names)).toPandas().to_numpy(float)
        drawn, sums = parts[parts[:, 0] == 1], parts[parts[:, 0] == 0]
        total = np.stack([np.bincount(sums[:, 1].astype(int), x, k) for x in sums[:, 2:].T], axis=1)
        if not total[:, 0].any():
            return centres
        cost, n, total = total[:, 1].sum(), total[:, :1], np.delete(total, 1, axis=1)
        if cost < least:
            least, means = cost, np.where(n > 0, total[:, 1:] / np.maximum(n, 1), centres)
            centres, move, settled = moved_on(centres, total, drawn, width)
            if settled and chance == 1:
                return centres
        elif centres is means:
            return centres
        else:
            # The drawn rows misled; the means of the best pass cannot.
            centres = means


def with_distances(df: DataFrame, columns: Sequence[str], centres: np.ndarray) -> DataFrame:
    """The other columns of ``df``, ``cluster_id`` (the nearest centre) and ``dist_0``, ``dist_1``, ... to each centre."""
    others = [c for c in df.columns if c not in columns]
    distances = [T.StructField(f"dist_{j}", T.DoubleType()) for j in range(len(centres))]
    schema = T.StructType([*[df.schema[c] for c in others], T.StructField("cluster_id", T.IntegerType()), *distances])
    names = schema.names

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in columns], axis=1)
            apart = [np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres]
            nearest_one = pa.array(np.argmin(apart, axis=0), pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], nearest_one, *map(pa.array, apart)], names)

    return df.mapInArrow(measured, schema)
