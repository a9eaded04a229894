"""Placing sites so that weighted points are as near to them as possible.

The points stay distributed; only sites, and sums over all points for each
site or candidate, reach the Spark driver. Sites first settle on a summary of
the points (a grid of bounded size) and are then refined on all of them.

That no single move helps much is proven by branch and bound. For a square of
the map, each point is at least as far from any place in it as from its centre
less its radius, which bounds what moving a site there could save. Squares
that can't save enough are dropped, the others split in four.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesy import WGS84_A_KM, WGS84_E2

#: A move is made if it saves this share of the total distance, and ruled out below the other.
WORTH_MOVING = 0.004
RULED_OUT = 0.009
#: Squares along each side of the summary and of the first search; candidates measured in one pass.
SUMMARY_SIDE = 32
FIRST_SIDE = 16
CANDIDATES = 1024
_POINTS_AT_ONCE = 4096


def on_earth(places: np.ndarray) -> np.ndarray:
    """Earth-centred coordinates in km of (lat, lon) rows."""
    lat, lon = np.radians(places).T
    n = WGS84_A_KM / np.sqrt(1 - WGS84_E2 * np.sin(lat) ** 2)
    return np.stack([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - WGS84_E2) * np.sin(lat)], axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distances in km; over a region they differ from the geodesic by some millionths."""
    a, b = on_earth(a), on_earth(b)
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))


def pulls(points: np.ndarray, weights: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Per site: total distance of its points, and the sums that give its next place (Weiszfeld's step)."""
    away = distances(points, sites)
    own = away.argmin(axis=1)
    away = away[np.arange(len(points)), own]
    pull = weights / np.maximum(away, 1e-6)
    columns = (weights * away, pull, pull * points[:, 0], pull * points[:, 1])
    return np.stack([np.bincount(own, column, len(sites)) for column in columns], axis=1)


def savings(points: np.ndarray, weights: np.ndarray, sites: np.ndarray, candidates: np.ndarray, radius: float) -> np.ndarray:
    """At most so much total distance is saved by moving a site (column) to within ``radius`` of a candidate (row)."""
    away = distances(points, sites)
    own = away.argmin(axis=1)
    near = np.sort(np.column_stack([away, np.full(len(points), np.inf)]), axis=1)[:, :2]
    there = np.maximum(distances(points, candidates) - radius, 0.0)
    gained = (weights[:, None] * np.maximum(near[:, :1] - there, 0.0)).sum(axis=0)
    # The moved site's own points go to the new place or to their second nearest site.
    left = weights[:, None] * (np.minimum(there, near[:, 1:]) - np.minimum(there, near[:, :1]))
    lost = np.zeros((len(sites), len(candidates)))
    np.add.at(lost, own, left)
    return gained[:, None] - lost.T


def _summed(points: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all points of an array that ``measure`` gives for some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            lat, lon, weight = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns)
            for i in range(0, len(lat), _POINTS_AT_ONCE):
                part = slice(i, i + _POINTS_AT_ONCE)
                found = measure(np.stack([lat[part], lon[part]], axis=1), weight[part])
                total = found if total is None else total + found
        if total is not None:
            cells = np.indices(total.shape).reshape(2, -1)
            columns = [*map(pa.array, cells), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "column", "value"])

    sums = points.select("lat", "lon", "weight").mapInArrow(partial, "row long, column long, value double")
    table = sums.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((table["row"].max() + 1, table["column"].max() + 1))
    total[table["row"], table["column"]] = table["value"]
    return total


def _step(pulled: np.ndarray, sites: np.ndarray) -> np.ndarray:
    moved = pulled[:, 2:] / np.maximum(pulled[:, 1:2], 1e-300)
    return np.where(pulled[:, 1:2] > 0, moved, sites)


def _settle(measure: Callable[[np.ndarray], np.ndarray], sites: np.ndarray, least: float) -> tuple[np.ndarray, float]:
    """Steps while each saves a share of ``least``; the best sites and their total distance."""
    pulled = measure(sites)
    cost = pulled[:, 0].sum()
    while True:
        moved = _step(pulled, sites)
        pulled = measure(moved)
        if not pulled[:, 0].sum() < cost * (1 - least):
            return sites, cost
        sites, cost = moved, pulled[:, 0].sum()


def _on_summary(points: np.ndarray, weights: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Sites after all worthwhile moves to summary points."""
    while True:
        sites, cost = _settle(lambda s: pulls(points, weights, s), sites, 1e-4)
        saved = savings(points, weights, sites, points, 0.0)
        candidate, site = np.unravel_index(saved.argmax(), saved.shape)
        if saved[candidate, site] <= 1e-3 * cost:
            return sites
        sites = sites.copy()
        sites[site] = points[candidate]


def _worthwhile_move(points: DataFrame, sites: np.ndarray, cost: float, low: np.ndarray, high: np.ndarray) -> tuple[int, np.ndarray] | None:
    """A site and a better place for it, or None if no place saves enough."""
    half = np.maximum(high - low, 1e-9) / (2 * FIRST_SIDE)
    squares = low + half * (2 * np.indices((FIRST_SIDE, FIRST_SIDE)).reshape(2, -1).T + 1)
    # A degree of longitude is longest where the map comes nearest to the equator.
    widest = np.array([[min(abs(low[0]), abs(high[0])) if low[0] * high[0] > 0 else 0.0, 0.0]])
    while len(squares):
        radius = float(distances(widest, widest + half)[0, 0]) * 1.01
        kept = []
        for i in range(0, len(squares), CANDIDATES):
            part = squares[i : i + CANDIDATES]
            both = _summed(points, lambda p, w: np.vstack([savings(p, w, sites, part, 0.0), savings(p, w, sites, part, radius)]))
            exact, most = both[: len(part)], both[len(part) :]
            candidate, site = np.unravel_index(exact.argmax(), exact.shape)
            if exact[candidate, site] > WORTH_MOVING * cost:
                return int(site), part[candidate]
            kept.append(part[most.max(axis=1) > RULED_OUT * cost])
        half = half / 2
        squares = (np.concatenate(kept)[:, None] + half * np.array([[-1, -1], [-1, 1], [1, -1], [1, 1]])).reshape(-1, 2)
    return None


def place_sites(points: DataFrame, present: np.ndarray, count: int) -> np.ndarray:
    """(lat, lon) of ``count`` sites, or of all points if there are fewer.

    ``points`` has distinct ``lat`` and ``lon`` and a ``weight`` each, and is
    read many times. ``present`` (lat, lon rows, at most ``count``) are where
    the search starts. The sites are no farther from the points on average, and
    moving one of them anywhere would lower the mean by less than 1 %.
    """
    few = points.select("lat", "lon").orderBy("lat", "lon").limit(count + 1).collect()
    if len(few) <= count:
        return np.array(few, float).reshape(-1, 2)
    low_lat, low_lon, high_lat, high_lon = points.agg(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon")).first()
    low, high = np.array([low_lat, low_lon]), np.array([high_lat, high_lon])
    side = np.maximum(high - low, 1e-9) / SUMMARY_SIDE
    squares = [F.floor((F.col(name) - float(a)) / float(s)) for name, a, s in zip(("lat", "lon"), low, side)]
    mean = [F.sum(F.col(name) * F.col("weight")) / F.sum("weight") for name in ("lat", "lon")]
    # At most a row for each square of the summary.
    rows = points.groupBy(*squares).agg(*mean, F.sum("weight")).collect()
    summary = np.array(sorted(tuple(row[2:]) for row in rows), float)
    heaviest = summary[np.argsort(-summary[:, 2], kind="stable")]
    extra = np.resize(heaviest[:, :2], (count - len(present), 2))
    start = np.vstack([present.reshape(-1, 2), extra])

    def measure(sites: np.ndarray) -> np.ndarray:
        return _summed(points, lambda p, w: pulls(p, w, sites))

    sites, cost = _settle(measure, _on_summary(summary[:, :2], summary[:, 2], start), 2e-3)
    if len(present) and measure(start)[:, 0].sum() < cost:
        sites, cost = _settle(measure, start, 2e-3)
    while move := _worthwhile_move(points, sites, cost, low, high):
        sites = sites.copy()
        sites[move[0]] = move[1]
        sites, cost = _settle(measure, sites, 2e-3)
    return sites
