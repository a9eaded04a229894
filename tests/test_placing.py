"""Proposed station sites: their quality against brute force over every single move."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.geodesy import vincenty_inverse_np
from blotter.jobs import distance as jobs
from blotter.operators import placing
from blotter.plans import distance
from blotter.plans.curate import curated_reports, firearm_points
from blotter.sources.tables import read_stations


def kilometres(points, sites):
    a, b = np.repeat(points, len(sites), axis=0), np.tile(sites, (len(points), 1))
    return vincenty_inverse_np(a[:, 0], a[:, 1], b[:, 0], b[:, 1]).reshape(len(points), len(sites))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_sites_are_near_and_no_single_move_helps_much(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = jobs.proposed_station_sites(spark, folder).orderBy("site").collect()
    facts = firearm_points(curated_reports(spark, folder)).groupBy("lat", "lon").count().collect()
    points, weights = np.array([r[:2] for r in facts]), np.array([r[2] for r in facts], float)
    stations = distance.prepare_stations(read_stations(spark, folder)).select("station_lat", "station_lon").collect()
    sites = np.array([(r.lat, r.lon) for r in rows])
    assert [r.site for r in rows] == list(range(1, min(len(stations), len(points)) + 1))
    assert sum(r.reports for r in rows) == weights.sum()

    away = kilometres(points, sites)
    mean = weights @ away.min(axis=1) / weights.sum()
    assert mean <= weights @ kilometres(points, np.array([s for s in stations if None not in s], float)).min(axis=1) / weights.sum()
    for r in rows:
        own = away.argmin(axis=1) == r.site - 1
        assert r.reports == weights[own].sum()
        assert r.mean_km == pytest.approx(weights[own] @ away[own, r.site - 1] / weights[own].sum(), abs=1e-6) if own.any() else r.mean_km is None
    there = kilometres(points, points)
    for site in range(len(sites)):
        others = np.delete(away, site, axis=1).min(axis=1, initial=np.inf)
        moved = weights @ np.minimum(others[:, None], there) / weights.sum()
        assert moved.min() >= 0.99 * mean


def test_savings_equal_moving_the_site():
    draw = np.random.default_rng(3)
    points, sites, candidates = (draw.uniform((35, -119), (35.5, -118.5), (n, 2)) for n in (80, 5, 7))
    weights = draw.integers(1, 9, 80).astype(float)
    before = weights @ placing.distances(points, sites).min(axis=1)
    exact = placing.savings(points, weights, sites, candidates, 0.0)
    near = placing.savings(points, weights, sites, candidates, 3.0)
    for c, candidate in enumerate(candidates):
        for s in range(5):
            moved = np.vstack([np.delete(sites, s, axis=0), candidate])
            assert exact[c, s] == pytest.approx(before - weights @ placing.distances(points, moved).min(axis=1))
            for _ in range(20):
                aside = np.vstack([moved[:-1], candidate + draw.uniform(-0.018, 0.018, 2)])
                assert near[c, s] >= before - weights @ placing.distances(points, aside).min(axis=1)


def test_fewer_points_than_stations(spark, small):
    reports = curated_reports(spark, small).limit(1).withColumns({"weapon_used_cd": F.lit("101"), "lat": F.lit(35.2), "lon": F.lit(-119.1)})
    twice = reports.union(reports)
    assert [tuple(r) for r in distance.proposed_station_sites(twice, read_stations(spark, small)).collect()] == [(1, 35.2, -119.1, 2, 0.0)]
    assert distance.proposed_station_sites(reports.limit(0), read_stations(spark, small)).count() == 0
