"""Distances against published anchors and a converged Vincenty solution."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.functions.geodesy import dms, geodesic_km, vincenty_inverse_np, vincenty_km

# (lat1, lon1, lat2, lon2, km) on WGS-84.
ANCHORS = [
    (34.0, -118.0, 34.0, -118.0, 0.0),
    (-dms(37, 57, 3.72030), dms(144, 25, 29.52440), -dms(37, 39, 10.15610), dms(143, 55, 35.38390), 54.972271),
    (0.0, 0.0, 0.0, 1.0, 111.319491),
    (0.0, 0.0, 90.0, 0.0, 10001.965729),
]


def test_vincenty_anchors():
    a = np.array(ANCHORS)
    got = vincenty_inverse_np(a[:, 0], a[:, 1], a[:, 2], a[:, 3])
    assert np.allclose(got, a[:, 4], atol=1e-6)


def test_vincenty_does_not_converge_near_antipode():
    got = vincenty_inverse_np(np.array([0.0]), np.array([0.0]), np.array([0.5]), np.array([179.7]))
    assert np.isnan(got[0])


def test_closed_form_matches_vincenty_over_the_city(spark):
    rng = np.random.default_rng(7)
    n = 5000
    pts = rng.uniform([35.1, -119.4, 35.1, -119.4], [35.7, -118.8, 35.7, -118.8], size=(n, 4))
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double, d double")
    got = np.array([r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()])
    ref = vincenty_inverse_np(pts[:, 0], pts[:, 1], pts[:, 2], pts[:, 3])
    assert np.max(np.abs(got - ref)) < 1e-6  # under a millimetre


def test_closed_form_symmetric_zero_and_null(spark):
    df = spark.createDataFrame(
        [(35.4, -119.1, 35.5, -119.0), (35.4, -119.1, 35.4, -119.1), (None, -119.1, 35.4, -119.0),
         (91.0, -119.1, 35.4, -119.0)],
        "a double, b double, c double, d double",
    )
    rows = df.select(geodesic_km("a", "b", "c", "d"), geodesic_km("c", "d", "a", "b")).collect()
    assert rows[0][0] == pytest.approx(rows[0][1], rel=1e-12) and rows[0][0] > 0
    assert rows[1][0] == 0.0
    assert rows[2][0] is None and rows[3][0] is None


def test_vincenty_udf_gives_null_where_unconverged(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.5, 179.7), (0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(vincenty_km("a", "b", "c", "d")).collect()]
    assert got[0] is None and math.isclose(got[1], 111.319491, abs_tol=1e-6)
