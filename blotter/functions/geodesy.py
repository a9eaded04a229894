"""Distances on the WGS-84 ellipsoid.

Two methods:

``geodesic_km`` (default) is a closed-form column expression, so distance
stays inside whole-stage code generation. Both points are mapped to
Earth-centred Cartesian coordinates on the ellipsoid, the straight chord
between them is measured, and the chord is bent back to an arc on the sphere
whose radius is the ellipsoid's radius of curvature at the mid-latitude in
the direction of travel. For ranges up to a few hundred kilometres this agrees
with the converged geodesic to well under a millimetre per 100 km; it is a
regional method and loses accuracy beyond about 1,000 km.

``vincenty_km`` solves Vincenty's inverse problem iteratively to convergence
in a vectorised pandas UDF. It holds for any range and returns NULL where the
iteration does not converge (nearly antipodal points).

Points are (latitude, longitude) in degrees. A NULL coordinate or a latitude
outside [-90, 90] gives a NULL distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Extremes of the ellipsoid's radius of curvature: the meridian radius at the
# equator and the prime-vertical radius at the poles.
MIN_CURVATURE_KM = WGS84_A_KM * (1 - WGS84_E2)
MAX_CURVATURE_KM = WGS84_A_KM / math.sqrt(1 - WGS84_E2)

# Vincenty's iteration: convergence threshold on the longitude term (radians)
# and the iteration cap.
VINCENTY_TOLERANCE = 1e-12
VINCENTY_MAX_ITERATIONS = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_latitude(lat: Column) -> Column:
    return lat.isNotNull() & (lat >= -90.0) & (lat <= 90.0)


def ecef(lat_deg: Column | str, lon_deg: Column | str) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates (km) of a point on the ellipsoid."""
    phi = F.radians(_col(lat_deg))
    lam = F.radians(_col(lon_deg))
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A_KM) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    cos_phi = F.cos(phi)
    return (
        n * cos_phi * F.cos(lam),
        n * cos_phi * F.sin(lam),
        n * F.lit(1.0 - WGS84_E2) * sin_phi,
    )


def chord_squared(p: tuple[Column, Column, Column], q: tuple[Column, Column, Column]) -> Column:
    dx, dy, dz = (p[0] - q[0]), (p[1] - q[1]), (p[2] - q[2])
    return dx * dx + dy * dy + dz * dz


def curvature_radius(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Radius of curvature (km) of the normal section between two points.

    Euler's formula at the mid-latitude: 1/R = cos^2(az)/M + sin^2(az)/N, with
    M and N the meridian and prime-vertical radii and az the direction of
    travel. With M = q N, the step's north and east parts M dphi and
    N cos(phi) dlam give R = N (q^2 A + B) / (q A + B), A = dphi^2 and
    B = cos^2(phi) dlam^2. Written so each part appears once or twice: the
    expression tree stays small enough to map over station arrays.
    """
    phi_m = F.radians((lat1 + lat2) / 2.0)
    s = F.sin(phi_m)
    w2 = F.lit(1.0) - F.lit(WGS84_E2) * s * s
    n = F.lit(WGS84_A_KM) / F.sqrt(w2)
    q = F.lit(1.0 - WGS84_E2) / w2
    dphi = F.radians(lat2 - lat1)
    east = F.cos(phi_m) * F.radians(lon2 - lon1)
    qa = q * (dphi * dphi)
    b = east * east
    den = qa + b
    # A zero-length step has no direction; use N.
    return F.when(den > 0, n * (q * qa + b) / den).otherwise(n)


def arc_from_chord(chord2: Column, radius: Column) -> Column:
    """Arc length on a sphere of ``radius`` for a chord of squared length ``chord2``."""
    c = F.sqrt(chord2)
    return F.lit(2.0) * radius * F.asin(F.least(F.lit(1.0), c / (F.lit(2.0) * radius)))


def distance_from_chord(chord2: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Closed-form distance from the squared chord between the two points."""
    dist = arc_from_chord(chord2, curvature_radius(lat1, lon1, lat2, lon2))
    ok = valid_latitude(lat1) & valid_latitude(lat2) & lon1.isNotNull() & lon2.isNotNull()
    return F.when(ok, dist)


def distance_from_ecef(
    p: tuple[Column, Column, Column],
    q: tuple[Column, Column, Column],
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
) -> Column:
    """Closed-form distance when both points' Cartesian coordinates are known.

    Lets a caller compute a point's coordinates once and reuse them against
    many others; :func:`geodesic_km` is this with both computed inline, so the
    two give identical values.
    """
    return distance_from_chord(chord_squared(p, q), lat1, lon1, lat2, lon2)


def chord_bound(chord2_min: Column) -> Column:
    """Squared chord beyond which a point cannot be as near as the chord-nearest one.

    Distance is at least the chord, and at most the arc over the chord on the
    sphere of the smallest curvature radius. A point whose chord exceeds the
    nearest chord's largest possible arc is therefore strictly farther; the
    small margin covers rounding.
    """
    arc_max = arc_from_chord(chord2_min, F.lit(MIN_CURVATURE_KM)) * F.lit(1.0 + 1e-9)
    return arc_max * arc_max


def geodesic_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Ellipsoidal distance in km between two points (closed form, see module)."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    return distance_from_ecef(ecef(lat1, lon1), ecef(lat2, lon2), lat1, lon1, lat2, lon2)


def vincenty_inverse_np(
    lat1: np.ndarray,
    lon1: np.ndarray,
    lat2: np.ndarray,
    lon2: np.ndarray,
    tolerance: float = VINCENTY_TOLERANCE,
    max_iterations: int = VINCENTY_MAX_ITERATIONS,
) -> np.ndarray:
    """Vincenty's inverse solution on WGS-84, in km, vectorised over arrays.

    Iterates until the longitude term changes by less than ``tolerance``
    radians, for at most ``max_iterations`` rounds; unconverged pairs, NaN
    inputs and latitudes outside [-90, 90] give NaN.
    """
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype="float64") for v in (lat1, lon1, lat2, lon2))
    a, b, f = WGS84_A_KM, WGS84_B_KM, WGS84_F
    bad = (
        np.isnan(lat1) | np.isnan(lat2) | np.isnan(lon1) | np.isnan(lon2)
        | (np.abs(lat1) > 90) | (np.abs(lat2) > 90)
    )
    big_l = np.radians(np.where(bad, 0.0, lon2 - lon1))
    u1 = np.arctan((1 - f) * np.tan(np.radians(np.where(bad, 0.0, lat1))))
    u2 = np.arctan((1 - f) * np.tan(np.radians(np.where(bad, 0.0, lat2))))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    active = ~bad
    converged = np.zeros(lam.shape, dtype=bool)
    sin_sigma = np.zeros_like(lam)
    cos_sigma = np.ones_like(lam)
    sigma = np.zeros_like(lam)
    cos2_alpha = np.ones_like(lam)
    cos_2sm = np.zeros_like(lam)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iterations):
            if not active.any():
                break
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            ss = np.sqrt(
                (cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2
            )
            cs = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
            sg = np.arctan2(ss, cs)
            sin_alpha = np.where(ss == 0, 0.0, cos_u1 * cos_u2 * sin_lam / np.where(ss == 0, 1.0, ss))
            c2a = 1 - sin_alpha**2
            c2m = np.where(c2a == 0, 0.0, cs - 2 * sin_u1 * sin_u2 / np.where(c2a == 0, 1.0, c2a))
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            lam_new = big_l + (1 - c) * f * sin_alpha * (
                sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m**2))
            )
            upd = active
            sin_sigma = np.where(upd, ss, sin_sigma)
            cos_sigma = np.where(upd, cs, cos_sigma)
            sigma = np.where(upd, sg, sigma)
            cos2_alpha = np.where(upd, c2a, cos2_alpha)
            cos_2sm = np.where(upd, c2m, cos_2sm)
            done = upd & ((np.abs(lam_new - lam) < tolerance) | (ss == 0))
            lam = np.where(upd, lam_new, lam)
            converged |= done
            active &= ~done

        u_sq = cos2_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = big_b * sin_sigma * (
            cos_2sm
            + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos_2sm**2)
                - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
            )
        )
        s = b * big_a * (sigma - delta_sigma)
    return np.where(converged & ~bad, s, np.nan)


@F.pandas_udf(T.DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    out = vincenty_inverse_np(lat1.to_numpy(float), lon1.to_numpy(float),
                              lat2.to_numpy(float), lon2.to_numpy(float))
    return pd.Series(out)


def vincenty_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Converged Vincenty distance in km; NULL where it does not converge."""
    d = _vincenty_udf(_col(lat1), _col(lon1), _col(lat2), _col(lon2))
    return F.when(~F.isnan(d), d)


def dms(degrees: float, minutes: float, seconds: float, negative: bool = False) -> float:
    """Decimal degrees from degrees, minutes and seconds."""
    value = degrees + minutes / 60 + seconds / 3600
    return -value if negative else value


__all__ = [
    "WGS84_A_KM", "WGS84_F", "geodesic_km", "vincenty_km", "vincenty_inverse_np",
    "ecef", "chord_squared", "arc_from_chord", "curvature_radius", "dms", "chord_bound",
    "distance_from_chord", "distance_from_ecef", "MIN_CURVATURE_KM", "MAX_CURVATURE_KM",
]
