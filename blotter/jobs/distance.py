"""Station-distance reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import (
    ALL_PAIRS, ASSIGNED_PAIRS, CURATED, FIREARM_POINTS, STATIONS, geodesic_of, signed_of,
)
from blotter.plans import distance as plan
from blotter.plans.curate import curated_reports, firearm_reports_with_points as _firearms
from blotter.sources.tables import read_stations


def _inputs(spark: SparkSession, folder: str):
    return curated_reports(spark, folder), read_stations(spark, folder)


def firearm_reports_with_points(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm-family reports with a usable point."""
    return _firearms(curated_reports(spark, folder))


def proposed_station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Where the same number of stations would stand nearest to the firearm reports."""
    return plan.proposed_station_sites(*_inputs(spark, folder))


def assigned_station_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with its area's station."""
    return plan.assigned_station_join(*_inputs(spark, folder))


def assigned_pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm reports, their area's station and the distance."""
    return plan.assigned_pair_distance(*_inputs(spark, folder))


def geodesic_distance_converged(spark: SparkSession, folder: str) -> DataFrame:
    """As assigned_pair_distance, with Vincenty's geodesic solved to convergence."""
    return plan.assigned_pair_distance(*_inputs(spark, folder), method="vincenty")


def assigned_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean assigned-station distance per report year."""
    return plan.assigned_distance(*_inputs(spark, folder), by=plan.BY_YEAR)


def assigned_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Mean assigned-station distance per station division."""
    return plan.assigned_distance(*_inputs(spark, folder), by=plan.BY_DIVISION)


def assigned_distance_by_year_division(spark: SparkSession, folder: str) -> DataFrame:
    """Mean assigned-station distance per (year, division)."""
    return plan.assigned_distance_by_year_division(*_inputs(spark, folder))


def assigned_distance_strategy(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Assigned distance per year and division with a chosen station-join strategy."""
    return plan.assigned_distance_strategy(*_inputs(spark, folder), strategy)


def approx_distance_quantiles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile assigned distance per division."""
    return plan.distance_quantiles_by_division(*_inputs(spark, folder))


def all_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every firearm report paired with every station."""
    return plan.station_pairs(*_inputs(spark, folder))


def nearest_station_per_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per report number, the nearest station(s)."""
    return plan.nearest_station_per_report(*_inputs(spark, folder))


def nearest_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean nearest-station distance per report year."""
    return plan.nearest_distance(*_inputs(spark, folder), by=plan.BY_YEAR)


def nearest_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Mean nearest-station distance per nearest division."""
    return plan.nearest_distance(*_inputs(spark, folder), by=plan.BY_DIVISION)


def nearest_distance_by_year_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-row nearest-station distance per report year."""
    return plan.nearest_distance_by_year_per_row(*_inputs(spark, folder))


def nearest_vs_assigned_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """How often the nearest station is not the assigned one, per division."""
    return plan.nearest_vs_assigned_by_division(*_inputs(spark, folder))


def nearest_station_changes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How many firearm reports have another area's station nearest, per report year."""
    return plan.nearest_station_changes_by_year(*_inputs(spark, folder))


FIREARM_REPORTS_WITH_POINTS_SQL = f"SELECT dr_no, weapon_used_cd, area, lat, lon, year FROM {FIREARM_POINTS}"

ASSIGNED_STATION_JOIN_SQL = f"""
SELECT r.dr_no, {signed_of('r.area')} AS area, s.prec, s.division, s.station_lat, s.station_lon
FROM {CURATED} r JOIN {STATIONS} s ON {signed_of('r.area')} = s.prec
"""

ASSIGNED_PAIR_DISTANCE_SQL = f"SELECT dr_no, lat, lon, prec, division, distance_km FROM {ASSIGNED_PAIRS}"

ASSIGNED_DISTANCE_BY_YEAR_SQL = f"""
SELECT year, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM {ASSIGNED_PAIRS} GROUP BY year ORDER BY year
"""

ASSIGNED_DISTANCE_BY_DIVISION_SQL = f"""
SELECT division, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM {ASSIGNED_PAIRS} GROUP BY division ORDER BY total_crimes DESC, division
"""

ASSIGNED_DISTANCE_BY_YEAR_DIVISION_SQL = f"""
SELECT year, division, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM {ASSIGNED_PAIRS} GROUP BY year, division
"""

ASSIGNED_DISTANCE_STRATEGY_SQL = f"""
SELECT 'year' AS grouping, CAST(year AS VARCHAR) AS "group", avg(distance_km) AS average_distance,
       count(*) AS total_crimes FROM {ASSIGNED_PAIRS} GROUP BY year
UNION ALL
SELECT 'division', division, avg(distance_km), count(*) FROM {ASSIGNED_PAIRS} GROUP BY division
"""

ALL_STATION_PAIRS_SQL = f"SELECT dr_no, prec, division, distance_km FROM {ALL_PAIRS}"

_NEAREST_ROWS = f"""
(SELECT * FROM (SELECT *, min(distance_km) OVER (PARTITION BY dr_no) AS number_km FROM {ALL_PAIRS})
 WHERE distance_km = number_km)
"""

NEAREST_STATION_PER_REPORT_SQL = f"SELECT dr_no, prec, division, distance_km FROM {_NEAREST_ROWS}"

NEAREST_DISTANCE_BY_YEAR_SQL = f"""
SELECT year, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM {_NEAREST_ROWS} GROUP BY year ORDER BY year
"""

NEAREST_DISTANCE_BY_DIVISION_SQL = f"""
SELECT division, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM {_NEAREST_ROWS} GROUP BY division ORDER BY total_crimes DESC, division
"""

# Each firearm row on its own: its nearest distance over all stations.
_ROW_NEAREST = f"""
(SELECT f.*, (SELECT min({geodesic_of('f.lat', 'f.lon', 's.station_lat', 's.station_lon')})
              FROM {STATIONS} s) AS row_km
 FROM {FIREARM_POINTS} f)
"""

NEAREST_DISTANCE_BY_YEAR_PER_ROW_SQL = f"""
SELECT year, avg(row_km) AS average_distance, count(*) AS total_crimes
FROM {_ROW_NEAREST} GROUP BY year ORDER BY year
"""

NEAREST_VS_ASSIGNED_BY_DIVISION_SQL = f"""
SELECT s.division, count(*) AS reports,
       count(*) FILTER (WHERE {geodesic_of('r.lat', 'r.lon', 's.station_lat', 's.station_lon')} <> r.row_km) AS elsewhere,
       avg({geodesic_of('r.lat', 'r.lon', 's.station_lat', 's.station_lon')} - r.row_km) AS mean_gap_km
FROM {_ROW_NEAREST} r JOIN {STATIONS} s ON {signed_of('r.area')} = s.prec
GROUP BY s.division
"""

NEAREST_STATION_CHANGES_BY_YEAR_SQL = f"""
SELECT year, count(*) AS reports, count(*) FILTER (WHERE own_km <> row_km) AS elsewhere,
       count(*) FILTER (WHERE own_km <> row_km) / count(*) AS share
FROM (SELECT r.year, r.row_km, {geodesic_of('r.lat', 'r.lon', 's.station_lat', 's.station_lon')} AS own_km
      FROM {_ROW_NEAREST} r JOIN {STATIONS} s ON {signed_of('r.area')} = s.prec)
GROUP BY year
"""
