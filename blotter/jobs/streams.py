"""Streaming reports over a folder of stored tables, run until caught up.

Each job streams both stored extract files into a
fresh run folder under the session's checkpoint folder, waits until every
file is processed, and returns the current result. Rerunning a stopped job
with the same folders resumes it; see :mod:`blotter.streaming.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import FIREARM_POINTS, STATIONS, geodesic_of
from blotter.sources.tables import read_stations
from blotter.streaming import reports as live
from blotter.streaming.sources import stored_extracts_glob
from blotter.workspace import fresh_folder


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def ingest_reports_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table built by appending extract files as they arrive."""
    run = fresh_folder(spark, "ingest_incremental")
    _await(live.start_ingest(spark, stored_extracts_glob(folder), f"{run}/table", f"{run}/checkpoint"))
    return live.read_ingested(spark, f"{run}/table")


def streaming_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running report counts per (year, month)."""
    run = fresh_folder(spark, "streaming_monthly_counts")
    _await(live.start_monthly_counts(spark, stored_extracts_glob(folder), f"{run}/out", f"{run}/checkpoint"))
    return live.read_monthly_counts(spark, f"{run}/out")


def streaming_top_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's three busiest months, maintained as rows arrive."""
    run = fresh_folder(spark, "streaming_top_months")
    _await(live.start_top_months(spark, stored_extracts_glob(folder), f"{run}/out", f"{run}/checkpoint"))
    return live.read_top_months(spark, f"{run}/out")


def streaming_street_day_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Street day-part counts, maintained as rows arrive."""
    run = fresh_folder(spark, "streaming_street_day_parts")
    _await(live.start_street_day_parts(spark, stored_extracts_glob(folder), f"{run}/out", f"{run}/checkpoint"))
    return live.read_street_day_parts(spark, f"{run}/out")


def streaming_assigned_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly assigned-station distance, maintained as firearm reports arrive."""
    run = fresh_folder(spark, "streaming_assigned_distance")
    _await(*live.start_assigned_distance(
        spark, stored_extracts_glob(folder), read_stations(spark, folder),
        f"{run}/rows", f"{run}/sums", f"{run}/checkpoint",
    ))
    return live.read_assigned_distance(spark, f"{run}/sums")


def streaming_nearest_station_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each firearm report row tagged with its nearest station(s) as it arrives."""
    run = fresh_folder(spark, "streaming_nearest_rows")
    _await(live.start_nearest_station_rows(
        spark, stored_extracts_glob(folder), read_stations(spark, folder), f"{run}/out", f"{run}/checkpoint",
    ))
    return live.read_nearest_station_rows(spark, f"{run}/out")


_PAIR_KM = geodesic_of("f.lat", "f.lon", "s.station_lat", "s.station_lon")

# Each firearm row on its own with every station at its smallest distance.
STREAMING_NEAREST_STATION_ROWS_SQL = f"""
SELECT f.dr_no, f.lat, f.lon, s.prec, s.division, {_PAIR_KM} AS distance_km
FROM {FIREARM_POINTS} f CROSS JOIN {STATIONS} s
WHERE {_PAIR_KM} = (SELECT min({geodesic_of("f.lat", "f.lon", "t.station_lat", "t.station_lon")})
                    FROM {STATIONS} t)
"""
