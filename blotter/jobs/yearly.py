"""Yearly report set and forecast over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import ALL_PAIRS, ASSIGNED_PAIRS
from blotter.jobs.dayparts import STREET_DAY_PARTS_BY_YEAR_SQL
from blotter.jobs.months import TOP_MONTHS_SQL
from blotter.jobs.victims import DESCENT_HIGH_INCOME_SQL, DESCENT_LOW_INCOME_SQL
from blotter.plans import forecast, shifts, storage
from blotter.plans.curate import curated_reports
from blotter.plans.yearly import report_set
from blotter.sources.tables import read_revgeo, read_stations, read_zip_income
from blotter.workspace import fresh_folder


def yearly_report_set(spark: SparkSession, folder: str, year: int = 2015,
                      path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the curated table by report year, then answer every question of ``year`` from it.

    The table goes to ``path``, or else to a fresh folder. With
    ``mode="overwrite"`` it replaces what is there.
    """
    path = path or fresh_folder(spark, "curated_by_year")
    storage.write_by_report_year(spark, curated_reports(spark, folder), path, mode)
    reports = storage.read_by_report_year(spark, path, year)
    tables = (read(spark, folder) for read in (read_revgeo, read_zip_income, read_stations))
    return report_set(reports, *tables, year)


def monthly_forecast_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reports per area: the last known year's backtest and the year ahead."""
    return forecast.monthly_forecast_by_area(curated_reports(spark, folder))


def level_shifts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months at one level per area; a new run may mean redrawn borders or new recording rules."""
    return shifts.level_shifts_by_area(curated_reports(spark, folder))


YEARLY_REPORT_SET_SQL = f"""
SELECT 'month' AS section, CAST(month AS VARCHAR) AS label, crime_total AS reports, CAST(NULL AS DOUBLE) AS mean_km
FROM ({TOP_MONTHS_SQL}) WHERE year = 2015
UNION ALL SELECT 'day_part', day_split, crime_total, NULL FROM ({STREET_DAY_PARTS_BY_YEAR_SQL}) WHERE year = 2015
UNION ALL SELECT 'low_income', victim_descent, crime_total, NULL FROM ({DESCENT_LOW_INCOME_SQL})
UNION ALL SELECT 'high_income', victim_descent, crime_total, NULL FROM ({DESCENT_HIGH_INCOME_SQL})
UNION ALL SELECT 'assigned', division, count(*), avg(distance_km) FROM {ASSIGNED_PAIRS} WHERE year = 2015 GROUP BY division
UNION ALL SELECT 'nearest', division, count(*), avg(distance_km)
FROM (SELECT *, min(distance_km) OVER (PARTITION BY dr_no) AS number_km FROM {ALL_PAIRS} WHERE year = 2015)
WHERE distance_km = number_km GROUP BY division
"""
