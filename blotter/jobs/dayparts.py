"""Day-part reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import CURATED, MERGED, day_part_of
from blotter.plans import dayparts as plan
from blotter.plans.curate import curated_reports
from blotter.sources.tables import read_extracts


def day_part_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every time text with its day part and row count."""
    return plan.day_part_labels(curated_reports(spark, folder))


def street_day_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Street reports by part of the day, busiest first."""
    return plan.street_day_parts(curated_reports(spark, folder))


def street_day_parts_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Street reports by part of the day, fields read by position."""
    early, late = read_extracts(spark, folder)
    return plan.street_day_parts_positional(early.union(late))


def street_day_parts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Street reports by part of the day and report year."""
    return plan.street_day_parts_by_year(curated_reports(spark, folder))


def day_parts_by_premise(spark: SparkSession, folder: str) -> DataFrame:
    """Reports by premise text and part of the day."""
    return plan.day_parts_by_premise(curated_reports(spark, folder))


DAY_PART_LABELS_SQL = f"""
SELECT time_occ, {day_part_of('time_occ')} AS day_split, count(*) AS rows
FROM {MERGED} GROUP BY time_occ
"""

STREET_DAY_PARTS_SQL = f"""
SELECT {day_part_of('time_occ')} AS day_split, count(*) AS crime_total
FROM {MERGED} WHERE premis_desc = 'STREET' GROUP BY ALL ORDER BY crime_total DESC, day_split
"""

STREET_DAY_PARTS_BY_YEAR_SQL = f"""
SELECT CAST(year(date_rptd) AS INTEGER) AS year, {day_part_of('time_occ')} AS day_split,
       count(*) AS crime_total
FROM {CURATED} WHERE premis_desc = 'STREET' GROUP BY ALL
"""

DAY_PARTS_BY_PREMISE_SQL = f"""
SELECT premis_desc, {day_part_of('time_occ')} AS day_split, count(*) AS crime_total
FROM {MERGED} GROUP BY ALL
"""


def premise_day_parts_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Street day parts counting trimmed, upper-cased premise texts."""
    return plan.premise_day_parts_normalised(curated_reports(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per weekday and hour of occurrence."""
    return plan.weekday_hour_profile(curated_reports(spark, folder))


PREMISE_DAY_PARTS_NORMALISED_SQL = f"""
SELECT {day_part_of('time_occ')} AS day_split, count(*) AS crime_total
FROM {MERGED} WHERE upper(trim(premis_desc)) = 'STREET' GROUP BY ALL ORDER BY crime_total DESC, day_split
"""

_PADDED = "lpad(time_occ, 4, '0')"
WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT CAST(isodow(date_occ) AS INTEGER) AS weekday,
       CASE WHEN regexp_full_match(time_occ, '[0-9]{{1,4}}')
                 AND CAST(substr({_PADDED}, 1, 2) AS INTEGER) <= 23
                 AND CAST(substr({_PADDED}, 3, 2) AS INTEGER) <= 59
            THEN CAST(substr({_PADDED}, 1, 2) AS INTEGER) END AS hour,
       count(*) AS reports
FROM {CURATED} GROUP BY ALL
"""
