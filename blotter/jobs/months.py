"""Month reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import CURATED, MERGED, date_of, signed_of
from blotter.plans import months as plan
from blotter.plans.curate import curated_reports


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports in every (year, month) of the report date."""
    return plan.monthly_counts(curated_reports(spark, folder))


def monthly_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per police area in every (year, month)."""
    return plan.monthly_counts_by_area(curated_reports(spark, folder))


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each year."""
    return plan.top_months(curated_reports(spark, folder))


def top_months_by_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each year by occurrence date."""
    return plan.top_months(curated_reports(spark, folder), date_col="date_occ")


def top_months_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each year within each area."""
    return plan.top_months_by_area(curated_reports(spark, folder))


def top_months_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each year, as one Spark SQL statement."""
    return plan.top_months_sql(spark, curated_reports(spark, folder))


def offence_ranking_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's three most frequent offences per year and how their ranks moved."""
    return plan.offence_ranking_sql(spark, curated_reports(spark, folder))


def area_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's share of its year's reports."""
    return plan.area_share_by_year(curated_reports(spark, folder))


MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month,
       count(*) AS crime_total
FROM {CURATED} GROUP BY ALL
"""

MONTHLY_COUNTS_BY_AREA_SQL = f"""
SELECT CAST(year(date_rptd) AS INTEGER) AS year, CAST(month(date_rptd) AS INTEGER) AS month,
       {signed_of('area')} AS area, count(*) AS crime_total
FROM {CURATED} GROUP BY ALL
"""


def _top_months_sql(date_col: str, within: tuple[str, ...] = ()) -> str:
    keys = ", ".join((*within, "year"))
    area = f"{signed_of('area')} AS area, " if within else ""
    area_filter = f" AND {signed_of('area')} IS NOT NULL" if within else ""
    cols = ", ".join((*within, "year", "month", "crime_total", "rank"))
    return f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY crime_total DESC, month DESC) AS INTEGER) AS rank
  FROM (
    SELECT {area}CAST(year({date_col}) AS INTEGER) AS year, CAST(month({date_col}) AS INTEGER) AS month,
           count(*) AS crime_total
    FROM {CURATED} WHERE {date_col} IS NOT NULL{area_filter} GROUP BY ALL
  )
) WHERE rank <= 3 ORDER BY {keys}, rank
"""


TOP_MONTHS_SQL = _top_months_sql("date_rptd")
TOP_MONTHS_BY_OCCURRENCE_SQL = _top_months_sql("date_occ")
TOP_MONTHS_BY_AREA_SQL = _top_months_sql("date_rptd", ("area",))

AREA_SHARE_BY_YEAR_SQL = f"""
SELECT year, area, reports, reports / sum(reports) OVER (PARTITION BY year) AS share FROM (
  SELECT CAST(year(date_rptd) AS INTEGER) AS year, {signed_of('area')} AS area, count(*) AS reports
  FROM {CURATED} WHERE date_rptd IS NOT NULL AND {signed_of('area')} IS NOT NULL GROUP BY ALL
)
"""

OFFENCE_RANKING_SQL = f"""
WITH m AS (SELECT {signed_of('area')} AS area, CAST(year({date_of('date_rptd')}) AS INTEGER) AS year, crm_cd FROM {MERGED}),
c AS (SELECT area, year, crm_cd, count(*) AS crime_total FROM m WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area, year ORDER BY crime_total DESC, crm_cd) AS INTEGER) AS rank FROM c),
t AS (SELECT area, year, sum(crime_total) AS n FROM c GROUP BY ALL)
SELECT r.area, r.year, r.rank, r.crm_cd, r.crime_total, r.crime_total / t.n AS share, p.rank AS previous_rank
FROM r JOIN t ON r.area = t.area AND r.year = t.year
LEFT JOIN r p ON p.area = r.area AND p.crm_cd = r.crm_cd AND p.year = r.year - 1
WHERE r.rank <= 3
"""
