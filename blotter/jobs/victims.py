"""Victim and ZIP-code reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import (
    CURATED, INCOMES, MERGED, POINT_LOOKUP, extremes, geodesic_of, known_descent, label_of, signed_of, valid_point,
)
from blotter.plans import victims as plan
from blotter.plans import zips
from blotter.plans.curate import curated_reports, merged_reports
from blotter.plans.curate import victims_of_year as _victims_of_year
from blotter.sources.tables import read_revgeo, read_zip_income


def _inputs(spark: SparkSession, folder: str):
    return curated_reports(spark, folder), read_revgeo(spark, folder), read_zip_income(spark, folder)


def descent_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every descent code found, its label and its row count."""
    return plan.descent_labels(curated_reports(spark, folder))


def descent_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled descent counts per report year."""
    return plan.descent_by_year(curated_reports(spark, folder))


def victim_age_by_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Victim age profile per labelled descent."""
    return plan.victim_age_by_descent(merged_reports(spark, folder))


def victims_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """2015 reports with a known victim descent code."""
    return _victims_of_year(curated_reports(spark, folder), 2015)


def clean_income(spark: SparkSession, folder: str) -> DataFrame:
    """The income table with incomes in whole dollars."""
    return zips.clean_income(read_zip_income(spark, folder))


def income_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The three lowest- and three highest-income ZIP codes."""
    return zips.income_extremes(read_zip_income(spark, folder), 3)


def base_zip_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric point-to-ZIP lookup with five-digit ZIP codes."""
    return zips.base_zip_lookup(read_revgeo(spark, folder))


def reverse_geocode_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with the ZIP code(s) of their point."""
    return zips.reverse_geocode(curated_reports(spark, folder), read_revgeo(spark, folder))


def reports_in_extreme_zips(spark: SparkSession, folder: str) -> DataFrame:
    """2015 reports located in the extreme-income ZIP codes."""
    return zips.reports_in_extreme_zips(*_inputs(spark, folder), year=2015, k=3)


def descent_low_income(spark: SparkSession, folder: str) -> DataFrame:
    """Victim descent of 2015 reports in the three lowest-income ZIPs."""
    return zips.descent_at_end(*_inputs(spark, folder), end=zips.LOW, year=2015, k=3)


def descent_high_income(spark: SparkSession, folder: str) -> DataFrame:
    """Victim descent of 2015 reports in the three highest-income ZIPs."""
    return zips.descent_at_end(*_inputs(spark, folder), end=zips.HIGH, year=2015, k=3)


def descent_by_income_strategy(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Both descent-by-income ends with a chosen lookup-join strategy."""
    return zips.descent_by_income(*_inputs(spark, folder), year=2015, k=3, strategy=strategy)


def descent_income_extremes_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Descent-by-income for every report year."""
    return zips.descent_income_extremes_all_years(*_inputs(spark, folder), k=3)


def descent_by_income_range(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled descent in the extreme ZIPs, 2015 to 2020 together."""
    return zips.descent_by_income_range(*_inputs(spark, folder), first_year=2015, last_year=2020)


def complete_zip_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """A ZIP code for every usable report point, the nearest listed point's where it has none."""
    return zips.complete_zip_lookup(curated_reports(spark, folder), read_revgeo(spark, folder))


def zip_report_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP: 2015 matches, matches with a descent, median income."""
    return zips.zip_report_profile(*_inputs(spark, folder), year=2015)


def unlocated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Usable points the lookup misses, per report year."""
    return zips.unlocated_reports(curated_reports(spark, folder), read_revgeo(spark, folder))


def revgeo_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup points listed more than once."""
    return zips.revgeo_duplicates(read_revgeo(spark, folder))


DESCENT_LABELS_SQL = f"""
SELECT vict_descent, {label_of('vict_descent')} AS label, count(*) AS rows
FROM {CURATED} GROUP BY vict_descent
"""

DESCENT_BY_YEAR_SQL = f"""
SELECT year, {label_of('vict_descent')} AS victim_descent, crime_total FROM (
  SELECT CAST(year(date_rptd) AS INTEGER) AS year, vict_descent, count(*) AS crime_total
  FROM {CURATED} WHERE {known_descent()} GROUP BY ALL
)
"""

VICTIM_AGE_BY_DESCENT_SQL = f"""
SELECT {label_of('vict_descent')} AS victim_descent, count(*) AS victims,
       avg(age) AS mean_age, min(age) AS min_age, max(age) AS max_age
FROM (SELECT vict_descent, {signed_of('vict_age')} AS age FROM {MERGED}) WHERE {known_descent()} AND age >= 1 GROUP BY ALL
"""

VICTIMS_OF_YEAR_SQL = f"""
SELECT dr_no, vict_descent, lat, lon FROM {CURATED}
WHERE year(date_rptd) = 2015 AND {known_descent()}
"""

CLEAN_INCOME_SQL = f"SELECT zip_code, income_text, income FROM {INCOMES}"

INCOME_EXTREMES_SQL = f"SELECT * FROM {extremes(3)}"

BASE_ZIP_LOOKUP_SQL = f"SELECT lat, lon, zip5 FROM {POINT_LOOKUP}"

REVERSE_GEOCODE_REPORTS_SQL = f"""
SELECT r.dr_no, r.lat, r.lon, g.zipcode, g.zip5
FROM {CURATED} r JOIN {POINT_LOOKUP} g ON r.lat = g.lat AND r.lon = g.lon
"""

_EXTREME_SETS = f"(SELECT DISTINCT \"end\", zip_code AS zip5 FROM {extremes(3)})"

REPORTS_IN_EXTREME_ZIPS_SQL = f"""
SELECT e."end", r.dr_no, g.zip5, r.vict_descent
FROM {CURATED} r
JOIN {POINT_LOOKUP} g ON r.lat = g.lat AND r.lon = g.lon
JOIN {_EXTREME_SETS} e ON g.zip5 = e.zip5
WHERE year(r.date_rptd) = 2015
"""


def _descent_by_income_sql(year_filter: str, year_key: bool) -> str:
    ykey = "CAST(year(r.date_rptd) AS INTEGER) AS year, " if year_key else ""
    yout = "year, " if year_key else ""
    return f"""
SELECT "end", {yout}{label_of('vict_descent')} AS victim_descent, crime_total FROM (
  SELECT e."end", {ykey}r.vict_descent, count(*) AS crime_total
  FROM {CURATED} r
  JOIN {POINT_LOOKUP} g ON r.lat = g.lat AND r.lon = g.lon
  JOIN {_EXTREME_SETS} e ON g.zip5 = e.zip5
  WHERE {year_filter} AND {known_descent('r.vict_descent')}
  GROUP BY ALL
)
"""


DESCENT_BY_INCOME_STRATEGY_SQL = _descent_by_income_sql("year(r.date_rptd) = 2015", False)
DESCENT_BY_INCOME_RANGE_SQL = (
    _descent_by_income_sql("year(r.date_rptd) BETWEEN 2015 AND 2020", False)
    + ' ORDER BY "end" DESC, crime_total DESC, victim_descent'
)
DESCENT_INCOME_EXTREMES_ALL_YEARS_SQL = _descent_by_income_sql("r.date_rptd IS NOT NULL", True)


def _one_end_sql(end: str) -> str:
    return (
        f"SELECT victim_descent, crime_total FROM ({DESCENT_BY_INCOME_STRATEGY_SQL}) "
        f"WHERE \"end\" = '{end}' ORDER BY crime_total DESC, victim_descent"
    )


DESCENT_LOW_INCOME_SQL = _one_end_sql("low")
DESCENT_HIGH_INCOME_SQL = _one_end_sql("high")

ZIP_REPORT_PROFILE_SQL = f"""
WITH m AS (
  SELECT g.zip5, count(*) AS reports, count(*) FILTER (WHERE {known_descent('r.vict_descent')}) AS with_descent
  FROM {CURATED} r JOIN {POINT_LOOKUP} g ON r.lat = g.lat AND r.lon = g.lon
  WHERE year(r.date_rptd) = 2015 GROUP BY g.zip5
), i AS (SELECT zip_code AS zip5, max(income) AS income FROM {INCOMES} GROUP BY zip_code)
SELECT coalesce(m.zip5, i.zip5) AS zip5, coalesce(m.reports, 0) AS reports,
       coalesce(m.with_descent, 0) AS with_descent, i.income
FROM m FULL OUTER JOIN i ON m.zip5 = i.zip5
"""

UNLOCATED_REPORTS_SQL = f"""
WITH r AS (SELECT CAST(year(date_rptd) AS INTEGER) AS year, lat, lon FROM {CURATED} WHERE {valid_point()}),
k AS (SELECT DISTINCT lat, lon FROM {POINT_LOOKUP} WHERE lat IS NOT NULL AND lon IS NOT NULL),
t AS (SELECT r.*, k.lat IS NULL AS missing FROM r LEFT JOIN k ON r.lat = k.lat AND r.lon = k.lon)
SELECT year, count(*) AS reports, count(*) FILTER (WHERE missing) AS unlocated,
       count(DISTINCT CASE WHEN missing THEN (lat, lon) END) AS distinct_points_unlocated
FROM t GROUP BY year
"""

REVGEO_DUPLICATES_SQL = f"""
SELECT lat, lon, count(*) AS rows, count(DISTINCT zipcode) AS zips, count(DISTINCT zip5) AS zip5s
FROM {POINT_LOOKUP} WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(*) >= 2
"""

COMPLETE_ZIP_LOOKUP_SQL = f"""
WITH points AS (SELECT lat, lon, count(*) AS reports FROM {CURATED} WHERE {valid_point()} GROUP BY lat, lon),
pairs AS (SELECT p.*, l.zip5, {geodesic_of('p.lat', 'p.lon', 'l.lat', 'l.lon')} AS km
          FROM points p CROSS JOIN (SELECT DISTINCT lat, lon, zip5 FROM {POINT_LOOKUP} WHERE lat IS NOT NULL AND lon IS NOT NULL) l),
near AS (SELECT *, min(km) OVER (PARTITION BY lat, lon) AS distance_km FROM pairs)
SELECT lat, lon, min(zip5) AS zip5, min(distance_km) AS distance_km, any_value(reports) AS reports
FROM near WHERE km <= distance_km + 1e-6 GROUP BY lat, lon
"""
