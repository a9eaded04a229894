"""The curated report table and the report subsets every other report starts from.

Curation types five columns of the merged extracts, leaves the other 23 as
found, and keeps every row (repeats included). It is a single projection, so
a report that needs two columns reads two columns: Catalyst prunes the rest
through the union down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import has_known_descent
from blotter.functions.parsing import decimal, report_date, strict_int
from blotter.functions.predicates import code_family, valid_point
from blotter.sources.extracts import union_by_position
from blotter.sources.tables import read_extracts

EXTRACT_LABELS = ("early", "late")


def curate_reports(merged: DataFrame) -> DataFrame:
    """Type the dates, the victim age and the coordinates; keep column order."""
    return merged.withColumns({
        "date_rptd": report_date("date_rptd"),
        "date_occ": report_date("date_occ"),
        "vict_age": strict_int("vict_age"),
        "lat": decimal("lat"),
        "lon": decimal("lon"),
    })


def merged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored extracts merged by position (all text)."""
    return union_by_position(*read_extracts(spark, folder))


def curated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table computed from the stored extracts."""
    return curate_reports(merged_reports(spark, folder))


def tagged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Merged raw extracts with an ``extract`` column naming the source."""
    early, late = read_extracts(spark, folder)
    return union_by_position(
        early.withColumn("extract", F.lit(EXTRACT_LABELS[0])),
        late.withColumn("extract", F.lit(EXTRACT_LABELS[1])),
    )


def with_report_year(curated: DataFrame, name: str = "year") -> DataFrame:
    return curated.withColumn(name, F.year("date_rptd"))


def firearm_points(curated: DataFrame) -> DataFrame:
    """Rows with a firearm-family weapon code and a usable point, plus ``year``.

    The input of every distance report.
    """
    return with_report_year(
        curated.filter(code_family("weapon_used_cd") & valid_point("lat", "lon"))
    )


def firearm_reports_with_points(curated: DataFrame) -> DataFrame:
    return firearm_points(curated).select(
        "dr_no", "weapon_used_cd", "area", "lat", "lon", "year"
    )


def victims_of_year(curated: DataFrame, year: int = 2015) -> DataFrame:
    """Rows reported in ``year`` with a non-empty victim descent code."""
    return curated.filter(
        (F.year("date_rptd") == F.lit(year)) & has_known_descent("vict_descent")
    ).select("dr_no", "vict_descent", "lat", "lon")

