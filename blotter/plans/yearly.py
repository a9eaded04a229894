"""All questions of one report year, answered from the written curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.dayparts import street_day_parts
from blotter.plans.distance import BY_DIVISION, assigned_distance, nearest_distance
from blotter.plans.months import top_months
from blotter.plans.zips import descent_by_income


def report_set(reports: DataFrame, revgeo: DataFrame, zip_income: DataFrame, stations: DataFrame, year: int) -> DataFrame:
    """One row per section and label: section, label, reports, mean_km.

    ``reports`` holds the curated rows of ``year`` alone, so report numbers are
    not compared with their rows of other years. Sections: the busiest months
    (``month``), street incidents by part of the day (``day_part``), victim
    descent in the extreme-income ZIP codes (``low_income``, ``high_income``)
    and incidents per station division with their mean distance (``assigned``,
    ``nearest``; ``mean_km`` is NULL in the others). Labels without rows are absent.
    """

    def section(df: DataFrame, name: Column, label: str, count: str = "crime_total", km: Column = F.lit(None)) -> DataFrame:
        return df.select(name.alias("section"), F.col(label).cast("string").alias("label"),
                         F.col(count).alias("reports"), km.cast("double").alias("mean_km"))

    km = F.col("average_distance")
    income = F.concat("end", F.lit("_income"))
    sections = section(top_months(reports), F.lit("month"), "month")
    for part in (
        section(street_day_parts(reports), F.lit("day_part"), "day_split"),
        section(descent_by_income(reports, revgeo, zip_income, year), income, "victim_descent"),
        section(assigned_distance(reports, stations, BY_DIVISION), F.lit("assigned"), "division", "total_crimes", km),
        section(nearest_distance(reports, stations, BY_DIVISION), F.lit("nearest"), "division", "total_crimes", km),
    ):
        sections = sections.unionByName(part)
    return sections
