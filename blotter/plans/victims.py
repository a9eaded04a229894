"""Victim descent and age profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import descent_label, has_known_descent
from blotter.functions.parsing import signed_int


def descent_labels(curated: DataFrame) -> DataFrame:
    """Every descent text found (NULL and empty included), its label and row count."""
    return (
        curated.groupBy("vict_descent")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("vict_descent", descent_label("vict_descent").alias("label"), "rows")
    )


def descent_by_year(curated: DataFrame) -> DataFrame:
    """Rows per (report year, descent code), then labelled."""
    return (
        curated.filter(has_known_descent("vict_descent"))
        .groupBy(F.year("date_rptd").alias("year"), "vict_descent")
        .agg(F.count(F.lit(1)).alias("crime_total"))
        .select("year", descent_label("vict_descent").alias("victim_descent"), "crime_total")
    )


def victim_age_by_descent(reports: DataFrame) -> DataFrame:
    """Count, mean, min and max victim age per labelled descent (ages >= 1 only).

    Takes reports as delivered, whose ages may carry a plus sign.
    """
    return (
        reports.withColumn("vict_age", signed_int("vict_age"))
        .filter(has_known_descent("vict_descent") & (F.col("vict_age") >= 1))
        .groupBy(descent_label("vict_descent").alias("victim_descent"))
        .agg(
            F.count(F.lit(1)).alias("victims"),
            F.avg("vict_age").alias("mean_age"),
            F.min("vict_age").alias("min_age"),
            F.max("vict_age").alias("max_age"),
        )
    )
