"""Monthly report forecasts per police area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import signed_int

YEAR_MONTHS = 12
SEASON_YEARS = 3


def _forecast_after(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Forecast of each area for the twelve months after ``last``, from rows up to it.

    An area's last twelve months are spread over the year as the whole city's
    reports were in up to three whole years: single areas are too small to show
    their own seasons.
    """
    past = counts.filter(F.col("at").between(first, last))
    years = min(SEASON_YEARS, max(1, (last - first + 1) // YEAR_MONTHS))
    level = past.filter(F.col("at") > last - YEAR_MONTHS).groupBy("area").agg(F.sum("n").alias("level"))
    season = past.filter(F.col("at") > last - YEAR_MONTHS * years).groupBy((F.col("at") % YEAR_MONTHS).alias("of_year")).agg(
        F.sum("n").alias("in_month")
    )
    # Twelve rows at most, so one task suffices.
    season = season.withColumn("share", F.col("in_month") / F.sum("in_month").over(Window.partitionBy(F.lit(0))))
    months = F.explode(F.sequence(F.lit(last + 1), F.lit(last + YEAR_MONTHS))).alias("at")
    grid = counts.select("area").distinct().select("area", months).withColumn("of_year", F.col("at") % YEAR_MONTHS)
    expected = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast")
    return grid.join(level, "area", "left").join(season, "of_year", "left").select("area", "at", expected)


def monthly_forecast_by_area(curated: DataFrame) -> DataFrame:
    """Reports per area and month: a backtest on the last known year and the year after it.

    Columns area, year, month, actual (NULL after the last month with a row),
    forecast; 24 rows per area. Months of the backtest are forecast from
    earlier rows only. Rows without a readable area or report date are left
    out; no readable row gives no forecast.
    """
    month = (F.year("date_rptd") * YEAR_MONTHS + F.month("date_rptd") - 1).alias("at")
    counts = curated.select(signed_int("area").alias("area"), month).dropna().groupBy("area", "at").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = counts.checkpoint()  # a row per area and month, read several times below
    first, last = counts.agg(F.min("at"), F.max("at")).first()
    if last is None:
        first = last = 0
    known = _forecast_after(counts, first, last - YEAR_MONTHS)
    ahead = _forecast_after(counts, first, last)
    actual = F.when(F.col("at") <= last, F.coalesce(F.col("n"), F.lit(0)))
    return known.unionByName(ahead).join(counts, ["area", "at"], "left").select(
        "area",
        F.floor(F.col("at") / YEAR_MONTHS).cast("int").alias("year"),
        (F.col("at") % YEAR_MONTHS + 1).cast("int").alias("month"),
        actual.alias("actual"),
        "forecast",
    )
