"""Reports by part of the day (morning, afternoon, evening, night)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import day_part
from blotter.schema import PREMISE_POSITION, TIME_POSITION

STREET = "STREET"


def day_part_labels(curated: DataFrame) -> DataFrame:
    """Every distinct time text with its day part and row count.

    The label is computed once per distinct text, after the aggregation.
    """
    return (
        curated.groupBy("time_occ")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("time_occ", day_part("time_occ").alias("day_split"), "rows")
    )


def _split(df: DataFrame, time_col, premise_col, premise: str, extra=()) -> DataFrame:
    return (
        df.filter(premise_col == F.lit(premise))
        .groupBy(*extra, day_part(time_col).alias("day_split"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def street_day_parts(curated: DataFrame, premise: str = STREET) -> DataFrame:
    """Day-part split of rows whose premise equals ``premise`` exactly; busiest first."""
    return _split(curated, F.col("time_occ"), F.col("premis_desc"), premise).orderBy(
        F.col("crime_total").desc(), F.col("day_split")
    )


def street_day_parts_positional(
    reports: DataFrame,
    premise: str = STREET,
    time_position: int = TIME_POSITION,
    premise_position: int = PREMISE_POSITION,
) -> DataFrame:
    """:func:`street_day_parts` reading time and premise by column position.

    Whatever the headers are called, the fields at ``time_position`` and
    ``premise_position`` (counting from 0) are used.
    """
    cols = reports.columns
    time_col, premise_col = reports[cols[time_position]], reports[cols[premise_position]]
    return _split(reports, time_col, premise_col, premise).orderBy(
        F.col("crime_total").desc(), F.col("day_split")
    )


def street_day_parts_by_year(curated: DataFrame, premise: str = STREET) -> DataFrame:
    return _split(
        curated, F.col("time_occ"), F.col("premis_desc"), premise,
        extra=(F.year("date_rptd").alias("year"),),
    ).select("year", "day_split", "crime_total")


def day_parts_by_premise(curated: DataFrame) -> DataFrame:
    """Day-part split for every premise text as found (NULL is its own premise)."""
    return curated.groupBy(
        "premis_desc", day_part("time_occ").alias("day_split")
    ).agg(F.count(F.lit(1)).alias("crime_total"))


def premise_day_parts_normalised(curated: DataFrame, premise: str = STREET) -> DataFrame:
    """Day-part split of rows whose premise, trimmed and upper-cased, is ``premise``.

    Counts the near misses ('street', 'Street', 'STREET ') that the exact
    street report leaves out; busiest first.
    """
    return _split(
        curated, F.col("time_occ"), F.upper(F.trim(F.col("premis_desc"))), premise
    ).orderBy(F.col("crime_total").desc(), F.col("day_split"))


def hour_of(c: str = "time_occ"):
    """Hour 0-23 of an ``HHmm`` text (unpadded forms such as ``930`` allowed), else NULL."""
    padded = F.lpad(F.col(c), 4, "0")
    hour, minute = padded.substr(1, 2).cast("int"), padded.substr(3, 2).cast("int")
    return F.when(F.col(c).rlike(r"^[0-9]{1,4}$") & (hour <= 23) & (minute <= 59), hour)


def weekday_hour_profile(curated: DataFrame) -> DataFrame:
    """Rows per (ISO weekday of the occurrence date, 1 = Monday, hour of occurrence).

    Unreadable dates and times form NULL groups.
    """
    return curated.groupBy(
        (F.weekday("date_occ") + 1).alias("weekday"), hour_of("time_occ").alias("hour")
    ).agg(F.count(F.lit(1)).alias("reports"))
