"""Approximate reports for quick checks at scale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import signed_int
from blotter.functions.predicates import valid_point
from blotter.operators.frequent import frequent_items

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Bits of the buckets in a stored summary: estimates are off by 0.8 % (standard deviation).
SUMMARY_BITS = 14
# Months of a span, unless the caller names spans.
SPAN_MONTHS = 12
# Hot spots: points holding at least HOT_SUPPORT of all located rows; each
# estimate exceeds the exact count by at most HOT_ERROR of them.
HOT_SUPPORT = 0.005
HOT_ERROR = 0.001


def approx_distinct_reports_by_month(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct report numbers per (year, month)."""
    d = F.col("date_rptd")
    return curated.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("dr_no", rsd).alias("distinct_reports"),
    )


def approx_busiest_points(
    curated: DataFrame, support: float = HOT_SUPPORT, error: float = HOT_ERROR
) -> DataFrame:
    """Points with about ``support`` or more of all located rows, with estimated counts."""
    located = curated.filter(valid_point("lat", "lon")).select("lat", "lon")
    return frequent_items(located, ["lat", "lon"], support, error, "reports")


def month_summaries(curated: DataFrame) -> DataFrame:
    """One small summary of the report numbers per area and month: area, month (its first day), summary.

    Summaries of any areas and months can be merged, so they stand in for the
    reports. A new month adds its own and leaves the others as they are.
    """
    rows = curated.select(signed_int("area").alias("area"), F.trunc("date_rptd", "month").alias("month"), "dr_no")
    known = rows.filter("area is not null and month is not null")
    return known.groupBy("area", "month").agg(F.hll_sketch_agg("dr_no", F.lit(SUMMARY_BITS)).alias("summary"))


def distinct_reports_over_spans(summaries: DataFrame, spans: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Estimated distinct report numbers of each area, and of all (NULL area), over spans of months.

    A span is the first day of its first and of its last month. By default
    every ``SPAN_MONTHS`` successive months between the first and the last
    summary are one, or all months if there are fewer.
    """
    if spans is None:
        first, last = F.min("month"), F.max("month")
        start = F.add_months(last, 1 - SPAN_MONTHS)
        starts = F.sequence(first, F.greatest(first, start), F.expr("interval 1 month"))
        found = summaries.agg(starts.alias("starts"), last.alias("last")).select(F.explode("starts").alias("from_month"), "last")
        listed = found.select("from_month", F.least(F.add_months("from_month", SPAN_MONTHS - 1), F.col("last")).alias("to_month"))
    else:
        listed = summaries.sparkSession.createDataFrame(list(spans), "from_month date, to_month date")
    months = listed.select("*", F.explode(F.sequence("from_month", "to_month", F.expr("interval 1 month"))).alias("month"))
    joined = summaries.join(months, "month")
    merged = joined.groupingSets([["from_month", "to_month", "area"], ["from_month", "to_month"]], "from_month", "to_month", "area")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("distinct_reports")
    return merged.agg(estimate).select("area", "from_month", "to_month", "distinct_reports")
