"""Approximate reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import approx as plan
from blotter.plans.curate import curated_reports
from blotter.plans.storage import write_table
from blotter.workspace import fresh_folder


def approx_distinct_reports_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct report numbers per (year, month)."""
    return plan.approx_distinct_reports_by_month(curated_reports(spark, folder))


def approx_busiest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points holding at least about 0.5 % of all located reports."""
    return plan.approx_busiest_points(curated_reports(spark, folder))


def distinct_reports_over_spans(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Estimated distinct report numbers per area over every twelve months, from summaries stored at ``path``."""
    path = path or fresh_folder(spark, "month_summaries")
    write_table(plan.month_summaries(curated_reports(spark, folder)), path)
    return plan.distinct_reports_over_spans(spark.read.parquet(path))
