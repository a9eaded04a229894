"""Curated-table writers over a folder of stored tables.

Each job writes to ``path``, where later jobs find the table; with
``mode="overwrite"`` a run replaces what an earlier one left there. Without a
path, a run takes a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs._sql import CURATED, curated_of
from blotter.plans import storage as plan
from blotter.plans.curate import curate_reports, curated_reports
from blotter.schema import REPORT_COLUMNS
from blotter.sources.tables import read_extracts
from blotter.workspace import fresh_folder


def ingest_reports(spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Merge both extracts into the curated Parquet table."""
    return plan.ingest_reports(
        spark, curated_reports(spark, folder), path or fresh_folder(spark, "curated"), mode
    )


def curated_reports_by_year(spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the curated table partitioned by report year; rows per partition."""
    written = plan.write_by_report_year(
        spark, curated_reports(spark, folder), path or fresh_folder(spark, "curated_by_year"), mode
    )
    return plan.rows_per_report_year(written)


def merge_redelivered_reports(spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the early extract as the lasting table, then merge the late one into it."""
    early, late = (curate_reports(extract) for extract in read_extracts(spark, folder))
    path = path or fresh_folder(spark, "lasting")
    plan.write_by_report_year(spark, early, path, mode)
    return plan.merge_delivery(spark, late, path)


def csv_roundtrip_reports(spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the curated table as header CSV and read it back as text."""
    return plan.csv_roundtrip(
        spark, curated_reports(spark, folder), path or fresh_folder(spark, "curated_csv"), mode
    )


INGEST_REPORTS_SQL = f"SELECT * FROM {CURATED}"

CURATED_REPORTS_BY_YEAR_SQL = f"""
SELECT CAST(year(date_rptd) AS INTEGER) AS report_year, count(*) AS rows FROM {CURATED} GROUP BY 1
"""

# Each different row counts as often as the extract that repeats it most.
MERGE_REDELIVERED_REPORTS_SQL = f"""
SELECT CAST(year(date_rptd) AS INTEGER) AS report_year, CAST(sum(held) AS BIGINT) AS rows_before,
       CAST(sum(greatest(sent - held, 0)) AS BIGINT) AS rows_added, CAST(sum(greatest(sent, held)) AS BIGINT) AS rows_after
FROM (SELECT {', '.join(REPORT_COLUMNS)}, count(*) FILTER (WHERE early) AS held, count(*) FILTER (WHERE NOT early) AS sent
      FROM (SELECT *, true AS early FROM {curated_of('reports_early')}
            UNION ALL SELECT *, false FROM {curated_of('reports_late')})
      GROUP BY {', '.join(REPORT_COLUMNS)})
GROUP BY 1
"""

# Text as it comes back from CSV: trimmed, and empty text read as NULL.
CSV_ROUNDTRIP_REPORTS_SQL = "SELECT " + ", ".join(
    f"nullif(trim(CAST({c} AS VARCHAR)), '') AS {c}" for c in REPORT_COLUMNS
) + f" FROM {CURATED}"
