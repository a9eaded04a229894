"""Reading the stored tables of a deployment.

A deployment keeps one Parquet dataset per table in a folder:
``<folder>/<table>.parquet`` (a file or a directory of part files). The
report extracts are ``reports_early`` and ``reports_late``; the dimensions
are ``revgeo`` (point to ZIP), ``zip_income`` and ``stations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EARLY = "reports_early"
LATE = "reports_late"
EXTRACTS: tuple[str, ...] = (EARLY, LATE)
REVGEO = "revgeo"
ZIP_INCOME = "zip_income"
STATIONS = "stations"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, read lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def read_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The early and late report extracts, as stored (all text)."""
    return read_table(spark, folder, EARLY), read_table(spark, folder, LATE)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATIONS)


def read_revgeo(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVGEO)


def read_zip_income(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZIP_INCOME)
