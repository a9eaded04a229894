"""Writing curated tables: ingest, year partitions, CSV exchange, quarantine.

Writers take the target folder from the caller and default to refusing an
existing folder; ``mode="overwrite"`` replaces earlier output when the caller
owns the folder. Each function returns the written table read back, lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.digests import row_digest
from blotter.schema import REPORT_COLUMNS
from blotter.sources.csv import read_csv, write_csv

YEAR_PARTITION = "report_year"

_TYPES = {"date_rptd": "date", "date_occ": "date", "vict_age": "int", "lat": "double", "lon": "double"}
CURATED_BY_YEAR = ", ".join([*(f"{c} {_TYPES.get(c, 'string')}" for c in REPORT_COLUMNS), f"{YEAR_PARTITION} int"])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: str | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def ingest_reports(spark: SparkSession, curated: DataFrame, path: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Write the curated table as Parquet at ``path`` and return it read back.

    Files are of even size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    of shuffled rows each), however many tasks read the extracts.
    """
    write_table(curated.select(*REPORT_COLUMNS).hint("rebalance"), path, mode)
    return spark.read.parquet(path)


def write_by_report_year(spark: SparkSession, curated: DataFrame, path: str,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the curated table partitioned by report year and return it read back.

    Rows with an unreadable report date go to the NULL-year partition
    (``report_year=__HIVE_DEFAULT_PARTITION__``). A yearly report that
    filters on ``report_year`` then reads only that folder. Rows are shuffled
    by year and a large year is split into parts of even size, so the number of
    files follows from the size of the years and not from the number of tasks.
    """
    tagged = curated.select(*REPORT_COLUMNS).withColumn(YEAR_PARTITION, F.year("date_rptd"))
    write_table(tagged.hint("rebalance", YEAR_PARTITION), path, mode, partition_by=YEAR_PARTITION)
    return read_by_report_year(spark, path)


def read_by_report_year(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """The table of :func:`write_by_report_year`; with ``year``, only that year's partition."""
    table = spark.read.schema(CURATED_BY_YEAR).parquet(path)
    return table if year is None else table.filter(F.col(YEAR_PARTITION) == F.lit(year))


def missing_rows(table: DataFrame, delivered: DataFrame) -> DataFrame:
    """Curated rows of ``delivered`` beyond the copies ``table`` already holds.

    ``table`` is partitioned by report year, and only the years that
    ``delivered`` touches are read. Equal rows are equal in every column, NULL
    equal to NULL; a row held m times and delivered n times is missing
    max(n - m, 0) times. The rows held are shuffled as digests alone.
    """
    # Adding 0.0 makes a negative zero equal to zero.
    values = [F.col(c) + F.lit(0.0) if c in ("lat", "lon") else F.col(c) for c in REPORT_COLUMNS]
    digest = row_digest(*values).alias("_row")
    # A four-digit year at most each, so the list stays short.
    years = [r[0] for r in delivered.select(F.year("date_rptd")).distinct().collect()]
    touched = F.col(YEAR_PARTITION).isin([y for y in years if y is not None])
    if None in years:
        touched = touched | F.col(YEAR_PARTITION).isNull()
    held = table.filter(touched).groupBy(digest).agg(F.count(F.lit(1)).alias("_held"))
    rows = delivered.select(*REPORT_COLUMNS, digest).groupBy(*REPORT_COLUMNS, "_row").agg(F.count(F.lit(1)).alias("_sent"))
    more = F.col("_sent") - F.coalesce(F.col("_held"), F.lit(0))
    counted = rows.join(held, "_row", "left").withColumn("_more", more).filter("_more > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_more")))).select(*REPORT_COLUMNS)


def merge_delivery(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """Append to the table at ``path`` the delivered rows that it lacks; rows per report year.

    Columns report_year, rows_before, rows_added, rows_after. Merging the same
    delivery again, also after a run that stopped half-way, adds only what is
    still missing.
    """
    table = read_by_report_year(spark, path)
    # A few rows, kept from before the table grows.
    before = rows_per_report_year(table).checkpoint()
    after = rows_per_report_year(write_by_report_year(spark, missing_rows(table, delivered), path, mode="append"))
    none = F.lit(0).cast("long")
    both = before.select(YEAR_PARTITION, F.col("rows").alias("before"), none.alias("after")).unionByName(
        after.select(YEAR_PARTITION, none.alias("before"), F.col("rows").alias("after"))
    )
    return both.groupBy(YEAR_PARTITION).agg(
        F.sum("before").alias("rows_before"),
        (F.sum("after") - F.sum("before")).alias("rows_added"),
        F.sum("after").alias("rows_after"),
    )


def rows_per_report_year(by_year: DataFrame) -> DataFrame:
    return by_year.groupBy(YEAR_PARTITION).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col(YEAR_PARTITION).cast("int").alias(YEAR_PARTITION), "rows"
    )


def csv_roundtrip(spark: SparkSession, curated: DataFrame, path: str,
                  mode: str = "errorifexists") -> DataFrame:
    """Write the curated table as header CSV at ``path`` and read the folder back as text.

    Values lose leading and trailing white space on the way; empty text and
    NULL both come back NULL. Commas, quotes and inner runs of spaces survive.
    """
    write_csv(curated.select(*REPORT_COLUMNS), path, mode)
    return read_csv(spark, path)


def quarantine(spark: SparkSession, failures: DataFrame, path: str,
               mode: str = "errorifexists") -> DataFrame:
    """Write failing fields to a quarantine table at ``path``; return it read back."""
    write_table(failures, path, mode)
    return spark.read.parquet(path)
