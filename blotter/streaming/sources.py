"""Report extracts as a stream of files.

New extract files land in a folder (or match a glob) and are picked up in
arrival order (file modification time), up to ``max_files`` per micro-batch,
however old their dates are. The
schema is fixed, the 28 text columns, so a file never changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import RAW_REPORT_SCHEMA
from blotter.sources.csv import READ_OPTIONS

# Files a micro-batch takes at most.
MAX_FILES = 1_000


def report_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files: int = MAX_FILES
) -> DataFrame:
    """Streaming DataFrame of raw extract rows from the files at ``source``.

    ``fmt`` is ``parquet`` (columns matched by name) or ``csv`` (header
    files, fields matched by position).
    """
    reader = (
        spark.readStream.schema(RAW_REPORT_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        # Spark's default skips files dated a week before the newest one seen.
        .option("maxFileAge", "36500d")
    )
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).csv(source)
    if fmt == "parquet":
        return reader.parquet(source)
    raise ValueError(f"unsupported stream format {fmt!r}")


def stored_extracts_glob(folder: str) -> str:
    """Glob matching both stored extract files of a table folder."""
    return f"{folder.rstrip('/')}/reports_{{early,late}}.parquet"
