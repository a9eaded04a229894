"""Header CSV in and out, the exchange format of the original extracts.

Reading never infers a schema: every column comes back as nullable text, as
the extracts are delivered. With Spark's defaults an empty field and ``""``
read as NULL, short rows are padded with NULL and long rows are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer options: ISO dates, and quoting that survives commas and quotes.
# A file with line breaks inside fields is read by one task, so files are kept small.
WRITE_OPTIONS = {"header": "true", "maxRecordsPerFile": "500000", "dateFormat": "yyyy-MM-dd", "escape": '"'}
READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Header CSV file or folder of part files as nullable text columns.

    With ``schema`` (all text, normally) the header row is skipped and fields
    map by position; otherwise names come from the header.
    """
    reader = spark.read.options(**{**READ_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write header CSV part files to a folder.

    ``mode="overwrite"`` replaces earlier output at ``path``; the default
    refuses to touch an existing folder.
    """
    df.write.mode(mode).options(**{**WRITE_OPTIONS, **options}).csv(path)
