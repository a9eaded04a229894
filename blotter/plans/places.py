"""The curated reports laid out by place, for maps that show a small part of the city.

Rows are sorted along a curve that visits near points one after another, so
each file covers a small patch. What each file covers is written beside them,
and a map reads only the files that can hold rows of its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import REPORT_COLUMNS

FILE_ROWS = 1_000_000

#: Shift and mask of each step that puts a zero between neighbouring bits.
SPREAD_STEPS = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def _spread(value: Column) -> Column:
    for shift, mask in SPREAD_STEPS:
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def place_on_curve(lat: Column, lon: Column) -> Column:
    """A number that is similar for near points: the bits of latitude and longitude in turn.

    NULL without a latitude or longitude, or where one is out of range.
    """
    def scaled(value: Column, limit: int) -> Column:
        return F.when(F.abs(value) <= limit, F.floor((value + limit) / (2 * limit) * (2**31 - 1)))

    return F.shiftleft(_spread(scaled(lat, 90)), 1).bitwiseOR(_spread(scaled(lon, 180)))


def write_by_place(curated: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS) -> None:
    """Write every curated row below ``path``, near points together, with what each file covers.

    Rows without a point are kept apart from the others. A file holds at most
    ``file_rows`` rows. Rows of one busy point may fill several files.
    """
    spark = curated.sparkSession
    keys = {"_place": place_on_curve(F.col("lat"), F.col("lon")), "_row": F.xxhash64("dr_no", "date_occ", "time_occ")}
    ordered = curated.select(*REPORT_COLUMNS).withColumns(keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.drop(*keys).write.mode(mode).option("maxRecordsPerFile", file_rows).parquet(f"{path}/reports")
    written = spark.read.parquet(f"{path}/reports")
    covered = [f(c).alias(f"{c}_{name}") for c in ("lat", "lon") for name, f in (("from", F.min), ("to", F.max))]
    files = written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *covered)
    files.write.mode(mode).parquet(f"{path}/files")


def files_in_window(spark: SparkSession, path: str, lat: tuple[float, float], lon: tuple[float, float]) -> list[str]:
    """The files of the table at ``path`` that can hold rows of the window."""
    files = spark.read.parquet(f"{path}/files")
    for name, (low, high) in {"lat": lat, "lon": lon}.items():
        files = files.filter((F.col(f"{name}_from") <= high) & (F.col(f"{name}_to") >= low))
    return [f"{path}/reports/{row.file}" for row in files.select("file").collect()]


def reports_in_map_window(spark: SparkSession, path: str, lat: tuple[float, float], lon: tuple[float, float]) -> DataFrame:
    """Reports of the table at ``path`` within the window, its bounds included."""
    files = files_in_window(spark, path, lat, lon)
    # The table's schema is that of any of its files; without a file in the window no row is read.
    table = spark.read.parquet(*files) if files else spark.read.parquet(f"{path}/reports").limit(0)
    found = table.filter(F.col("lat").between(*lat) & F.col("lon").between(*lon))
    return found.select("dr_no", "date_rptd", "crm_cd", "crm_cd_desc", "lat", "lon")
