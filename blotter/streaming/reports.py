"""Reports kept current while extract files keep arriving.

Every ``start_*`` function builds a Structured Streaming query over a
:func:`~blotter.streaming.sources.report_stream` and returns it started;
progress (which files were read) and running state (counts, sums) live in
the checkpoint folder, so a stopped query resumes where it left off, and
every input row counts once. Row outputs use Spark's file sink, which commits
each micro-batch exactly once; state outputs write each micro-batch's changes
with :func:`~blotter.streaming.sinks.write_batch_once`.

The matching ``read_*`` function returns the current result from the output
folder as a batch DataFrame.

``trigger`` is ``"available_now"`` (process what has arrived, then stop) or
a processing-time interval such as ``"30 seconds"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.functions.geodesy import geodesic_km
from blotter.functions.labels import day_part
from blotter.operators.sites import assign_stations, nearest_stations
from blotter.plans.curate import curate_reports, firearm_points
from blotter.plans.months import TOP_MONTHS, rank_months
from blotter.schema import REPORT_COLUMNS
from blotter.streaming.sinks import all_batches, latest_batch, latest_values, write_batch_once
from blotter.streaming.sources import MAX_FILES, report_stream

AVAILABLE_NOW = "available_now"


def _trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _curated_stream(spark: SparkSession, source: str, fmt: str, max_files: int) -> DataFrame:
    return curate_reports(report_stream(spark, source, fmt, max_files))


def _state_query(changes: DataFrame, output: str, checkpoint: str, mode: str, trigger: str,
                 transform=None) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(transform(batch) if transform else batch, output, batch_id)

    writer = (
        changes.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return _trigger(writer, trigger).start()


# -- incremental ingest -------------------------------------------------------

def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                 fmt: str = "parquet", max_files: int = MAX_FILES,
                 trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append newly arrived extract rows, curated, to the Parquet table at ``table``."""
    curated = _curated_stream(spark, source, fmt, max_files).select(*REPORT_COLUMNS)
    writer = (
        curated.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table)
    )
    return _trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The curated table as committed by the stream (its metadata log decides)."""
    return spark.read.parquet(table)


# -- running counts -----------------------------------------------------------

def start_monthly_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         fmt: str = "parquet", max_files: int = MAX_FILES,
                         trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running row counts per (year, month); unreadable dates count as (NULL, NULL)."""
    d = F.col("date_rptd")
    counts = (
        _curated_stream(spark, source, fmt, max_files)
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return _state_query(counts, output, checkpoint, "update", trigger)


def read_monthly_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_values(spark, output, ["year", "month"]).select("year", "month", "crime_total")


def start_top_months(spark: SparkSession, source: str, output: str, checkpoint: str,
                     n: int = TOP_MONTHS, fmt: str = "parquet", max_files: int = MAX_FILES,
                     trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running (year, month) counts; after each batch the ranked top n is rewritten."""
    d = F.col("date_rptd")
    counts = (
        _curated_stream(spark, source, fmt, max_files)
        .filter(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )

    def ranked(all_counts: DataFrame) -> DataFrame:
        return rank_months(all_counts, ["year"], n).select("year", "month", "crime_total", "rank")

    return _state_query(counts, output, checkpoint, "complete", trigger, ranked)


def read_top_months(spark: SparkSession, output: str) -> DataFrame:
    return latest_batch(spark, output).select("year", "month", "crime_total", "rank").orderBy("year", "rank")


def start_street_day_parts(spark: SparkSession, source: str, output: str, checkpoint: str,
                           premise: str = "STREET", fmt: str = "parquet", max_files: int = MAX_FILES,
                           trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running day-part counts of rows whose premise equals ``premise`` exactly."""
    counts = (
        _curated_stream(spark, source, fmt, max_files)
        .filter(F.col("premis_desc") == F.lit(premise))
        .groupBy(day_part("time_occ").alias("day_split"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return _state_query(counts, output, checkpoint, "update", trigger)


def read_street_day_parts(spark: SparkSession, output: str) -> DataFrame:
    return latest_values(spark, output, ["day_split"]).orderBy(
        F.col("crime_total").desc(), F.col("day_split")
    )


# -- enrichment ---------------------------------------------------------------

def start_assigned_distance(spark: SparkSession, source: str, stations: DataFrame,
                            rows_table: str, sums_output: str, checkpoint: str,
                            fmt: str = "parquet", max_files: int = MAX_FILES,
                            trigger: str = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two queries over the same arrivals: enriched rows to ``rows_table`` (file
    sink), and running distance sums and counts per year in state."""
    firearms = firearm_points(_curated_stream(spark, source, fmt, max_files)).select(
        "dr_no", "area", "lat", "lon", "year"
    )
    enriched = assign_stations(firearms, stations).withColumn(
        "distance_km", geodesic_km("lat", "lon", "station_lat", "station_lon")
    ).select("dr_no", "year", "lat", "lon", "prec", "division", "distance_km")
    rows_writer = (
        enriched.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/rows").option("path", rows_table)
    )
    sums = enriched.groupBy("year").agg(
        F.sum("distance_km").alias("sum_km"), F.count(F.lit(1)).alias("total_crimes")
    )
    return [
        _trigger(rows_writer, trigger).start(),
        _state_query(sums, sums_output, f"{checkpoint}/sums", "update", trigger),
    ]


def read_assigned_distance(spark: SparkSession, sums_output: str) -> DataFrame:
    sums = latest_values(spark, sums_output, ["year"])
    return sums.select(
        "year", (F.col("sum_km") / F.col("total_crimes")).alias("average_distance"), "total_crimes"
    ).orderBy("year")


def start_nearest_station_rows(spark: SparkSession, source: str, stations: DataFrame,
                               output: str, checkpoint: str, fmt: str = "parquet",
                               max_files: int = MAX_FILES, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Each arriving firearm row tagged with its nearest station(s), appended once."""
    firearms = firearm_points(_curated_stream(spark, source, fmt, max_files)).select("dr_no", "lat", "lon")

    def tag(batch: DataFrame) -> DataFrame:
        return nearest_stations(batch, stations).select(
            "dr_no", "lat", "lon", "prec", "division", "distance_km"
        )

    return _state_query(firearms, output, checkpoint, "append", trigger, tag)


def read_nearest_station_rows(spark: SparkSession, output: str) -> DataFrame:
    return all_batches(spark, output)
