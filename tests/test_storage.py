"""Writers, CSV exchange, extract merging and station matching on hand-made rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.sites import (
    SiteTableTooLarge, check_site_count, nearest_stations, with_station_chords,
)
from blotter.plans import storage
from blotter.plans.curate import curated_reports
from blotter.sources.extracts import ExtractLayoutError, union_by_position
from blotter.sources.tables import read_extracts
from blotter.jobs import dayparts
from blotter.jobs import storage as jobs
from blotter.operators.sites import all_station_pairs, assign_stations
from blotter.sources.csv import read_csv, write_csv
from conftest import rows_of, same_rows


def test_overwrite_replaces_and_default_refuses(spark, small, scratch):
    cur = curated_reports(spark, small)
    path = os.path.join(scratch, "curated")
    storage.ingest_reports(spark, cur.limit(10), path)
    with pytest.raises(Exception):
        storage.ingest_reports(spark, cur, path)
    back = storage.ingest_reports(spark, cur, path, mode="overwrite")
    assert back.count() == cur.count()


def test_year_partitions_prune_and_keep_rows(spark, odd, scratch):
    cur = curated_reports(spark, odd)
    table = storage.write_by_report_year(spark, cur, os.path.join(scratch, "by_year"))
    assert same_rows(rows_of(table.drop("report_year")), rows_of(cur))
    nulls = [r for r in rows_of(storage.rows_per_report_year(table)) if r[0] is None]
    assert nulls and nulls[0][1] == cur.filter(F.col("date_rptd").isNull()).count()
    plan = table.filter(F.col("report_year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan


def test_merge_by_position_checks_layout(spark, small):
    early, late = read_extracts(spark, small)
    merged = union_by_position(early, late)
    assert merged.columns == early.columns and merged.count() == early.count() + late.count()
    with pytest.raises(ExtractLayoutError):
        union_by_position(early, late.withColumnRenamed("lat", "LAT"))
    with pytest.raises(ExtractLayoutError):
        union_by_position(early, late.drop("lon"))


def test_station_ties_empty_table_and_size_bound(spark):
    facts = spark.createDataFrame([("a", 35.4, -119.2), ("b", None, -119.2)], "dr_no string, lat double, lon double")
    # Two made-up stations at the same point tie; a third is farther.
    st = spark.createDataFrame(
        [("1", "ONE", "1", "-119.1", "35.5"), ("2", "TWO", "2", "-119.1", "35.5"), ("3", "THREE", "3", "-118.9", "35.6")],
        "fid string, division string, prec string, x string, y string",
    )
    got = rows_of(nearest_stations(facts, st))
    assert sorted(r[3] for r in got) == [1, 2] and all(r[0] == "a" for r in got)
    assert nearest_stations(facts, st.limit(0)).count() == 0
    with pytest.raises(SiteTableTooLarge):
        check_site_count(st, 2)
    with pytest.raises(Exception, match="more than 2 rows"):
        with_station_chords(facts, st, max_sites=2).collect()


def test_line_breaks_survive_csv(spark, scratch):
    rows = [("a", "one\ntwo, \"three\"", None), ("b", "plain", "x")]
    df = spark.createDataFrame(rows, "id string, location string, note string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(rows_of(read_csv(spark, f"{scratch}/csv"))) == sorted(rows)


def test_positional_report_ignores_headers(spark, small, scratch):
    for name in ("reports_early", "reports_late"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.toDF(*[f"field_{name}_{i}" for i in range(28)]).write.parquet(f"{scratch}/{name}.parquet")
    assert rows_of(dayparts.street_day_parts_positional(spark, scratch)) == rows_of(dayparts.street_day_parts(spark, small))


def test_an_area_with_a_plus_sign_has_its_station(spark):
    st = spark.createDataFrame([("ONE", "1", "-119.1", "35.5")], "division string, prec string, x string, y string")
    facts = spark.createDataFrame([("a", "+1"), ("b", "01"), ("c", "1.0"), ("d", None)], "dr_no string, area string")
    assert sorted(r.dr_no for r in assign_stations(facts, st).collect()) == ["a", "b"]


def test_every_station_pairs_whatever_their_number(spark):
    st = spark.range(20_001).selectExpr("'D' AS division", "cast(id AS string) AS prec", "'-119.1' AS x", "'35.5' AS y")
    facts = spark.createDataFrame([("a", 35.4, -119.2)], "dr_no string, lat double, lon double")
    assert all_station_pairs(facts, st).count() == 20_001


def test_a_second_run_replaces_the_first_and_files_follow_size(spark, small, scratch):
    reports = curated_reports(spark, small)
    storage.write_by_report_year(spark, reports.repartition(40), f"{scratch}/table")
    files = storage.read_by_report_year(spark, f"{scratch}/table").select("report_year", F.input_file_name().alias("file")).distinct()
    assert {n for _, n in files.groupBy("report_year").count().collect()} == {1}
    found = [jobs.curated_reports_by_year(spark, small, f"{scratch}/table", "overwrite") for _ in range(2)]
    assert sum(r.rows for r in found[1].collect()) == reports.count()
    jobs.ingest_reports(spark, small, f"{scratch}/curated")
    assert jobs.ingest_reports(spark, small, f"{scratch}/curated", "overwrite").count() == reports.count()
