"""Streaming reports survive stops and restarts and end equal to the batch reports."""

from __future__ import annotations

import os

import duckdb
import pytest

from blotter.operators.sites import nearest_stations
from blotter.plans import dayparts, distance, months
from blotter.plans.curate import curated_reports
from blotter.sources.tables import read_stations
from blotter.streaming import reports as live
from blotter.streaming.sinks import all_batches, latest_batch, write_batch_once
from conftest import rows_of, same_rows


def land(src_folder: str, table: str, landing: str, name: str, fmt: str = "parquet") -> None:
    """Copy one stored extract into the landing folder as a single new file."""
    path = os.path.join(landing, f"{name}.{fmt}")
    opts = "(FORMAT PARQUET)" if fmt == "parquet" else "(FORMAT CSV, HEADER)"
    duckdb.execute(f"COPY (SELECT * FROM '{src_folder}/{table}.parquet') TO '{path}' {opts}")


def run(query_or_list):
    qs = query_or_list if isinstance(query_or_list, list) else [query_or_list]
    for q in qs:
        q.awaitTermination()


@pytest.fixture
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def test_counts_resume_after_restart(spark, small, scratch, landing):
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    land(small, "reports_early", landing, "part-1")
    run(live.start_monthly_counts(spark, landing, out, cp))
    first = rows_of(live.read_monthly_counts(spark, out))
    land(small, "reports_late", landing, "part-2")
    run(live.start_monthly_counts(spark, landing, out, cp))  # restart on the same checkpoint
    run(live.start_monthly_counts(spark, landing, out, cp))  # nothing new: nothing changes
    final = rows_of(live.read_monthly_counts(spark, out))
    assert sum(r[2] for r in final) > sum(r[2] for r in first)
    assert same_rows(final, rows_of(months.monthly_counts(curated_reports(spark, small))))


def test_top_months_and_day_parts_after_restart(spark, small, scratch, landing):
    land(small, "reports_early", landing, "part-1")
    top, parts = os.path.join(scratch, "top"), os.path.join(scratch, "parts")
    run(live.start_top_months(spark, landing, top, os.path.join(scratch, "cp1")))
    run(live.start_street_day_parts(spark, landing, parts, os.path.join(scratch, "cp2")))
    land(small, "reports_late", landing, "part-2")
    run(live.start_top_months(spark, landing, top, os.path.join(scratch, "cp1")))
    run(live.start_street_day_parts(spark, landing, parts, os.path.join(scratch, "cp2")))
    cur = curated_reports(spark, small)
    assert rows_of(live.read_top_months(spark, top)) == rows_of(months.top_months(cur))
    assert rows_of(live.read_street_day_parts(spark, parts)) == rows_of(dayparts.street_day_parts(cur))


def test_ingest_and_enrichment_exactly_once_across_restarts(spark, small, scratch, landing):
    st = read_stations(spark, small)
    table, rows, sums, near = (os.path.join(scratch, x) for x in ("table", "rows", "sums", "near"))
    cps = {k: os.path.join(scratch, f"cp-{k}") for k in ("ingest", "dist", "near")}

    def all_three():
        run(live.start_ingest(spark, landing, table, cps["ingest"]))
        run(live.start_assigned_distance(spark, landing, st, rows, sums, cps["dist"]))
        run(live.start_nearest_station_rows(spark, landing, st, near, cps["near"]))

    land(small, "reports_early", landing, "part-1")
    all_three()
    land(small, "reports_late", landing, "part-2")
    all_three()  # restarted queries pick up only the new file
    all_three()  # nothing new arrived: no row is added
    cur = curated_reports(spark, small)
    assert same_rows(rows_of(live.read_ingested(spark, table)), rows_of(cur))
    assert same_rows(rows_of(live.read_assigned_distance(spark, sums)),
                     rows_of(distance.assigned_distance(cur, st, "year")))
    assert spark.read.parquet(rows).count() == distance.assigned_pairs(cur, st).count()
    expected = nearest_stations(distance.firearm_points(cur).select("dr_no", "lat", "lon"), st)
    assert same_rows(rows_of(live.read_nearest_station_rows(spark, near)), rows_of(expected))


def test_csv_landing_files_read_by_position(spark, small, scratch, landing):
    land(small, "reports_early", landing, "part-1", fmt="csv")
    land(small, "reports_late", landing, "part-2", fmt="csv")
    out = os.path.join(scratch, "out")
    run(live.start_monthly_counts(spark, landing, out, os.path.join(scratch, "cp"), fmt="csv"))
    assert same_rows(rows_of(live.read_monthly_counts(spark, out)),
                     rows_of(months.monthly_counts(curated_reports(spark, small))))


def test_files_with_old_dates_count(spark, small, scratch, landing):
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    land(small, "reports_early", landing, "part-1")
    run(live.start_monthly_counts(spark, landing, out, cp))
    land(small, "reports_late", landing, "part-2")
    os.utime(os.path.join(landing, "part-2.parquet"), (10**9, 10**9))  # as a copy that keeps dates has it
    run(live.start_monthly_counts(spark, landing, out, cp))
    expected = months.monthly_counts(curated_reports(spark, small))
    assert same_rows(rows_of(live.read_monthly_counts(spark, out)), rows_of(expected))


def test_a_half_written_batch_is_replayed_once(spark, scratch):
    out = os.path.join(scratch, "out")
    batch = spark.range(10)
    # An attempt that stopped while its files were being published: no marker.
    batch.write.parquet(os.path.join(out, "batch=0", "attempt=lost"))
    os.remove(os.path.join(out, "batch=0", "attempt=lost", "_SUCCESS"))
    for _ in range(2):
        write_batch_once(batch, out, 0)
    write_batch_once(spark.range(3), out, 1)
    assert all_batches(spark, out).count() == 13
    assert latest_batch(spark, out).count() == 3
