"""The lasting curated table, what is answered from it, and forecasts, on made-up rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from blotter.plans import storage
from blotter.plans.forecast import monthly_forecast_by_area
from blotter.plans.yearly import report_set
from blotter.sources.tables import read_revgeo, read_stations, read_zip_income
from blotter.plans.curate import curated_reports
from conftest import rows_of, same_rows


def test_yearly_answers_read_one_year(spark, small, scratch):
    storage.write_by_report_year(spark, curated_reports(spark, small), f"{scratch}/table")
    reports = storage.read_by_report_year(spark, f"{scratch}/table", 2015)
    answers = report_set(reports, *(f(spark, small) for f in (read_revgeo, read_zip_income, read_stations)), 2015)
    text = answers._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scans = text.count("PartitionFilters: [isnotnull(report_year")
    assert scans and scans == text.count("/table]")


def test_forecasts_beat_last_year_and_do_not_look_ahead(spark, odd):
    cur = curated_reports(spark, odd)
    got = monthly_forecast_by_area(cur)
    rows = rows_of(got)
    assert len(rows) == 24 * len({r[0] for r in rows}) and min(r[4] for r in rows) >= 0
    known = {(a, y, m): n for a, y, m, n, _ in rows if n is not None}
    assert 2 * len(known) == len(rows)
    last = max((y, m) for _, y, m in known)
    before = {(r[0], r[1] + 1, r[2]): r[3] for r in rows_of(
        cur.groupBy(F.col("area").cast("int"), F.year("date_rptd"), F.month("date_rptd")).count()) if r[1]}
    missed = sum(abs(r[4] - r[3]) for r in rows if r[3] is not None)
    assert missed <= sum(abs(n - before.get(k, 0)) for k, n in known.items())

    # Twice as many rows in the last month must leave the backtest as it was.
    latest = cur.filter((F.year("date_rptd") == last[0]) & (F.month("date_rptd") == last[1]))
    changed = monthly_forecast_by_area(cur.unionByName(latest))
    keys = ("area", "year", "month", "forecast")
    assert same_rows(rows_of(changed.filter("actual IS NOT NULL").select(*keys)),
                     rows_of(got.filter("actual IS NOT NULL").select(*keys)))
