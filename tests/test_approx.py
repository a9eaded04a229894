"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.jobs import approx as jobs
from blotter.operators.frequent import frequent_items
from blotter.plans import approx, distance
from blotter.plans.curate import curated_reports
from blotter.functions.predicates import valid_point
from blotter.sources.tables import read_stations
from conftest import rows_of


def test_distinct_reports_within_five_percent(spark, odd):
    cur = curated_reports(spark, odd)
    est = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(approx.approx_distinct_reports_by_month(cur))}
    exact = cur.groupBy(F.year("date_rptd"), F.month("date_rptd")).agg(
        F.count(F.lit(1)), F.count_distinct("dr_no")).collect()
    assert len(est) == len(exact)
    for y, m, rows, distinct in exact:
        e_rows, e_distinct = est[(y, m)]
        assert e_rows == rows
        assert abs(e_distinct - distinct) <= 0.05 * distinct
        assert e_distinct <= 1.05 * rows


def test_quantiles_are_data_values_near_the_exact_rank(spark, small):
    cur, st = curated_reports(spark, small), read_stations(spark, small)
    pairs = distance.assigned_pairs(cur, st)
    by_div = {}
    for div, d in pairs.select("division", "distance_km").collect():
        by_div.setdefault(div, []).append(d)
    for div, total, median, p90 in rows_of(distance.distance_quantiles_by_division(cur, st)):
        values = sorted(by_div[div])
        n = len(values)
        assert total == n
        for q, got in ((0.5, median), (0.9, p90)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_busiest_points_bounds(spark, odd):
    cur = curated_reports(spark, odd)
    located = cur.filter(valid_point("lat", "lon"))
    n = located.count()
    exact = {(r[0], r[1]): r[2] for r in located.groupBy("lat", "lon").count().collect()}
    got = {(r[0], r[1]): r[2] for r in rows_of(approx.approx_busiest_points(cur))}
    for point, count in exact.items():
        if count >= 0.005 * n:
            assert point in got
        if count < 0.0025 * n:
            assert point not in got
    for point, est in got.items():
        assert abs(est - exact[point]) <= 0.001 * n


def test_frequent_items_under_pruning_pressure(spark):
    # Skewed keys over many partitions: key 0 holds a third of the rows, keys
    # 1..9 hold 1 % each and 60,000 others are unique.
    n = 200_000
    ids = spark.range(n, numPartitions=16)
    key = (
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 100 < 10, (F.col("id") % 10))
        .otherwise(F.col("id") + 1000)
    )
    df = ids.select(key.alias("k"))
    exact = {r[0]: r[1] for r in df.groupBy("k").count().collect()}
    got = {r[0]: r[1] for r in frequent_items(df, ["k"], support=0.005, error=0.001).collect()}
    for k, c in exact.items():
        if c >= 0.005 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.003 * n:
            assert k not in got


def test_spans_are_answered_from_stored_summaries(spark, odd, scratch):
    reports = curated_reports(spark, odd)
    found = jobs.distinct_reports_over_spans(spark, odd, f"{scratch}/summaries").collect()
    rows = reports.selectExpr("cast(area as int) as area", "trunc(date_rptd, 'month') as month", "dr_no").dropna(subset=["area", "month"])
    numbers = [tuple(r) for r in rows.distinct().collect()]
    months = sorted({m for _, m, _ in numbers})
    span = {(r.from_month, r.to_month) for r in found}
    assert min(a for a, _ in span) == months[0] and max(b for _, b in span) == months[-1]
    assert all((b.year - a.year) * 12 + b.month - a.month == 11 for a, b in span)
    first, last = months[0], months[-1]
    assert len(span) == (last.year - first.year) * 12 + last.month - first.month - 10
    for r in found[::17]:
        exact = len({n for area, m, n in numbers if r.from_month <= m <= r.to_month and r.area in (None, area)})
        assert abs(r.distinct_reports - exact) <= max(1, 0.05 * exact)
    chosen = approx.distinct_reports_over_spans(spark.read.parquet(f"{scratch}/summaries"), [(first, first), (first, last)])
    whole = {r.to_month: r.distinct_reports for r in chosen.where("area is null").collect()}
    assert abs(whole[last] - len({n for *_, n in numbers})) <= 0.05 * whole[last] and set(whole) == {first, last}
    assert approx.distinct_reports_over_spans(spark.read.parquet(f"{scratch}/summaries").limit(0)).count() == 0
