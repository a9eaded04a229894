"""Equivalent formulations agree, invariants hold, and plans take the intended shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators.joins import JOIN_STRATEGIES
from blotter.plans import dayparts, distance, months
from blotter.operators.sites import nearest_stations
from blotter.plans.curate import curated_reports, firearm_points
from blotter.sources.tables import read_stations
from conftest import rows_of, same_rows

EXPECTED_JOIN = {
    "broadcast": "BroadcastHashJoin",
    "merge": "SortMergeJoin",
    "shuffle_hash": "ShuffledHashJoin",
    "shuffle_replicate_nl": "CartesianProduct",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_months_dataframe_equals_sql(spark, small):
    cur = curated_reports(spark, small)
    assert rows_of(months.top_months(cur)) == rows_of(months.top_months_sql(spark, cur))


def test_top_months_ordering_and_ties(spark, odd):
    got = rows_of(months.top_months(curated_reports(spark, odd)))
    assert got == sorted(got, key=lambda r: (r[0], r[3]))
    by_year = {}
    for year, month, total, rank in got:
        by_year.setdefault(year, []).append((total, month, rank))
    for entries in by_year.values():
        assert [e[2] for e in entries] == list(range(1, len(entries) + 1))
        assert entries == sorted(entries, key=lambda e: (-e[0], -e[1]))


def test_positional_day_parts_equal_named(spark, small):
    cur = curated_reports(spark, small)
    named = rows_of(dayparts.street_day_parts(cur))
    renamed = cur.toDF(*[f"c{i}" for i in range(len(cur.columns))])
    assert rows_of(dayparts.street_day_parts_positional(renamed)) == named
    assert named == sorted(named, key=lambda r: -r[1])


@pytest.mark.parametrize("strategy", list(JOIN_STRATEGIES))
def test_station_strategies_agree_and_plan_their_join(spark, small, strategy):
    cur, st = curated_reports(spark, small), read_stations(spark, small)
    base = rows_of(distance.assigned_distance_strategy(cur, st, None))
    df = distance.assigned_distance_strategy(cur, st, strategy)
    assert same_rows(rows_of(df), base)
    assert EXPECTED_JOIN[strategy] in plan_text(df)


def test_nearest_equals_brute_force_over_all_pairs(spark, odd):
    cur, st = curated_reports(spark, odd), read_stations(spark, odd)
    pairs = distance.station_pairs(cur, st)
    assert pairs.count() == distance.firearm_points(cur).count() * st.count()
    per_number_min = pairs.groupBy("dr_no").agg(F.min("distance_km").alias("m"))
    brute = pairs.join(per_number_min, "dr_no").filter(F.col("distance_km") == F.col("m")).drop("m")
    assert same_rows(rows_of(distance.nearest_station_per_report(cur, st)), rows_of(brute))


def test_nearest_never_farther_than_assigned_and_totals_agree(spark, small):
    cur, st = curated_reports(spark, small), read_stations(spark, small)
    gaps = rows_of(distance.nearest_vs_assigned_by_division(cur, st))
    assert all(g[3] >= 0 for g in gaps)
    by_year = rows_of(distance.assigned_distance(cur, st, "year"))
    by_div = rows_of(distance.assigned_distance(cur, st, "division"))
    assert sum(r[2] for r in by_year) == sum(r[2] for r in by_div) == sum(g[1] for g in gaps)
    near_year = rows_of(distance.nearest_distance(cur, st, "year"))
    near_div = rows_of(distance.nearest_distance(cur, st, "division"))
    assert sum(r[2] for r in near_year) == sum(r[2] for r in near_div)


def test_nearest_search_plans_no_join_or_row_shuffle(spark, small):
    cur, st = curated_reports(spark, small), read_stations(spark, small)
    text = plan_text(nearest_stations(firearm_points(cur), st))
    assert "Join" not in text and "Exchange" not in text.split("Subquery")[0]
    # All pairs need a join, but the reports stay where they are.
    text = plan_text(distance.station_pairs(cur, st))
    assert "Exchange" not in text.replace("BroadcastExchange", "")
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_default_reports_evaluate_no_python(spark, small):
    cur, st = curated_reports(spark, small), read_stations(spark, small)
    for df in (months.top_months(cur), distance.assigned_distance(cur, st, "year"),
               distance.nearest_distance(cur, st, "year")):
        text = plan_text(df)
        assert "EvalPython" not in text


def test_firearm_filter_reaches_the_scan(spark, small):
    df = distance.assigned_pairs(curated_reports(spark, small), read_stations(spark, small))
    text = plan_text(df)
    assert "StringStartsWith(weapon_used_cd,1)" in text
    schemas = [part.split("]")[0] for part in text.split("ReadSchema: ")[1:]]
    assert schemas and all("mocodes" not in s and "crm_cd_desc" not in s for s in schemas)


def test_grid_search_equals_array_search_on_reports(spark, odd):
    cur, st = curated_reports(spark, odd), read_stations(spark, odd)
    shipped = rows_of(distance.nearest_pairs(cur, st))
    gridded = rows_of(distance.nearest_pairs(cur, st, max_sites=0))
    assert shipped and same_rows(gridded, shipped)
    per_row = rows_of(distance.nearest_distance_by_year_per_row(cur, st))
    assert same_rows(rows_of(distance.nearest_distance_by_year_per_row(cur, st, max_sites=0)), per_row)
    versus = rows_of(distance.nearest_vs_assigned_by_division(cur, st))
    assert same_rows(rows_of(distance.nearest_vs_assigned_by_division(cur, st, max_sites=0)), versus)


def test_grid_search_on_sparse_made_up_stations(spark):
    import random

    from blotter.operators.sites import nearest_by_grid, nearest_stations

    rng = random.Random(3)
    # Made-up stations scattered over a wide region, with two at one point,
    # and made-up points both inside and far outside the stations' region.
    sites = [(str(i), f"D{i}", str(i), str(rng.uniform(-122, -110)), str(rng.uniform(30, 40)))
             for i in range(1, 41)]
    sites.append(("41", "D41", "41", sites[0][3], sites[0][4]))
    st = spark.createDataFrame(sites, "fid string, division string, prec string, x string, y string")
    pts = [(f"p{i}", rng.uniform(25, 45), rng.uniform(-130, -100)) for i in range(300)]
    pts += [("same", float(sites[0][4]), float(sites[0][3])), ("far", 60.0, -60.0)]
    facts = spark.createDataFrame(pts, "dr_no string, lat double, lon double")
    assert same_rows(rows_of(nearest_by_grid(facts, st, cell_deg=0.1)), rows_of(nearest_stations(facts, st)))


def test_station_search_is_not_copied_into_filters_or_lambdas(spark, small):
    from blotter.operators.sites import with_nearest

    cur, st = curated_reports(spark, small), read_stations(spark, small)
    text = plan_text(distance.nearest_distance(cur, st, "year"))
    filters = [line for line in text.split("\n") if "Filter" in line]
    assert not [f for f in filters if "transform(" in f or "Subquery" in f]
    facts = distance.firearm_points(cur).select("dr_no", "lat", "lon")
    optimized = with_nearest(facts, st)._jdf.queryExecution().optimizedPlan().toString()
    # The chord bound and the best distance are read as columns inside the lambdas.
    assert "c2 <= _bound#" in optimized and "distance_km = near_km#" in optimized
