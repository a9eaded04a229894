"""Distances from firearm incidents to police stations.

*Assigned* distance joins each incident to the station of its own area.
*Nearest* distance measures every station from each incident and keeps the
closest; by default the choice is made per report number (``dr_no``) across
all its rows, so a number filed at two points keeps only its closer rows.

The nearest search maps each row over the (small, size-checked) station array
without joining or shuffling rows; only the per-number minimum needs a
shuffle, and that carries equal (row, station) pairs once, with their count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesy import geodesic_km, vincenty_km
from blotter.functions.parsing import signed_int
from blotter.operators.joins import check_strategy
from blotter.operators.placing import place_sites
from blotter.operators.sites import (
    all_station_pairs as _all_pairs,
    assign_stations,
    MAX_BROADCAST_SITES,
    explode_kept,
    measured,
    nearest_by_grid,
    nearest_distance as station_distance,
    nearest_stations,
    prepare_stations,
    with_nearest,
)
from blotter.plans.curate import firearm_points

BY_YEAR, BY_DIVISION = "year", "division"
QUANTILE_ACCURACY = 10_000


def _mean_distance(pairs: DataFrame, *keys: str) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.avg("distance_km").alias("average_distance"),
        F.count(F.lit(1)).alias("total_crimes"),
    )


def assigned_station_join(curated: DataFrame, stations: DataFrame, strategy: str | None = None) -> DataFrame:
    """Every report joined to its area's station: dr_no, area, prec, division, station point."""
    return assign_stations(curated.select("dr_no", "area"), stations, "area", strategy).select(
        "dr_no", signed_int("area").alias("area"), "prec", "division", "station_lat", "station_lon",
    )


def assigned_pairs(
    curated: DataFrame, stations: DataFrame, strategy: str | None = None, method: str = "closed_form",
) -> DataFrame:
    """Firearm rows with a usable point, their area's station and the distance.

    ``method="vincenty"`` solves the geodesic to convergence instead of the
    closed form (slower: a vectorised Python UDF).
    """
    facts = firearm_points(curated).select("dr_no", "area", "lat", "lon", "year")
    joined = assign_stations(facts, stations, "area", strategy)
    if method == "closed_form":
        dist = geodesic_km("lat", "lon", "station_lat", "station_lon")
    elif method == "vincenty":
        dist = vincenty_km("lat", "lon", "station_lat", "station_lon")
    else:
        raise ValueError(f"unknown distance method {method!r}")
    return joined.withColumn("distance_km", dist)


def assigned_pair_distance(curated: DataFrame, stations: DataFrame, method: str = "closed_form") -> DataFrame:
    return assigned_pairs(curated, stations, method=method).select(
        "dr_no", "lat", "lon", "prec", "division", "distance_km"
    )


def assigned_distance(curated: DataFrame, stations: DataFrame, by: str = BY_YEAR,
                      strategy: str | None = None) -> DataFrame:
    """Mean assigned distance and row count per year (sorted by year) or division
    (busiest first)."""
    pairs = assigned_pairs(curated, stations, strategy)
    if by == BY_YEAR:
        return _mean_distance(pairs, "year").orderBy("year")
    if by == BY_DIVISION:
        return _mean_distance(pairs, "division").orderBy(
            F.col("total_crimes").desc(), F.col("division")
        )
    raise ValueError(f"by must be {BY_YEAR!r} or {BY_DIVISION!r}")


def assigned_distance_by_year_division(curated: DataFrame, stations: DataFrame) -> DataFrame:
    return _mean_distance(assigned_pairs(curated, stations), "year", "division").select(
        "year", "division", "average_distance", "total_crimes"
    )


def assigned_distance_strategy(curated: DataFrame, stations: DataFrame, strategy: str | None) -> DataFrame:
    """Per-year and per-division assigned distance with a chosen station-join strategy.

    Columns grouping ('year' or 'division'), group (its value as text),
    average_distance, total_crimes. The strategy never changes a row; an
    unknown name raises before anything runs.
    """
    check_strategy(strategy)
    both = assigned_pairs(curated, stations, strategy).groupBy("year", "division").agg(
        F.sum("distance_km").alias("km"), F.count("distance_km").alias("measured"), F.count(F.lit(1)).alias("crimes")
    )
    by_year = F.grouping("division") == 1
    return both.groupingSets([["year"], ["division"]], "year", "division").agg(
        F.when(by_year, BY_YEAR).otherwise(BY_DIVISION).alias("grouping"),
        (F.sum("km") / F.sum("measured")).alias("average_distance"),
        F.sum("crimes").alias("total_crimes"),
    ).select(
        "grouping", F.when(F.col("grouping") == BY_YEAR, F.col("year").cast("string")).otherwise(F.col("division")).alias("group"),
        "average_distance", "total_crimes",
    )


def distance_quantiles_by_division(curated: DataFrame, stations: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of assigned distance per division.

    ``percentile_approx`` returns values of the data whose rank is within
    n/accuracy of the exact rank.
    """
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        assigned_pairs(curated, stations)
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("total_crimes"), q.alias("_q"))
        .select("division", "total_crimes",
                F.col("_q")[0].alias("median_km"), F.col("_q")[1].alias("p90_km"))
    )


def station_pairs(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Every firearm row with a usable point paired with every station."""
    facts = firearm_points(curated).select("dr_no", "lat", "lon")
    return _all_pairs(facts, stations).select("dr_no", "prec", "division", "distance_km")


def _row_nearest(curated: DataFrame, stations: DataFrame, keep_chords: bool = False) -> DataFrame:
    """Firearm rows with ``row_km`` (nearest distance) and ``ties`` (stations at it)."""
    facts = firearm_points(curated).select("dr_no", "area", "lat", "lon", "year")
    near = with_nearest(facts, stations, keep_chords=keep_chords)
    return near.withColumnsRenamed({"near_km": "row_km", "near": "ties"})


def nearest_pairs(curated: DataFrame, stations: DataFrame, max_sites: int = MAX_BROADCAST_SITES) -> DataFrame:
    """Per ``dr_no``, the (row, station) pairs at that number's smallest distance, with their ``copies``.

    Ties between stations all stay, a row repeated verbatim keeps one pair per
    copy, and a number filed at two points keeps only its closer rows. Equal
    pairs are counted first, so the window holds one row for each of them.
    """
    facts = firearm_points(curated).select("dr_no", "lat", "lon", "year")
    ties = nearest_stations(facts, stations, max_sites=max_sites)
    counted = ties.groupBy("dr_no", "year", "prec", "division", "distance_km").agg(F.count(F.lit(1)).alias("copies"))
    least = F.min("distance_km").over(Window.partitionBy("dr_no"))
    return counted.withColumn("number_km", least).filter("distance_km = number_km").drop("number_km")


def nearest_station_per_report(curated: DataFrame, stations: DataFrame,
                               max_sites: int = MAX_BROADCAST_SITES) -> DataFrame:
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    pairs = nearest_pairs(curated, stations, max_sites).select("dr_no", "prec", "division", "distance_km", copies)
    return pairs.drop("copy")


def nearest_distance(curated: DataFrame, stations: DataFrame, by: str = BY_YEAR) -> DataFrame:
    """Mean nearest distance and kept pairs per year (by year) or nearest division."""
    if by not in (BY_YEAR, BY_DIVISION):
        raise ValueError(f"by must be {BY_YEAR!r} or {BY_DIVISION!r}")
    means = nearest_pairs(curated, stations).groupBy(by).agg(
        (F.sum(F.col("distance_km") * F.col("copies")) / F.sum("copies")).alias("average_distance"),
        F.sum("copies").alias("total_crimes"),
    )
    return means.orderBy("year") if by == BY_YEAR else means.orderBy(F.col("total_crimes").desc(), F.col("division"))


def nearest_distance_by_year_per_row(curated: DataFrame, stations: DataFrame,
                                     max_sites: int = MAX_BROADCAST_SITES) -> DataFrame:
    """Mean of each row's own nearest distance, per year; rows are not compared."""
    facts = firearm_points(curated).select("lat", "lon", "year")
    return (
        station_distance(facts, stations, max_sites=max_sites)
        .groupBy("year")
        .agg(F.avg("near_km").alias("average_distance"), F.count(F.lit(1)).alias("total_crimes"))
        .orderBy("year")
    )


def nearest_station_changes_by_year(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per report year: firearm rows whose area has a station, and those with only others nearest."""
    facts = firearm_points(curated).select("lat", "lon", "year", signed_int("area").alias("own"))
    precincts = prepare_stations(stations).select(F.col("prec").alias("own")).distinct()
    # One search for each point; its rows are counted beforehand.
    points = facts.join(precincts, "own", "left_semi").groupBy("lat", "lon", "year", "own").agg(F.count(F.lit(1)).alias("rows"))
    own_near = F.max(F.col("prec").eqNullSafe(F.col("own"))).alias("own_near")
    judged = nearest_stations(points, stations).groupBy(*points.columns).agg(own_near)
    counts = judged.groupBy("year").agg(
        F.sum("rows").alias("reports"),
        F.sum(F.when(F.col("own_near"), F.lit(0)).otherwise(F.col("rows"))).alias("elsewhere"),
    )
    return counts.withColumn("share", F.col("elsewhere") / F.col("reports"))


def nearest_vs_assigned_by_division(curated: DataFrame, stations: DataFrame,
                                    max_sites: int = MAX_BROADCAST_SITES) -> DataFrame:
    """Per assigned division: rows, rows whose nearest station is another one, mean gap.

    Assigned and nearest distances come from the same formula, so the gap is
    exactly zero where the assigned station is among the nearest. Station
    tables above ``max_sites`` rows are searched on the grid per distinct point.
    """
    if stations.limit(max_sites + 1).count() > max_sites:
        return _nearest_vs_assigned_on_grid(curated, stations)
    rows = _row_nearest(curated, stations, keep_chords=True).withColumn("_area_no", signed_int("area"))
    own = measured(F.filter(F.col("_chords"), lambda s: s["prec"] == F.col("_area_no")),
                   F.col("lat"), F.col("lon"))
    assigned = explode_kept(rows, own, "_own", "row_km", "ties", "_area_no")
    elsewhere = ~F.exists(F.col("ties"), lambda s: s["prec"] == F.col("_area_no"))
    return assigned.groupBy(F.col("_own.division").alias("division")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(elsewhere, F.lit(1))).alias("elsewhere"),
        F.avg(F.col("_own.distance_km") - F.col("row_km")).alias("mean_gap_km"),
    )


def _nearest_vs_assigned_on_grid(curated: DataFrame, stations: DataFrame) -> DataFrame:
    facts = firearm_points(curated).select("lat", "lon", "area")
    own = assign_stations(facts, stations).withColumn(
        "own_km", geodesic_km("lat", "lon", "station_lat", "station_lon")
    ).select("lat", "lon", "prec", "division", "own_km")
    points = facts.select("lat", "lon").distinct()
    ties = nearest_by_grid(points, stations).select("lat", "lon", F.col("prec").alias("_tie"), "distance_km")
    best = ties.groupBy("lat", "lon").agg(F.min("distance_km").alias("row_km"))
    # One flag per (point, tied station): the left join adds no rows.
    flags = ties.select("lat", "lon", F.col("_tie").alias("prec")).distinct().withColumn("_own_near", F.lit(True))
    marked = own.join(best, ["lat", "lon"]).join(flags, ["lat", "lon", "prec"], "left")
    return marked.groupBy("division").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(~F.coalesce(F.col("_own_near"), F.lit(False)), F.lit(1))).alias("elsewhere"),
        F.avg(F.col("own_km") - F.col("row_km")).alias("mean_gap_km"),
    )


def proposed_station_sites(curated: DataFrame, stations: DataFrame, max_sites: int = MAX_BROADCAST_SITES) -> DataFrame:
    """Where as many stations as there are now would stand nearest to the firearm reports.

    One row per site: site (from 1), lat, lon, reports (rows nearest to it, ties
    to the lower number) and their mean distance. Reports are no farther away
    on average than from the present stations, and moving one site anywhere
    would lower the mean by less than 1 %. With fewer distinct points than
    stations each point is a site. The table may hold ``max_sites`` stations.
    """
    rows = prepare_stations(stations).select("station_lat", "station_lon").limit(max_sites + 1).collect()
    if len(rows) > max_sites:
        raise ValueError(f"more than {max_sites} stations")
    present = np.array([row for row in rows if None not in row], float).reshape(-1, 2)
    # Read many times; a point with thousands of reports is one row.
    points = firearm_points(curated).filter("lat <= 90").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    places = place_sites(points, present, len(rows)).tolist()
    schema = "site int, lat double, lon double"
    sites = curated.sparkSession.createDataFrame([(i, *place) for i, place in enumerate(places, 1)], schema)
    if not places:
        return sites.select("*", F.lit(0).cast("long").alias("reports"), F.lit(None).cast("double").alias("mean_km"))
    known = F.array(*(F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon"), F.lit(i).alias("site")) for i, (lat, lon) in enumerate(places, 1)))
    away = F.transform(known, lambda s: F.struct(geodesic_km(F.col("lat"), F.col("lon"), s["lat"], s["lon"]).alias("km"), s["site"].alias("site")))
    nearest = points.select("weight", F.array_min(away).alias("near")).groupBy(F.col("near.site").alias("site")).agg(
        F.sum("weight").alias("reports"), (F.sum(F.col("near.km") * F.col("weight")) / F.sum("weight")).alias("mean_km")
    )
    return sites.join(nearest, "site", "left").select(*sites.columns, F.coalesce("reports", F.lit(0)).alias("reports"), "mean_km")
