"""Matching incidents to police stations.

``assign_stations`` is the equi-join of an incident's area to the station of
the same number. ``with_station_chords`` measures every station from each
incident without a join: the station table, after a check that it is small,
travels to the executors once as a scalar-subquery array, and each incident
row maps over it with higher-order functions. No incident row is shuffled and
no (incident, station) pair becomes a row unless the caller asks for all
pairs. ``nearest_stations`` keeps, per row, the stations at the smallest
distance (all ties): it ranks stations by the cheap straight chord, then
measures only those whose chord is within a proven bound of the shortest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesy import (
    MIN_CURVATURE_KM, WGS84_A_KM, chord_bound, chord_squared, distance_from_chord, ecef, geodesic_km,
)
from blotter.functions.parsing import decimal, signed_int
from blotter.operators.joins import with_strategy

# Stations shipped to every executor as one array, which each row then scans.
# Larger tables are searched on a grid.
MAX_BROADCAST_SITES = 1_000

class SiteTableTooLarge(ValueError):
    """Raised when a station table exceeds the broadcast bound."""


def prepare_stations(stations: DataFrame) -> DataFrame:
    """Stations with numeric precinct and coordinates (y is latitude, x longitude)."""
    return stations.select(
        signed_int("prec").alias("prec"),
        F.col("division"),
        decimal("y").alias("station_lat"),
        decimal("x").alias("station_lon"),
    )


def assign_stations(
    facts: DataFrame,
    stations: DataFrame,
    area_col: str = "area",
    strategy: str | None = None,
) -> DataFrame:
    """Inner join of each incident to the station whose precinct equals its area.

    Both sides are read as integers, so area ``07`` matches precinct ``7``;
    incidents whose area does not read or has no station drop. ``strategy``
    picks the physical join (see :mod:`blotter.operators.joins`).
    """
    sites = with_strategy(prepare_stations(stations), strategy)
    keyed = facts.withColumn("_area_no", signed_int(area_col))
    return keyed.join(sites, keyed["_area_no"] == sites["prec"], "inner").drop("_area_no")


def check_site_count(stations: DataFrame, limit: int = MAX_BROADCAST_SITES) -> None:
    """Raise :class:`SiteTableTooLarge` now when the station table exceeds ``limit`` rows.

    Reads at most ``limit + 1`` rows. The station searches below also enforce
    the bound lazily, inside the query; this eager form is for callers that
    want to fail before planning.
    """
    if stations.limit(limit + 1).count() > limit:
        raise SiteTableTooLarge(f"station table has more than {limit} rows")


def _site_array(stations: DataFrame, limit: int = MAX_BROADCAST_SITES) -> Column:
    """All stations as one sorted array: a scalar subquery, evaluated once.

    At most ``limit + 1`` rows are read into it; with more than ``limit``
    stations the query fails instead of shipping an unbounded array to every
    executor.
    """
    sites = prepare_stations(stations).limit(limit + 1)
    ex, ey, ez = ecef(F.col("station_lat"), F.col("station_lon"))
    packed = F.struct(
        F.col("prec"), F.col("division"), F.col("station_lat"), F.col("station_lon"),
        ex.alias("ex"), ey.alias("ey"), ez.alias("ez"),
    )
    array = F.when(
        F.count(F.lit(1)) <= F.lit(limit), F.sort_array(F.collect_list(packed))
    ).otherwise(F.raise_error(F.lit(f"station table has more than {limit} rows")))
    return sites.agg(array.alias("sites")).scalar()


def _staged(facts: DataFrame, stations: DataFrame, lat: str, lon: str, max_sites: int) -> DataFrame:
    """Facts with their point's Cartesian coordinates and the station array."""
    px, py, pz = ecef(F.col(lat), F.col(lon))
    # The array is projected into a column first: a subquery may not sit
    # inside a higher-order function.
    return facts.withColumns({"_px": px, "_py": py, "_pz": pz, "_site_arr": _site_array(stations, max_sites)})


_STAGING = ("_px", "_py", "_pz", "_site_arr")


def _point() -> tuple[Column, Column, Column]:
    return F.col("_px"), F.col("_py"), F.col("_pz")


def with_station_chords(
    facts: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    out: str = "station_chords",
    max_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Add ``out``: per station (prec, division, station point, squared chord ``c2``).

    The chords are computed as a plain array of doubles (a few arithmetic
    operations per station, no per-station object) and zipped with the
    station array. Plans no join and no shuffle of ``facts``.
    """
    staged = _staged(facts, stations, lat, lon, max_sites)
    c2 = F.transform(F.col("_site_arr"), lambda s: chord_squared(_point(), (s["ex"], s["ey"], s["ez"])))
    zipped = F.arrays_zip(F.col("_site_arr").alias("site"), c2.alias("c2"))
    flat = F.transform(zipped, lambda z: F.struct(
        z["site"]["prec"].alias("prec"), z["site"]["division"].alias("division"),
        z["site"]["station_lat"].alias("station_lat"), z["site"]["station_lon"].alias("station_lon"),
        z["c2"].alias("c2"),
    ))
    return staged.withColumn(out, flat).drop(*_STAGING)


def _chord_array(staged: DataFrame) -> DataFrame:
    """Staged facts with ``_c2``, the squared chord to every station, in station order."""
    return staged.withColumn("_c2", F.transform(
        F.col("_site_arr"), lambda s: chord_squared(_point(), (s["ex"], s["ey"], s["ez"]))
    ))


def measured(chords: Column, lat: Column, lon: Column) -> Column:
    """(prec, division, distance_km) for each element of a chord array."""
    return F.transform(chords, lambda s: F.struct(
        s["prec"].alias("prec"), s["division"].alias("division"),
        distance_from_chord(s["c2"], lat, lon, s["station_lat"], s["station_lon"]).alias("distance_km"),
    ))


def nearest_candidates(chords: Column, bound: Column, lat: Column, lon: Column) -> Column:
    """Measured stations that may be nearest: those whose chord is within ``bound``.

    Only these (normally one) get the full distance; every station at the
    smallest distance is among them (see :func:`chord_bound`).
    """
    return measured(F.filter(chords, lambda s: s["c2"] <= bound), lat, lon)


def with_nearest(
    facts: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_sites: int = MAX_BROADCAST_SITES,
    keep_chords: bool = False,
) -> DataFrame:
    """Add ``near_km`` (smallest station distance) and ``near`` (stations at it).

    With ``keep_chords`` the per-station chord array stays as ``_chords``.
    Each per-row value a lambda reads (the chord bound, the best distance) is
    its own column first, and is read once more outside the lambda (the NULL
    guard): a column read only once would be inlined into the lambda by the
    optimizer and evaluated again for every station.
    """
    if keep_chords:
        chords = with_station_chords(facts, stations, lat, lon, "_chords", max_sites)
        cands = F.col("_chords")
        arr = chords
    else:
        arr = _chord_array(_staged(facts, stations, lat, lon, max_sites))
        cands = None
    bound, best = F.col("_bound"), F.col("near_km")
    if cands is None:
        arr = arr.withColumn("_bound", chord_bound(F.array_min(F.col("_c2"))))
        pairs = F.filter(
            F.arrays_zip(F.col("_site_arr").alias("site"), F.col("_c2").alias("c2")),
            lambda z: z["c2"] <= bound,
        )
        picked = F.transform(pairs, lambda z: F.struct(
            z["site"]["prec"].alias("prec"), z["site"]["division"].alias("division"),
            z["site"]["station_lat"].alias("station_lat"), z["site"]["station_lon"].alias("station_lon"),
            z["c2"].alias("c2"),
        ))
        arr = arr.withColumn("_cands", F.when(bound.isNotNull(), measured(picked, F.col(lat), F.col(lon))))
    else:
        arr = arr.withColumn("_bound", chord_bound(F.array_min(F.transform(cands, lambda s: s["c2"]))))
        arr = arr.withColumn("_cands", F.when(bound.isNotNull(), nearest_candidates(
            cands, bound, F.col(lat), F.col(lon))))
    staged = (
        arr.withColumn("near_km", F.array_min(F.transform(F.col("_cands"), lambda s: s["distance_km"])))
        .withColumn("near", F.when(best.isNotNull(), F.filter(
            F.col("_cands"), lambda s: s["distance_km"] == best)))
        .drop("_bound", "_cands", "_c2", *_STAGING)
    )
    return staged if keep_chords else staged.drop("_chords")


def explode_kept(df: DataFrame, array: Column, alias: str, *keep: str | Column) -> DataFrame:
    """One row per array element (none for an empty or NULL array).

    ``explode`` would make the optimizer infer ``size(array) > 0`` and push a
    copy of the whole array expression (the station search) into the scan
    filter; ``explode_outer`` followed by a filter on the element stays put.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)).filter(F.col(alias).isNotNull())


def nearest_stations(
    facts: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Per row, every station at the smallest distance: adds prec, division, distance_km.

    A row with k tied stations yields k rows; a row without a valid point, or
    an empty station table, yields none. Station tables of up to
    ``max_sites`` rows are shipped as one array (one small job checks the
    size); larger ones are searched with :func:`nearest_by_grid`.
    """
    if stations.limit(max_sites + 1).count() > max_sites:
        return nearest_by_grid(facts, stations, lat, lon)
    near = with_nearest(facts, stations, lat, lon, max_sites)
    return explode_kept(near, F.col("near"), "_near", *facts.columns).select(
        *facts.columns,
        F.col("_near.prec").alias("prec"),
        F.col("_near.division").alias("division"),
        F.col("_near.distance_km").alias("distance_km"),
    )


def all_station_pairs(facts: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per (row, station) pair with its distance: adds prec, division, distance_km.

    The result is as large as the product of the two tables.
    """
    sites = prepare_stations(stations)
    dist = geodesic_km(lat, lon, "station_lat", "station_lon")
    return facts.crossJoin(sites).select(*facts.columns, "prec", "division", dist.alias("distance_km"))


def _outside_bound(lat: Column, cell_deg: float) -> Column:
    """Lower bound (km) on the distance from a point to any station beyond the neighbouring cells.

    Such a station differs by at least ``cell_deg`` degrees in latitude (the
    meridian arc is then at least that angle on the smallest meridian radius)
    or in longitude (the chord is then at least the chord of that angle on the
    smallest parallel the station can lie on).
    """
    lat_km = F.lit(math.radians(cell_deg) * MIN_CURVATURE_KM)
    far_lat = F.least(F.lit(90.0), F.abs(lat) + F.lit(2 * cell_deg))
    lon_km = F.lit(2.0 * WGS84_A_KM * math.sin(math.radians(min(cell_deg, 180.0)) / 2)) * F.cos(F.radians(far_lat))
    return F.least(lat_km, lon_km)


def nearest_by_grid(
    facts: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    cell_deg: float = 0.05,
    growth: int = 4,
    slack_km: float = 0.0,
) -> DataFrame:
    """Exact nearest stations (all ties) for station tables too large to ship.

    With ``slack_km``, stations that much farther than the nearest tie with it.

    Works on the distinct points of ``facts``. Each round deals points and
    stations into grid cells and a point meets the stations of its own and the
    eight neighbouring cells (an equi-join on the cell). It is settled once its
    best candidate is nearer than any station beyond those cells can be, or
    once they hold every station; for the others the cells grow by ``growth``.
    Each round's points are checkpointed, so lineage stays short and a lost
    executor only repeats one round. Both tables may be large, so the joins merge
    sorted sides and none passes through the driver as a broadcast. Adds prec, division, distance_km to each
    row of ``facts`` with a usable point, one row per tied station.
    """
    ex, ey, ez = ecef(F.col("station_lat"), F.col("station_lon"))
    sites = (
        prepare_stations(stations)
        .filter(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
        .withColumns({"ex": ex, "ey": ey, "ez": ez})
    )
    south, north, west, east = sites.agg(
        F.min("station_lat"), F.max("station_lat"), F.min("station_lon"), F.max("station_lon")
    ).first()
    if south is None:
        return facts.limit(0).select(*facts.columns, F.lit(None).cast("int").alias("prec"),
                                     F.lit(None).cast("string").alias("division"),
                                     F.lit(None).cast("double").alias("distance_km"))
    px, py, pz = ecef(F.col("lat"), F.col("lon"))
    pending = (
        facts.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
        .filter(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))
        .distinct()
        .withColumns({"_px": px, "_py": py, "_pz": pz})
    )
    nearest = None
    while nearest is None or not pending.isEmpty():

        def cell(c: str, size: float = cell_deg) -> Column:
            return F.floor(F.col(c) / F.lit(size)).cast("long")

        around = F.array(*map(F.lit, (-1, 0, 1)))
        probes = (
            pending.withColumn("di", F.explode(around)).withColumn("dj", F.explode(around))
            .withColumns({"ci": cell("lat") + F.col("di"), "cj": cell("lon") + F.col("dj")})
        )
        held = sites.withColumns({"ci": cell("station_lat"), "cj": cell("station_lon")})
        cand = probes.join(held.hint("merge"), ["ci", "cj"]).select(
            "lat", "lon", "prec", "division",
            distance_from_chord(
                chord_squared(_point(), (F.col("ex"), F.col("ey"), F.col("ez"))),
                F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon"),
            ).alias("distance_km"),
        )
        best = cand.groupBy("lat", "lon").agg(F.min("distance_km").alias("best_km"))
        whole = (
            (cell("lat") - 1 <= math.floor(south / cell_deg)) & (cell("lat") + 1 >= math.floor(north / cell_deg))
            & (cell("lon") - 1 <= math.floor(west / cell_deg)) & (cell("lon") + 1 >= math.floor(east / cell_deg))
        )
        # Near the date line, stations beyond it may be closer than the cells tell.
        bound = F.when(F.abs(F.col("lon")) + F.lit(2 * cell_deg) < 180.0,
                       _outside_bound(F.col("lat"), cell_deg)).otherwise(F.lit(0.0))
        status = pending.join(best.hint("merge"), ["lat", "lon"], "left").withColumn(
            # A point with no candidate yet has a NULL best: not done.
            "_done", whole | F.coalesce(F.col("best_km") + F.lit(slack_km) < bound * F.lit(1.0 - 1e-9), F.lit(False))
        ).checkpoint()
        done = status.filter("_done").select("lat", "lon", "best_km")
        settled = cand.join(done.hint("merge"), ["lat", "lon"]).filter(F.col("distance_km") <= F.col("best_km") + F.lit(slack_km)).drop("best_km")
        nearest = settled if nearest is None else nearest.unionByName(settled)
        pending = status.filter(~F.col("_done")).drop("best_km", "_done")
        cell_deg *= growth
    return facts.join(
        nearest.withColumnsRenamed({"lat": "_nlat", "lon": "_nlon"}).hint("merge"),
        (F.col(lat) == F.col("_nlat")) & (F.col(lon) == F.col("_nlon")),
    ).select(*facts.columns, "prec", "division", "distance_km")


def nearest_distance(
    facts: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Each row of ``facts`` with ``near_km``, its smallest station distance.

    Small station tables use the array search row by row (``near_km`` is
    NULL without a usable point or any station; no filter on it is added,
    since the optimizer would copy the whole search into the scan filter);
    larger ones solve each distinct point with :func:`nearest_by_grid` and
    join the answer back on the point.
    """
    if stations.limit(max_sites + 1).count() <= max_sites:
        return with_nearest(facts, stations, lat, lon, max_sites).drop("near")
    points = facts.select(F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).distinct()
    solved = (
        nearest_by_grid(points, stations, "_plat", "_plon")
        .groupBy("_plat", "_plon")
        .agg(F.min("distance_km").alias("near_km"))
    )
    return facts.join(
        solved, (F.col(lat) == F.col("_plat")) & (F.col(lon) == F.col("_plon"))
    ).drop("_plat", "_plon")
