"""The ground that police areas cover, and reports that lie outside it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import signed_int
from blotter.functions.predicates import valid_point

OUTLINE = "area int, year int, west double, east double, south double, north double, edges array<array<double>>"


def convex_outline(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the smallest convex shape around ``points``, counter-clockwise.

    Points on an edge are no corners. A line has two corners, a point one.
    """
    def half(ordered):
        corners = []
        for x, y in ordered:
            while len(corners) > 1:
                (ax, ay), (bx, by) = corners[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                corners.pop()
            corners.append((x, y))
        return corners[:-1]

    ordered = sorted(set(points))
    return half(ordered) + half(ordered[::-1]) or ordered


def area_outlines(placed: DataFrame) -> DataFrame:
    """One convex outline per area and year over the columns area, year, x and y.

    Of the points at one latitude only the outermost two can be corners, so no
    more than those meet in the task that draws an outline.
    """
    rims = placed.groupBy("area", "year", "y").agg(F.min("x").alias("west"), F.max("x").alias("east"))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        corners = convex_outline([*zip(rows["west"], rows["y"]), *zip(rows["east"], rows["y"])])
        edges = [[x, y, to_x - x, to_y - y] for (x, y), (to_x, to_y) in zip(corners, [*corners[1:], corners[0]])]
        return pd.DataFrame({
            "area": rows["area"].iloc[0], "year": rows["year"].iloc[0], "west": rows["west"].min(),
            "east": rows["east"].max(), "south": rows["y"].min(), "north": rows["y"].max(), "edges": [edges],
        })

    return rims.groupBy("area", "year").applyInPandas(draw, OUTLINE)


def _holds(outline: Column, x: Column, y: Column) -> Column:
    """Whether an outline holds the point, its edges included."""
    boxed = x.between(outline["west"], outline["east"]) & y.between(outline["south"], outline["north"])
    return boxed & F.forall(outline["edges"], lambda e: e[2] * (y - e[1]) - e[3] * (x - e[0]) >= 0)


def reports_outside_area(curated: DataFrame) -> DataFrame:
    """Rows whose point lies outside the outline of their area's reports of the year before.

    Columns dr_no, area, year, lat, lon and inside_areas: the areas whose
    outline of the year before does hold the point. Degrees count as flat
    coordinates, to six decimals. Rows without a readable area, report date or
    usable point are left out, as are those whose area had no report the year
    before. A repeated row is listed as often as it occurs.
    """
    typed = curated.filter(valid_point("lat", "lon")).select(
        "dr_no", signed_int("area").alias("area"), F.year("date_rptd").alias("year"), "lat", "lon",
        F.round(F.col("lon") * 1e6).alias("x"), F.round(F.col("lat") * 1e6).alias("y"),
    )
    placed = typed.dropna(subset=["area", "year"])
    # A row for each area and year, read twice below.
    outlines = area_outlines(placed).withColumn("year", F.col("year") + 1).checkpoint()
    shapes = F.struct("area", "west", "east", "south", "north", "edges")
    own = outlines.select("area", "year", shapes.alias("own"))
    every = outlines.groupBy("year").agg(F.collect_list(shapes).alias("outlines"))
    x, y = F.col("x"), F.col("y")
    outside = placed.join(own, ["area", "year"]).filter(~_holds(F.col("own"), x, y)).join(every, "year")
    holding = F.filter("outlines", lambda outline: _holds(outline, x, y))
    return outside.select("dr_no", "area", "year", "lat", "lon", F.array_sort(F.transform(holding, lambda o: o["area"])).alias("inside_areas"))
