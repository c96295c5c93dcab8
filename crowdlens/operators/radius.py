"""Radius join: every pair of points within a great-circle distance.

Spark has no spatial join, and a bare distance predicate plans as a nested-loop
join over both inputs.  Instead the join runs as an equi-join on grid cells:

1. Both sides are reduced to their distinct points; fact tables repeat one
   point every hour, so this shrinks the join input by orders of magnitude.
2. Points are mapped to earth-centred cartesian metres and bucketed into cubic
   cells of edge ``2r``.  A chord is never longer than its arc, so two points
   within ``r`` along the surface differ by at most ``r`` on every axis.
3. Each right point keeps its own cell; each left point is expanded to the
   cells its ``[c - r, c + r]`` box touches (at most two per axis, so at most
   eight).  Each candidate pair therefore meets in exactly one cell, and the
   poles and the antimeridian need no special case.
4. The exact haversine distance filters the candidates.

The result is tiny next to the fact table and is joined back to it on the exact
point coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.geo import distance_m, is_usable, unit_xyz


def _cells(p, r: float):
    x, y, z = unit_xyz(p)
    edge = 2.0 * r
    return [F.floor(v / F.lit(edge)).cast("bigint") for v in (x, y, z)]


def _cell_ranges(p, r: float):
    x, y, z = unit_xyz(p)
    edge = 2.0 * r
    return [
        F.sequence(F.floor((v - F.lit(r)) / F.lit(edge)).cast("bigint"),
                   F.floor((v + F.lit(r)) / F.lit(edge)).cast("bigint"))
        for v in (x, y, z)
    ]


def radius_pairs(left: DataFrame, right: DataFrame, radius_m: float = 500.0,
                 left_point: str = "left_point", right_point: str = "right_point") -> DataFrame:
    """Distinct pairs of usable points within ``radius_m`` metres, boundary included.

    ``left`` and ``right`` each carry a point column (``struct<lng, lat>``).
    Returns ``left_lng, left_lat, right_lng, right_lat, distance_m``, one row per
    distinct pair of coordinates.
    """
    r = float(radius_m)
    lp = (left.select(F.col(left_point).alias("p")).where(is_usable(F.col("p")))
          .select(F.col("p.lng").alias("left_lng"), F.col("p.lat").alias("left_lat"))
          .distinct())
    rp = (right.select(F.col(right_point).alias("p")).where(is_usable(F.col("p")))
          .select(F.col("p.lng").alias("right_lng"), F.col("p.lat").alias("right_lat"))
          .distinct())

    lpt = F.struct(F.col("left_lng").alias("lng"), F.col("left_lat").alias("lat"))
    rpt = F.struct(F.col("right_lng").alias("lng"), F.col("right_lat").alias("lat"))
    xs, ys, zs = _cell_ranges(lpt, r)
    left_cells = (lp.select("left_lng", "left_lat", F.explode(xs).alias("cx"),
                            ys.alias("ys"), zs.alias("zs"))
                  .select("left_lng", "left_lat", "cx", F.explode("ys").alias("cy"), "zs")
                  .select("left_lng", "left_lat", "cx", "cy", F.explode("zs").alias("cz")))
    cx, cy, cz = _cells(rpt, r)
    right_cells = rp.select("right_lng", "right_lat", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))

    return (left_cells.join(right_cells, ["cx", "cy", "cz"], "inner")
            .select("left_lng", "left_lat", "right_lng", "right_lat",
                    distance_m(lpt, rpt).alias("distance_m"))
            .where(F.col("distance_m") <= F.lit(r)))
