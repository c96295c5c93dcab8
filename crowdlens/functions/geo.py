"""Point and distance expressions.

Points are ``struct<lng double, lat double>`` (longitude first).  Distances are
great-circle metres on a sphere of radius 6,371,008.8 m computed with the
haversine formula, all as built-in Column expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def point(lng: Column, lat: Column) -> Column:
    """A point struct, longitude first."""
    return F.struct(lng.cast("double").alias("lng"), lat.cast("double").alias("lat"))


def place_point(geom: Column, lat: Column, lng: Column) -> Column:
    """The stored point when present, else the point of ``lng``/``lat``.

    NULL when neither is available.  A half-missing coordinate pair gives NULL
    rather than a struct holding a NULL.
    """
    return F.when(geom.isNotNull(), geom).when(
        lat.isNotNull() & lng.isNotNull(), point(lng, lat))


def is_usable(p: Column) -> Column:
    """True when the point exists, has no NULL/NaN coordinate and is in range."""
    lat, lng = p["lat"], p["lng"]
    return F.coalesce(
        p.isNotNull()
        & lat.isNotNull() & lng.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lng)
        & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0),
        F.lit(False))


def usable_or_null(p: Column) -> Column:
    return F.when(is_usable(p), p)


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres between two coordinate pairs."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() keeps rounding from pushing asin out of its domain; inputs are
    # filtered to usable points first because least() skips NULLs.
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def distance_m(a: Column, b: Column) -> Column:
    return haversine_m(a["lat"], a["lng"], b["lat"], b["lng"])


def unit_xyz(p: Column) -> tuple[Column, Column, Column]:
    """Earth-centred cartesian coordinates of a point, in metres."""
    lat, lng = F.radians(p["lat"]), F.radians(p["lng"])
    return (
        F.lit(EARTH_RADIUS_M) * F.cos(lat) * F.cos(lng),
        F.lit(EARTH_RADIUS_M) * F.cos(lat) * F.sin(lng),
        F.lit(EARTH_RADIUS_M) * F.sin(lat),
    )
