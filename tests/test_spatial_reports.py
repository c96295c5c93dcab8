"""Zones, leaderboards, quantiles, dashboard filters and coordinate checks
against plain-Python versions on the odd tables."""

import datetime as dt
import math

import pytest

from crowdlens.operators import quality as Q
from crowdlens.operators import reports as B
from crowdlens.plans import mart
from crowdlens.sources.tables import read_table


def _inside(ring, x, y):
    pts = [(p["lng"], p["lat"]) for p in ring]
    if len(set(pts)) < 3:
        return False
    if pts[0] != pts[-1]:
        pts = pts + [pts[0]]
    c = 0
    for (ax, ay), (bx, by) in zip(pts, pts[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            c += 1
    return c % 2 == 1


def _usable(p):
    return (p is not None and p[0] is not None and p[1] is not None and not math.isnan(p[0])
            and not math.isnan(p[1]) and -90 <= p[1] <= 90 and -180 <= p[0] <= 180)


def test_quantiles_within_allowed_error(spark, odd):
    m = mart.mart_frame(spark, odd)
    got = {(r.place_id, r.base_hour): r for r in B.approx_quantiles(m).collect()}
    groups = {}
    for r in m.collect():
        groups.setdefault((r.place_id, r.base_hour), []).append(r.population_nearby)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].rows == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            lo, hi = math.floor(target - 0.01 * n), math.ceil(target + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(lo <= r <= hi for r in ranks)


def test_dashboard_filters(spark, odd):
    m = mart.mart_frame(spark, odd)
    places = read_table(spark, odd, "dim_place")
    full = B.dashboard_slice(m, places).collect()
    start, end = dt.date(2026, 3, 10), dt.date(2026, 3, 20)
    names = sorted({r.place_name for r in full})[:3]
    out = B.dashboard_slice(m, places, start_date=start, end_date=end, hours=[8, 9, 18],
                            place_names=names, weekdays=["Monday", "Saturday"], bands=["high", "very_high"]).collect()
    want = [r for r in full if start <= r.base_date <= end and r.base_hour in (8, 9, 18) and r.place_name in names
            and r.day_of_week in ("Monday", "Saturday") and r.band in ("high", "very_high")]
    assert sorted(map(tuple, out)) == sorted(map(tuple, want))
    masked = B.suppress_dashboard(B.dashboard_slice(m, places), 10000).collect()
    for r in masked:
        assert r.masked == (r.population_nearby is None)
        if r.masked:
            assert r.popularity_index is None and r.band is None


def test_coordinates_with_bbox(spark):
    # Made-up rows: a valid point, a swapped one, one out of range, NULL and NaN.
    places = spark.createDataFrame(
        [("p1", 37.5, 127.0), ("p2", 127.0, 37.5), ("p3", 91.0, 127.0), ("p4", None, 127.0),
         ("p5", float("nan"), 127.0), ("p6", 35.0, 129.5)], "place_id string, lat double, lng double")
    areas = spark.createDataFrame([("a1", 37.6, 126.9)], "area_id string, lat double, lng double")
    got = {r.row_id: r.issue for r in Q.check_coordinates(places, areas, (37.0, 126.5, 38.0, 127.5)).collect()}
    assert got == {"p1": "ok", "p2": "swapped", "p3": "out_of_range", "p4": "null", "p5": "nan",
                   "p6": "outside_bbox", "a1": "ok"}
