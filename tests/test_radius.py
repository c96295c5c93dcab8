"""The grid-cell radius join equals brute force, poles and antimeridian included."""

import math
import random

import pytest

from crowdlens.functions.geo import EARTH_RADIUS_M
from crowdlens.operators.radius import radius_pairs


def _hav(a, b):
    (lng1, lat1), (lng2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _pairs(spark, left, right, r):
    ldf = spark.createDataFrame([(p,) for p in left], "left_point struct<lng:double,lat:double>")
    rdf = spark.createDataFrame([(p,) for p in right], "right_point struct<lng:double,lat:double>")
    out = radius_pairs(ldf, rdf, r).collect()
    return {((x.left_lng, x.left_lat), (x.right_lng, x.right_lat)): x.distance_m for x in out}


@pytest.mark.parametrize("a,b", [
    ((179.999, 0.0), (-179.999, 0.0)),
    ((0.0, 89.999), (180.0, 89.999)),
])
def test_wraparound_and_pole(spark, a, b):
    got = _pairs(spark, [a], [b], 500.0)
    assert list(got) == [(a, b)]
    assert got[(a, b)] == pytest.approx(222.4, abs=0.1)


def test_equals_brute_force(spark):
    rnd = random.Random(7)
    centres = [(126.98, 37.56), (-179.995, 10.0), (179.995, 10.0), (0.0, 89.997), (45.0, -89.997)]

    def cloud(n):
        pts = set()
        while len(pts) < n:
            lng, lat = rnd.choice(centres)
            lat2 = max(-90.0, min(90.0, lat + rnd.uniform(-0.01, 0.01)))
            lng2 = ((lng + rnd.uniform(-0.01, 0.01) + 180.0) % 360.0) - 180.0
            pts.add((round(lng2, 6), round(lat2, 6)))
        return sorted(pts)

    left, right = cloud(150), cloud(150)
    # Odd rows: duplicates, NULL and out-of-range points are ignored.
    left_in = left + left[:5] + [None, (float("nan"), 1.0), (200.0, 1.0)]
    got = _pairs(spark, left_in, right, 500.0)
    want = {(a, b): _hav(a, b) for a in left for b in right if _hav(a, b) <= 500.0}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
