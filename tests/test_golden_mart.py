"""Hand-worked mart cases: zero is a value, every pair adds up, missing is not
zero, the peak spans history, a zero peak gives NULL, names are grouping keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.sources.tables import SCHEMAS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _places(spark, extra=()):
    rows = [
        ("pl1", "Alpha", 37.5, 127.0, None),
        ("pl2", "Beta", 37.5, 127.01, None),
        ("pl3", "Gamma", 37.6, 127.1, None),
        ("pl4", "Delta", None, 127.0, None),
        ("pl5", "Echo", 37.7, 127.2, None),
        ("pl6", "Foxtrot", 37.6, 127.1, (127.0, 37.509)),
        *extra,
    ]
    df = spark.createDataFrame(rows, "place_id string, display_name string, lat double, lng double, "
                                     "geom struct<lng:double,lat:double>")
    for f in SCHEMAS["dim_place"].fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[f.name for f in SCHEMAS["dim_place"].fields])


def _facts(spark):
    rows = [
        ("ar1", (127.005, 37.5), D1, 9, "s1", None, 150, 100),
        ("ar2", (127.0, 37.5044), D1, 9, "s1", None, 300, None),
        ("ar3", (127.0, 37.5046), D1, 9, "s1", None, None, 999),
        ("ar4", (127.2, 37.7), D1, 9, "s1", None, 70, 0),
        ("ar5", None, D1, 9, "s1", None, None, 5000),
        ("ar1", (127.005, 37.5), D1, 10, "s1", 40, None, None),
        ("ar1", (127.005, 37.5), D2, 9, "s1", None, None, 200),
        ("ar1", (127.005, 37.5), D2, 9, "s2", None, None, 600),
    ]
    return spark.createDataFrame(rows, "area_id string, geom struct<lng:double,lat:double>, base_date date, "
                                       "base_hour bigint, source string, min_population bigint, "
                                       "max_population bigint, population_total bigint")


EXPECTED = {
    ("pl1", D1, 9): (400, 50.0, 600.0, "Monday"),
    ("pl1", D1, 10): (0, 0.0, 0.0, "Monday"),
    ("pl1", D2, 9): (800, 100.0, 600.0, "Tuesday"),
    ("pl2", D1, 9): (100, 12.5, 450.0, "Monday"),
    ("pl2", D1, 10): (0, 0.0, 0.0, "Monday"),
    ("pl2", D2, 9): (800, 100.0, 450.0, "Tuesday"),
    ("pl5", D1, 9): (0, None, 0.0, "Monday"),
    ("pl6", D1, 9): (999, 100.0, 999.0, "Monday"),
}


def _rows(df):
    return {(r.place_id, r.base_date, r.base_hour): r for r in df.collect()}


def test_golden_rows(spark):
    mart = pop.popularity_mart(_places(spark), _facts(spark), loaded_at=dt.datetime(2024, 2, 1))
    got = _rows(mart)
    assert set(got) == set(EXPECTED)
    for key, (nearby, index, baseline, dow) in EXPECTED.items():
        r = got[key]
        assert r.population_nearby == nearby
        assert (r.popularity_index is None) == (index is None)
        if index is not None:
            assert r.popularity_index == pytest.approx(index)
        assert r.baseline_avg == pytest.approx(baseline)
        assert r.day_of_week == dow
        assert r.source == "population_500m" and r.is_holiday is False
        assert r.weather is None and r.event_name is None
        assert r.loaded_at == dt.datetime(2024, 2, 1)
    assert mart.columns == pop.MART_COLUMNS


def test_duplicate_place_row_doubles_sums_not_index(spark):
    places = _places(spark, extra=[("pl2", "Beta", 37.5, 127.01, None)])
    got = _rows(pop.popularity_mart(places, _facts(spark)))
    assert got[("pl2", D1, 9)].population_nearby == 200
    assert got[("pl2", D1, 9)].baseline_avg == pytest.approx(900.0)
    assert got[("pl2", D1, 9)].popularity_index == pytest.approx(12.5)


def test_second_name_gives_second_group(spark):
    places = _places(spark, extra=[("pl2", "Beta Two", 37.5, 127.01, None)])
    mart = pop.popularity_mart(places, _facts(spark))
    beta = mart.where("place_id = 'pl2'").collect()
    assert len(beta) == 6
    by_name = {}
    for r in beta:
        by_name.setdefault(r.place_name, {})[(r.base_date, r.base_hour)] = (r.population_nearby, r.popularity_index,
                                                                              r.baseline_avg)
    assert by_name["Beta"] == by_name["Beta Two"]


def test_backfill_is_idempotent_and_existing_point_wins(spark):
    places = _places(spark)
    once = pop.backfill_geom(places)
    twice = pop.backfill_geom(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    rows = {r.place_id: r.geom for r in once.collect()}
    assert (rows["pl6"].lng, rows["pl6"].lat) == (127.0, 37.509)
    assert (rows["pl1"].lng, rows["pl1"].lat) == (127.0, 37.5)
    assert rows["pl4"] is None
