"""Opening hours and daily rhythms on small cases worked out by hand."""

import datetime as dt
import json

from crowdlens.operators.footfall import open_hours
from crowdlens.operators.rhythm import rhythm_groups, rhythm_profiles

MONDAY = dt.date(2026, 3, 2)


def _mart(spark, rows):
    return spark.createDataFrame(rows, "place_id string, place_name string, base_date date, base_hour bigint, population_nearby bigint")


def _places(spark, hours):
    rows = [(p, json.dumps(h) if h is not None else None, dt.datetime(2026, 1, 1)) for p, h in hours.items()]
    return spark.createDataFrame(rows, "place_id string, regular_opening_hours string, updated_at timestamp")


def _time(day, hour, **more):
    return {"day": day, "hour": hour, **more}


def test_open_hours_cover_nights_and_endless_periods(spark):
    hours = {
        "night": {"periods": [{"open": _time(1, 22, minute=30), "close": _time(2, 2)}]},
        "week's end": {"periods": [{"open": _time(6, 23), "close": _time(0, 1)}]},
        "always": {"periods": [{"open": _time(0, 0)}]},
        "broken": {"periods": [{"open": {"day": "1", "hour": 9}, "close": _time(1, 17)}, {"open": _time(1, 9), "close": {"day": 1}}]},
        "none": None,
    }
    sunday = MONDAY + dt.timedelta(days=6)
    rows = []
    for p in hours:
        rows += [(p, "a", MONDAY, 22, 10), (p, "a", MONDAY, 23, 20), (p, "b", MONDAY, 23, 40),
                 (p, "a", MONDAY + dt.timedelta(days=1), 2, 10), (p, "a", sunday, 0, 50)]
    got = {r["place_id"]: r for r in open_hours(_mart(spark, rows), _places(spark, hours)).collect()}
    assert set(got) == {"night", "week's end", "always"}
    night = got["night"]  # open at 23:00 only; its two names average to 30
    assert (night["avg_open"], night["open_share"]) == (30.0, 0.3)
    assert (night["missed_day"], night["missed_hour"]) == ("Sunday", 0)
    assert got["week's end"]["avg_open"] == 50.0
    assert (got["week's end"]["missed_day"], got["week's end"]["missed_hour"]) == ("Monday", 23)
    assert got["always"]["avg_closed"] is None and got["always"]["missed_day"] is None
    assert got["always"]["open_share"] == 1.0


def test_rhythm_groups_ignore_size(spark, tmp_path):
    rows = []
    for area in range(12):
        for day in range(7):
            for hour in range(24):
                if area == 11 and hour == 5:
                    continue
                busy = 9 <= hour <= 17 if area % 2 else hour >= 18
                level = (10 + 5 * busy) * 100 * (area + 1) + (area * 7 + hour) % 5
                rows.append((f"a{area}", MONDAY + dt.timedelta(days=day), hour, level, None))
    facts = spark.createDataFrame(rows, "area_id string, base_date date, base_hour bigint, population_total bigint, max_population bigint")
    rhythm_profiles(facts).write.parquet(f"{tmp_path}/profiles")
    groups, means = rhythm_groups(spark.read.parquet(f"{tmp_path}/profiles"), 2)
    found = {r["area_id"]: r for r in groups.collect()}
    assert len(found) == 12 and found["a11"]["group_id"] is None and found["a11"]["distance"] is None
    even, odd = ({found[f"a{i}"]["group_id"] for i in range(k, 11, 2)} for k in (0, 1))
    assert len(even) == len(odd) == 1 and even | odd == {1, 2}
    assert all(r["distance"] < 0.1 for r in found.values() if r["distance"] is not None)
    assert sorted(r["areas"] for r in means.collect()) == [5, 6]
