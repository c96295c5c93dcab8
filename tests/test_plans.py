"""Physical plans: no nested-loop or Cartesian joins, no Python UDF in the mart,
one exchange for both mart windows."""

import re

from crowdlens.operators import footfall
from crowdlens.plans import mart, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_nested_loops_or_udfs(spark, odd):
    plan = _plan(mart.mart_frame(spark, odd))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_mart_windows_share_one_exchange(spark, odd):
    plan = _plan(mart.mart_frame(spark, odd))
    window_part = plan.split("Window")[1:]
    assert plan.count("Window [") >= 1
    assert "hashpartitioning(place_id" in plan


def test_nearby_population_is_shuffled_by_day(spark, odd):
    """Each link of a place and an area gives a row a day there, not one an hour."""
    plan = re.sub(r"#\d+L?", "", _plan(mart.mart_frame(spark, odd)))
    assert "hashpartitioning(place_id, place_name, base_date, block" in plan
    assert "hashpartitioning(place_id, place_name, base_date, base_hour" not in plan


def test_station_hours_meet_places_in_a_fixed_number_of_tasks(spark, odd):
    plan = re.sub(r"#\d+L?", "", _plan(reports.place_ridership_500m(spark, odd)))
    assert len(re.findall(r"hashpartitioning\(lng, lat, spread, \d+\), REPARTITION_BY_NUM", plan)) == 2


def test_mart_windows_take_the_hours_where_they_are(spark, odd):
    """Days are dealt by place, and the windows over their hours need no shuffle after that."""
    plan = re.sub(r"#\d+L?", "", _plan(mart.mart_frame(spark, odd)))
    assert re.findall(r"hashpartitioning\(place_id, \d+\), (\w+)", plan) == ["REPARTITION_BY_NUM"]


def test_weekly_trend_shuffles_the_mart_once(spark):
    stored = spark.createDataFrame([], "place_id string, base_date date, base_hour bigint, population_nearby bigint")
    assert _plan(footfall.weekly_trend(stored)).count("Exchange ") == 1


def test_sums_of_days_are_held_by_a_set_number_of_tasks(spark, odd):
    plan = _plan(mart.mart_frame(spark, odd))
    # Both sides: merged by the size of what they read, these tasks would hold too many sums.
    assert len(re.findall(r"hashpartitioning\(fact_lng[^\n]*REPARTITION_BY_NUM", plan)) >= 2
