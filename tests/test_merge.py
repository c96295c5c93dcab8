"""Merging an increment equals a full rebuild; unreached places keep their rows."""

import datetime as dt

from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.sources.tables import read_table


def test_merge_equals_full_rebuild(spark, odd):
    places = read_table(spark, odd, "dim_place")
    facts = read_table(spark, odd, "fact_population_hourly")
    cutoff = facts.agg(F.max("loaded_at")).first()[0] - dt.timedelta(days=5)
    t_old, t_new = dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)
    old = pop.popularity_mart(places, facts.where(F.col("loaded_at") < F.lit(cutoff)), loaded_at=t_old)
    increment = facts.where(F.col("loaded_at") >= F.lit(cutoff))
    merged = pop.merge_increment(old, places, facts, increment, loaded_at=t_new)
    full = pop.popularity_mart(places, facts, loaded_at=t_new)
    cols = [c for c in pop.MART_COLUMNS if c != "loaded_at"]
    assert merged.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    reached = merged.where(F.col("loaded_at") == F.lit(t_new)).select("place_id").distinct()
    kept = merged.where(F.col("loaded_at") == F.lit(t_old)).select("place_id").distinct()
    assert reached.join(kept, "place_id").count() == 0
    assert increment.count() > 0 and reached.count() > 0


def test_mart_is_dealt_by_date_as_days(spark, odd):
    places = pop.backfill_geom(read_table(spark, odd, "dim_place"))
    facts = read_table(spark, odd, "fact_population_hourly")
    at = dt.datetime(2030, 1, 1)
    got, want = pop.mart_by_date(pop.nearby_days(places, facts), at), pop.popularity_mart(places, facts, loaded_at=at)
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    # A plan begins with its last step: days become hours after they were dealt by date.
    assert 0 < plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning(base_date")
