"""Streaming ingest equals batch, across micro-batches, a restart and late rows."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.operators import quality as Q
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.sources.tables import read_table
from crowdlens.streaming import event_time as E
from crowdlens.streaming import incremental
from crowdlens.streaming.landing import read_landing
from crowdlens.streaming.mart import PlaceMart


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_after_restart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    responses = read_table(spark, root, "responses")
    scratch = tempfile.mkdtemp(prefix="crowdlens-stream-")
    landing = os.path.join(scratch, "landing")
    # Three landings in time order, except that every 7th early row lands last
    # (late) and a few rows land twice, in two different files.
    ordered = responses.withColumn("rk", F.percent_rank().over(Window.orderBy("collected_at", "run_id", "name")))
    first = ordered.where((F.col("rk") < 0.4) & (F.hash("run_id", "name") % 7 != 0))
    second = ordered.where((F.col("rk") >= 0.4) & (F.col("rk") < 0.8))
    third = ordered.where((F.col("rk") >= 0.8) | ((F.col("rk") < 0.4) & (F.hash("run_id", "name") % 7 == 0)))
    again = ordered.where(F.hash("name", "collected_at") % 11 == 0)
    for i, part in enumerate([first, second.unionByName(again)]):
        part.drop("rk").coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    places, areas = read_table(spark, root, "dim_place"), read_table(spark, root, "dim_area")
    out = os.path.join(scratch, "out")
    mart = PlaceMart(spark, f"{out}/mart", places, buckets=5)

    def catch_up():
        """Run every stream over what has landed, a file at a time."""
        ingest, query = incremental.run(spark, landing + "/*", out, f"{out}/_checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
        tables = []
        for begin in (lambda x: E.health_stream(x, out), lambda x: E.clean_stream(x, out),
                      lambda x: E.hourly_stream(x, out, areas, then=mart.refresh)):
            table, query = begin(read_landing(spark, landing + "/*", 1))
            query.awaitTermination()
            tables.append(table)
        return ingest, *tables

    _, _, _, hours = catch_up()
    emitted = hours.rows()
    assert 0 < emitted.count() < S.hourly_population(S.stage_population(R.classify(responses)), areas).count()
    # What the stream emitted so far and the mart agree.
    so_far = pop.popularity_mart(places, emitted).drop("loaded_at")
    assert _same(mart.rows().drop("loaded_at"), so_far)
    # Stop, land the rest (late rows and copies included), resume from the checkpoints.
    third.unionByName(again).drop("rk").coalesce(1).write.parquet(os.path.join(landing, "part2"))
    ingest, health, clean_rows, hours = catch_up()
    assert ingest.read(incremental.DECODED).select("batch_id").distinct().count() == 3
    assert hours.replayed().count() == 0
    staged = S.timed_rows(S.stage_population(R.classify(responses)))
    health.replay(E.fetch_health(R.classify(responses)))
    clean_rows.replay(E.clean_population(staged))
    mart.refresh(hours, hours.replay(E.hourly_facts(staged, areas)))
    assert hours.replayed().count() > 0
    assert hours.replay(E.hourly_facts(staged, areas)).count() == 0  # a second replay finds nothing

    outcomes = ingest.outcomes()
    assert outcomes.count() == R.distinct_responses(responses).count()
    want_errors = R.response_errors(responses)
    assert _same(ingest.read(incremental.ERRORS).select(*want_errors.columns), want_errors)
    assert _same(outcomes.where("outcome = 'error'").drop("outcome"), want_errors.drop("http_status"))
    assert _same(health.rows(), Q.response_health(responses))

    cols = ["run_id", "collected_at", "position", "area_name", "congestion_level", "population_total",
            "max_population", "min_population"]
    clean = (staged
             .groupBy("area_id", "event_time")
             .agg(F.min_by(F.struct(*cols), F.struct("collected_at", "run_id", "position")).alias("r"))
             .select("area_id", "event_time", *[F.col(f"r.{c}").alias(c) for c in cols]))
    assert _same(clean_rows.rows().select(*clean.columns), clean)

    fact = S.hourly_population(S.stage_population(R.classify(responses)), areas)
    assert _same(hours.rows().select(*[c for c in fact.columns if c != "loaded_at"]), fact.drop("loaded_at"))
    assert _same(mart.rows().drop("loaded_at"), pop.popularity_mart(places, fact).drop("loaded_at"))


def test_hours_are_chosen_before_rows_are_read_in_full(spark, odd):
    """A body is parsed once, and the hours are those of rows that were typed first."""
    responses, areas = read_table(spark, odd, "responses"), read_table(spark, odd, "dim_area")
    hours = E.hourly_facts(E.population_sightings(responses), areas)
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    typed = E.hourly_facts(E.population_rows(responses), areas)
    rows = lambda df: sorted(map(str, df.drop("loaded_at").collect()))
    assert rows(hours) == rows(typed) != []
