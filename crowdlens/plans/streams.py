"""Streaming jobs over the landed responses: each runs (or resumes) until it has caught up, replays what came
too late for the stream, and returns the table it keeps.

Each job keeps its tables and its checkpoint together in a folder of its own, so jobs over the same
responses never share files.  With a ``lake`` the folder is the job's lasting one there, and a second call
resumes from its checkpoint; without one, each call starts afresh in a new folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.session import lake_root
from crowdlens.sources.tables import SCHEMAS, read_table, table_path
from crowdlens.streaming import event_time as E
from crowdlens.streaming import incremental
from crowdlens.streaming.landing import read_landing
from crowdlens.streaming.mart import PlaceMart


def _folder(spark: SparkSession, landing: str, job: str, lake: str | None) -> str:
    base = f"{lake.rstrip('/')}/{job}" if lake else f"{lake_root(spark)}/{job}/{uuid.uuid4().hex}"
    return f"{base}/stream_{hashlib.sha1(landing.encode()).hexdigest()[:12]}"


def ingest_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One row per distinct landed response with its outcome and error text."""
    landing = table_path(root, "responses")
    out = _folder(spark, landing, "ingest_stream", lake)
    ingest, query = incremental.run(spark, landing, out, f"{out}/_checkpoint")
    query.awaitTermination()
    found = ingest.outcomes()
    return found if found is not None else spark.createDataFrame(
        [], "run_id string, source string, name string, collected_at timestamp, outcome string, error string")


def response_health_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Fetch health per source and hour."""
    landing = table_path(root, "responses")
    table, query = E.health_stream(read_landing(spark, landing), _folder(spark, landing, "response_health_stream", lake))
    query.awaitTermination()
    table.replay(E.fetch_health(R.classify(read_table(spark, root, "responses"))))
    return table.rows()


def clean_population_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The cleaned population rows, one per area and observation time."""
    landing = table_path(root, "responses")
    table, query = E.clean_stream(read_landing(spark, landing), _folder(spark, landing, "clean_population_stream", lake))
    query.awaitTermination()
    table.replay(E.clean_population(E.population_rows(read_table(spark, root, "responses"))))
    return table.rows().select(*E.CLEAN_KEY, *E.CLEAN_COLUMNS)


def _batch_hours(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    return E.hourly_facts(E.population_sightings(responses), read_table(spark, root, "dim_area"))


def hourly_population_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The hourly population fact."""
    landing = table_path(root, "responses")
    folder = _folder(spark, landing, "hourly_population_stream", lake)
    table, query = E.hourly_stream(read_landing(spark, landing), folder, read_table(spark, root, "dim_area"))
    query.awaitTermination()
    table.replay(_batch_hours(spark, root, read_table(spark, root, "responses")))
    return table.rows().select(*S.FACT_COLUMNS)


def mart_refresh_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The popularity mart, refreshed for the places around each hour that closes."""
    landing = table_path(root, "responses")
    folder = _folder(spark, landing, "mart_refresh_stream", lake)
    mart = PlaceMart(spark, f"{folder}/popularity_mart", read_table(spark, root, "dim_place"))
    table, query = E.hourly_stream(read_landing(spark, landing), folder, read_table(spark, root, "dim_area"), then=mart.refresh)
    query.awaitTermination()
    mart.refresh(table, table.replay(_batch_hours(spark, root, read_table(spark, root, "responses"))))
    return mart.rows()


def replay_late_rows(spark: SparkSession, root: str, landing: str, lake: str | None = None,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """The hours that population rows behind the watermark changed, as emitted again.

    ``landing`` is a folder of response files, streamed a few at a time; ``root`` holds the masters.  The mart is
    refreshed for these hours too.  Hours that are still open are left to the stream.
    """
    folder = _folder(spark, landing, "late_row_replay", lake)
    mart = PlaceMart(spark, f"{folder}/popularity_mart", read_table(spark, root, "dim_place"))
    landed = read_landing(spark, landing, max_files_per_trigger)
    table, query = E.hourly_stream(landed, folder, read_table(spark, root, "dim_area"), then=mart.refresh)
    query.awaitTermination()
    progress = query.lastProgress
    if progress is not None:
        hours = _batch_hours(spark, root, spark.read.schema(SCHEMAS["responses"]).parquet(landing))
        closed = F.window("base_time", "1 hour").end <= F.to_timestamp(F.lit(progress["eventTime"]["watermark"]))
        mart.refresh(table, table.replay(hours.where(closed)))
    return table.replayed().select(*S.FACT_COLUMNS)
