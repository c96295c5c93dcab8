"""Tables that streams fill as time moves on: fetch health, clean population rows and the hourly fact.

Each is one Structured Streaming query over the landed responses.  Spark keeps the open hours (or
observation times) in its state, hands each out once the watermark has passed it, and forgets it.  What
it hands out is appended to the table.

Rows behind the watermark never reach the state.  ``replay`` finds what they would have changed: it
works out the same table from landed rows in a batch and appends the rows that are missing or better
than those held.  Of several rows with one key readers get the best, so streams, retries and replays
can append in any order and any number of times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crowdlens.functions import json as J
from crowdlens.functions.clock import local_clock
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.operators.quality import health_counts
from crowdlens.session import cut_lineage
from crowdlens.sources.tables import SCHEMAS
from crowdlens.streaming.landing import filesystem, start


#: Files that a batch adds to a date at most.
FILES_A_DATE = 4


class EventTable:
    """Rows appended in batches, stored by date; of the rows with one key, the one with the least ``order`` counts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], order: Column, date: str):
        self.spark, self.path, self.schema, self.key, self.order, self.date = spark, path, schema, key, order, date

    def _log(self, dates: list | None = None) -> DataFrame:
        """Everything appended so far, or what lies in the folders of these dates."""
        fs, top = filesystem(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        folders = [top] if dates is None else [jvm.org.apache.hadoop.fs.Path(top, f"{self.date}={d}") for d in dates]
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        paths = [f.toString() for f in folders if fs.exists(f)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def _best(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.names if c not in self.key]
        best = rows.groupBy(*self.key).agg(F.min_by(F.struct(*rest), self.order).alias("r"))
        return best.select(*[c if c in self.key else F.col(f"r.{c}").alias(c) for c in self.schema.names])

    def rows(self, dates: list | None = None) -> DataFrame:
        """The table: one row for each key."""
        return self._best(self._log(dates))

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add one batch, in place of an earlier attempt at it, and return those of its rows that now count.

        Rows are dealt by date first.  Otherwise every task of the stream would leave a file for every date.
        """
        part = F.pmod(F.hash(*self.key), F.lit(FILES_A_DATE))
        (rows.select(*self.schema.names).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .repartition(self.date, part).write.partitionBy(self.date, "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path))
        own = self._log().where(F.col("batch_id") == batch_id)
        return self._better(own.drop("batch_id"), but=batch_id)

    def _better(self, rows: DataFrame, but: int | None = None) -> DataFrame:
        """The rows whose key is not held yet, or only with a greater ``order``; batch ``but`` doesn't count as held."""
        held = self._log([r[0] for r in rows.select(self.date).distinct().collect()])
        held = self._best(held if but is None else held.where(F.col("batch_id") != but))
        held = held.select(*self.key, self.order.alias("_held"))
        return rows.join(held, self.key, "left").where(F.col("_held").isNull() | (self.order < F.col("_held"))).drop("_held")

    def replay(self, rows: DataFrame) -> DataFrame:
        """Append what a batch over landed rows has and the table lacks; returns it.

        Batches of replays count down from -1, so that they can be told from those of the stream.
        """
        rows = cut_lineage(self.spark, self._best(rows), f"{self.path}_replay")
        lowest = self._log().agg(F.min("batch_id")).first()[0] or 0
        return self.append(self._better(rows), min(lowest, 0) - 1)

    def replayed(self) -> DataFrame:
        """All rows that replays have added."""
        return self._log().where("batch_id < 0").drop("batch_id")


CLEAN_KEY = ["area_id", "event_time"]
CLEAN_COLUMNS = ["run_id", "collected_at", "position", "area_name", "congestion_level", "population_total",
                 "max_population", "min_population"]
HOUR_KEY = ["area_id", "base_date", "base_hour"]
HEALTH_KEY = ["source", "collected_date", "collected_hour"]


def population_rows(responses: DataFrame) -> DataFrame:
    """Staged population rows with their event time.  Landed copies stay; they change no result here."""
    return S.timed_rows(S.stage_population(R.judge(responses)))


def population_sightings(responses: DataFrame) -> DataFrame:
    """The same rows with only area and times read; a body is checked and parsed in one go."""
    R.allow_repeated_keys(responses.sparkSession)
    return S.timed_rows(S.population_sightings(S.population_elements(responses.withColumn("ok", R.answered()), J.parse)))


def clean_population(rows: DataFrame) -> DataFrame:
    """One row for each area and observation time: the first one collected."""
    order = F.struct("collected_at", "run_id", "position")
    best = rows.groupBy(*CLEAN_KEY).agg(F.min_by(F.struct(*CLEAN_COLUMNS), order).alias("r"))
    return best.select(*CLEAN_KEY, *[F.col(f"r.{c}").alias(c) for c in CLEAN_COLUMNS],
                       F.to_date(local_clock(F.col("event_time"))).alias("event_date"))


def hourly_facts(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """The hourly fact by event-time windows, from typed rows or ``population_sightings``.

    Local hours begin when UTC hours do, so the windows are the same.
    """
    hours = S.latest_snapshots(rows.withColumn("window", F.window("event_time", "1 hour")), ["area_id", "window"])
    local = local_clock(F.col("window.start"))
    hours = hours.withColumns({"base_date": F.to_date(local), "base_hour": F.hour(local).cast("bigint")})
    return S.locate_hours(hours, areas, keep=("collected_at", "run_id", "position"))


def fetch_health(responses: DataFrame) -> DataFrame:
    """Fetch health by event-time windows, from responses without copies."""
    return health_counts(responses, windowed=True)


def _outcomes(responses: DataFrame) -> DataFrame:
    return R.judge(responses).select(*R.RESPONSE_KEY, "http_status", "ok")


def _table(spark: SparkSession, path: str, make: Callable[[DataFrame], DataFrame], *how) -> EventTable:
    """A table for what ``make`` returns."""
    return EventTable(spark, path, make(spark.createDataFrame([], SCHEMAS["responses"])).schema, *how)


def clean_stream(landed: DataFrame, root: str, delay: str = "30 minutes") -> tuple[EventTable, StreamingQuery]:
    """Append each area's clean rows once the watermark has passed their observation time."""
    table = _table(landed.sparkSession, f"{root}/clean_population", lambda r: clean_population(population_rows(r)), CLEAN_KEY,
                   F.struct("collected_at", "run_id", "position"), "event_date")
    rows = clean_population(population_rows(landed).withWatermark("event_time", delay))
    return table, start(rows, table.append, f"{root}/_checkpoints/clean_population")


def hourly_stream(landed: DataFrame, root: str, areas: DataFrame, delay: str = "30 minutes",
                  then: Callable[[DataFrame], None] | None = None) -> tuple[EventTable, StreamingQuery]:
    """Append each hour to the hourly fact once the watermark has passed its end; ``then`` gets the hours that changed."""
    table = _table(landed.sparkSession, f"{root}/fact_population_hourly", lambda r: hourly_facts(population_sightings(r), areas), HOUR_KEY,
                   S.snapshot_order("base_time"), "base_date")

    def process(hours: DataFrame, batch_id: int) -> None:
        changed = table.append(hours, batch_id)
        if then is not None:
            then(table, changed)

    rows = hourly_facts(population_sightings(landed).withWatermark("event_time", delay), areas)
    return table, start(rows, process, f"{root}/_checkpoints/fact_population_hourly")


def health_stream(landed: DataFrame, root: str, delay: str = "30 minutes") -> tuple[EventTable, StreamingQuery]:
    """Append each source's hour of fetch health once the watermark has passed its end.

    A response that lands again counts once.  A fuller count of an hour replaces one with fewer responses.
    """
    table = _table(landed.sparkSession, f"{root}/response_health", lambda r: fetch_health(_outcomes(r)), HEALTH_KEY,
                   -F.col("total"), "collected_date")
    outcomes = _outcomes(landed).withWatermark("collected_at", delay).dropDuplicatesWithinWatermark(R.RESPONSE_KEY)
    return table, start(fetch_health(outcomes), table.append, f"{root}/_checkpoints/response_health")
