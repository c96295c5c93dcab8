"""The popularity mart behind the hourly stream, stored in buckets by place.

A changed hour reaches some places.  Only their buckets are read and written: the places' earlier hours
come from the mart itself, and only the changed hours are summed anew from the fact.  A new peak or
mean then rescores the place's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.geo import is_usable
from crowdlens.operators import popularity as pop
from crowdlens.session import cut_lineage
from crowdlens.sources.versions import publish_parts, read_parts
from crowdlens.streaming.event_time import EventTable

BUCKETS = 16


class PlaceMart:
    """A mart below ``path`` that changed hours refresh.

    ``buckets`` is fixed with the first refresh.  Choose it so that a bucket holds the history of a
    few thousand places.
    """

    def __init__(self, spark: SparkSession, path: str, places: DataFrame, radius_m: float = 500.0, buckets: int = BUCKETS):
        self.spark, self.path, self.radius_m, self.buckets = spark, path, radius_m, buckets
        self.places = pop.backfill_geom(places)
        empty = pop.nearby_population(self.places, spark.createDataFrame(
            [], "geom struct<lng:double,lat:double>, base_date date, base_hour bigint, population_total bigint, max_population bigint"))
        self.schema = pop.popularity_index(empty).select(*pop.MART_COLUMNS).schema

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The mart as last refreshed, or some of its buckets."""
        return read_parts(self.spark, self.path, self.schema, buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("place_id"), F.lit(self.buckets)).cast("int")

    def refresh(self, facts: EventTable, changed: DataFrame) -> None:
        """Sum the changed hours anew for all places in reach of them, and rescore these places."""
        keep = lambda rows, name: cut_lineage(self.spark, rows, f"{self.path}/{name}")
        changed = keep(changed.select("geom", "base_date", "base_hour").distinct(), "changed")
        located = changed.where(is_usable(F.col("geom")))
        reached = keep(pop.place_fact_links(self.places, located, self.radius_m).select("place_id").distinct(), "reached")
        touched = [r[0] for r in reached.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        hours = changed.select("base_date", "base_hour").distinct()
        dates = [r[0] for r in hours.select("base_date").distinct().collect()]
        held = self.rows(touched)
        known = held.join(reached, "place_id", "left_semi")
        again = facts.rows(dates).join(F.broadcast(hours), ["base_date", "base_hour"], "left_semi")  # 24 rows a date at most
        nearby = pop.nearby_population(self.places.join(reached, "place_id", "left_semi"), again, self.radius_m)
        earlier = known.join(F.broadcast(hours), ["base_date", "base_hour"], "left_anti").select(
            "place_id", "place_name", "base_date", "base_hour", F.col("population_nearby").alias("population_500m"))
        # Places that the master gained since the last refresh have no history here yet.
        new = reached.join(known.select("place_id"), "place_id", "left_anti")
        if not new.isEmpty():
            missed = facts.rows().join(F.broadcast(hours), ["base_date", "base_hour"], "left_anti")
            earlier = earlier.unionByName(pop.nearby_population(self.places.join(new, "place_id", "left_semi"), missed, self.radius_m))
        scored = pop.popularity_index(earlier.unionByName(nearby)).select(*pop.MART_COLUMNS)
        rows = held.join(reached, "place_id", "left_anti").select(*pop.MART_COLUMNS).unionByName(scored)
        publish_parts(rows.withColumn("bucket", self._bucket()), self.path, "bucket", touched)
