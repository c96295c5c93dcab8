"""Mart jobs: place point backfill, nearby-population view, radius pairs and the
published popularity mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.geo import place_point
from crowdlens.operators import popularity as pop
from crowdlens.operators.radius import radius_pairs as _radius_pairs
from crowdlens.session import lake_root
from crowdlens.sources.tables import SCHEMAS, read_table
from crowdlens.sources.versions import publish, read_current

NEARBY_VIEW = "v_place_population_500m"
MART_TABLE = "fact_place_popularity_hourly"


def mart_frame(spark: SparkSession, root: str, radius_m: float = 500.0,
               loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The popularity mart as a lazy plan over the tables under ``root``."""
    return pop.popularity_mart(read_table(spark, root, "dim_place"),
                               read_table(spark, root, "fact_population_hourly"), radius_m, loaded_at)


def backfill_place_geom(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Fill missing place points and publish the place master as a new version."""
    places = pop.backfill_geom(read_table(spark, root, "dim_place"))
    path = publish(places, f"{lake_root(spark, lake)}/dim_place")
    return (spark.read.schema(SCHEMAS["dim_place"]).parquet(path)
            .select("place_id", "display_name", "lat", "lng", "geom", "updated_at"))


def place_population_500m(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    """Nearby population per place, name, date and hour, registered as a named view."""
    nearby = pop.nearby_population(pop.backfill_geom(read_table(spark, root, "dim_place")),
                                   read_table(spark, root, "fact_population_hourly"), radius_m)
    nearby.createOrReplaceTempView(NEARBY_VIEW)
    return spark.table(NEARBY_VIEW)


def radius_pairs(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    """Distinct (place, place point, fact point) pairs within ``radius_m``."""
    places = read_table(spark, root, "dim_place")
    located = places.select("place_id", place_point(F.col("geom"), F.col("lat"), F.col("lng")).alias("pt"))
    facts = read_table(spark, root, "fact_population_hourly")
    pairs = _radius_pairs(located.select(F.col("pt").alias("left_point")),
                          facts.select(F.col("geom").alias("right_point")), radius_m)
    ids = located.select("place_id", F.col("pt.lng").alias("left_lng"), F.col("pt.lat").alias("left_lat")).distinct()
    return (ids.join(pairs, ["left_lng", "left_lat"], "inner")
            .select("place_id", F.col("left_lng").alias("place_lng"), F.col("left_lat").alias("place_lat"),
                    F.col("right_lng").alias("fact_lng"), F.col("right_lat").alias("fact_lat"), "distance_m"))


def publish_mart(spark: SparkSession, mart: DataFrame, lake: str | None = None) -> DataFrame:
    """Replace the published mart, whose rows come dealt by date: a new version
    partitioned by date, files sorted by place and hour."""
    path = publish(mart, f"{lake_root(spark, lake)}/{MART_TABLE}", partition_by=["base_date"],
                   sort_within=["base_date", "place_id", "base_hour"])
    return spark.read.parquet(path).select(*pop.MART_COLUMNS)


def popularity_mart(spark: SparkSession, root: str, radius_m: float = 500.0,
                    loaded_at: _dt.datetime | None = None, lake: str | None = None) -> DataFrame:
    """Flagship job: backfill place points, publish the nearby view, replace the mart.

    The backfilled place master is published first and the mart reads that
    version, which also cuts the lineage between the two steps.
    """
    lake = lake_root(spark, lake)
    places = pop.backfill_geom(read_table(spark, root, "dim_place"))
    master = spark.read.schema(SCHEMAS["dim_place"]).parquet(publish(places, f"{lake}/dim_place"))
    facts = read_table(spark, root, "fact_population_hourly")
    nearby = pop.nearby_population(master, facts, radius_m)
    nearby.createOrReplaceTempView(NEARBY_VIEW)
    return publish_mart(spark, pop.mart_by_date(pop.nearby_days(master, facts, radius_m), loaded_at), lake)


def current_mart(spark: SparkSession, lake: str | None = None) -> DataFrame:
    """The newest published mart version."""
    return read_current(spark, f"{lake_root(spark, lake)}/{MART_TABLE}", columns=pop.MART_COLUMNS)


def baseline_index(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    """Each mart row against its place's hour-of-day average."""
    return pop.baseline_index(mart_frame(spark, root, radius_m))


def mart_incremental_merge(spark: SparkSession, root: str, cutoff: _dt.datetime | None = None,
                           radius_m: float = 500.0, lake: str | None = None) -> DataFrame:
    """Publish the mart over facts loaded before ``cutoff``, then merge the facts
    loaded at or after it and publish the merged mart as the next version.

    ``cutoff`` defaults to three days before the latest load.
    """
    lake = lake_root(spark, lake)
    places = read_table(spark, root, "dim_place")
    facts = read_table(spark, root, "fact_population_hourly")
    if cutoff is None:
        cutoff = facts.agg(F.max("loaded_at")).first()[0] - _dt.timedelta(days=3)
    before = facts.where(F.col("loaded_at") < F.lit(cutoff))
    increment = facts.where(F.col("loaded_at") >= F.lit(cutoff))
    table = f"{lake}/{MART_TABLE}_merge"
    first = pop.mart_by_date(pop.nearby_days(pop.backfill_geom(places), before, radius_m))
    old_path = publish(first, table, partition_by=["base_date"])
    old = spark.read.parquet(old_path).select(*pop.MART_COLUMNS)
    merged = pop.merge_increment(old, places, facts, increment, radius_m,
                                 store=lambda reached: spark.read.parquet(publish(reached, f"{table}_reached")))
    path = publish(merged, table, partition_by=["base_date"], sort_within=["base_date", "place_id", "base_hour"])
    return spark.read.parquet(path).select(*pop.MART_COLUMNS)
