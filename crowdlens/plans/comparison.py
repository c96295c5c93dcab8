"""Jobs that compare places, areas and zones: shares of an area's population, opening
hours, weekly trends, site profiles and daily rhythms."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators import footfall, rhythm, spatial
from crowdlens.plans.mart import MART_TABLE, current_mart, mart_frame, popularity_mart
from crowdlens.plans.staging import conformed_facts
from crowdlens.session import lake_root
from crowdlens.sources.tables import read_table
from crowdlens.sources.versions import current_version, publish

RHYTHM_PROFILES = "location_ml.db/area_rhythm_profiles"
RHYTHM_GROUPS = "location_ml.db/area_rhythm_means"


def stored_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The published mart of ``lake``, published first where there is none.

    Without a ``lake`` there is no telling which tables a mart came from, so one
    is published from ``root`` in a new folder.
    """
    lake = lake or f"{lake_root(spark)}/reports/{uuid.uuid4().hex}"
    if current_version(spark, f"{lake}/{MART_TABLE}") is None:
        popularity_mart(spark, root, lake=lake)
    return current_mart(spark, lake)


def place_visit_share(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    """Share of each area's population attributed to every place in range, per hour."""
    return footfall.visit_share(read_table(spark, root, "dim_place"), conformed_facts(spark, root), radius_m)


def open_hours_footfall(spark: SparkSession, root: str) -> DataFrame:
    """Footfall near each place inside and outside its opening hours, and the busiest hour it misses."""
    return footfall.open_hours(mart_frame(spark, root), read_table(spark, root, "dim_place"))


def weekly_place_trend(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Which places gain or lose footfall from week to week, read from the stored mart."""
    return footfall.weekly_trend(stored_mart(spark, root, lake))


def trade_area_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per district and trade area for choosing a site."""
    return spatial.trade_area_profile(conformed_facts(spark, root), read_table(spark, root, "zones"),
                                      read_table(spark, root, "card_spend"), read_table(spark, root, "dim_place"),
                                      read_table(spark, root, "ridership"))


def area_rhythm_groups(spark: SparkSession, root: str, k: int = 3, lake: str | None = None) -> DataFrame:
    """Areas grouped by daily rhythm; the groups' mean profiles are published with the model outputs."""
    lake = lake_root(spark, lake)
    profiles = spark.read.parquet(publish(rhythm.rhythm_profiles(conformed_facts(spark, root)), f"{lake}/{RHYTHM_PROFILES}"))
    groups, means = rhythm.rhythm_groups(profiles, k)
    publish(means, f"{lake}/{RHYTHM_GROUPS}")
    return groups
