"""Staging and loading jobs: typed hits and population rows, the place master,
the hourly fact and its clean-up, and the end-to-end refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.operators import quality as Q
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.plans.mart import publish_mart
from crowdlens.session import lake_root
from crowdlens.sources.tables import SCHEMAS, read_table
from crowdlens.sources.versions import publish


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return R.classify(read_table(spark, root, "responses"))


def _publish_and_read(spark: SparkSession, df: DataFrame, table_dir: str, **kwargs) -> DataFrame:
    path = publish(df, table_dir, **kwargs)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def stage_places(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Typed search hits, written as the staging table ``stg_place``."""
    hits = S.stage_places(_classified(spark, root))
    return _publish_and_read(spark, hits, f"{lake_root(spark, lake)}/stg_place")


def place_field_mask(spark: SparkSession, root: str, mask: str = "commercial") -> DataFrame:
    return S.select_place_fields(S.stage_places(_classified(spark, root)), mask)


def build_dim_place(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge search sightings into the place master and publish it as a new version."""
    merged = S.build_dim_place(read_table(spark, root, "dim_place"), S.stage_places(_classified(spark, root)))
    path = publish(merged, f"{lake_root(spark, lake)}/dim_place")
    return spark.read.schema(SCHEMAS["dim_place"]).parquet(path)


def stage_population(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Typed population rows, written as the staging table ``stg_population_hourly``."""
    rows = S.stage_population(_classified(spark, root))
    return _publish_and_read(spark, rows, f"{lake_root(spark, lake)}/stg_population_hourly")


def payload_cast_errors(spark: SparkSession, root: str) -> DataFrame:
    return S.payload_cast_errors(_classified(spark, root))


def publish_fact(spark: SparkSession, fact: DataFrame, lake: str) -> DataFrame:
    path = publish(fact, f"{lake}/fact_population_hourly", partition_by=["base_date"],
                   rebalance_by=["base_date"], sort_within=["base_date", "area_id", "base_hour"])
    return spark.read.schema(SCHEMAS["fact_population_hourly"]).parquet(path).select(*S.FACT_COLUMNS)


def hourly_population_fact(spark: SparkSession, root: str, lake: str | None = None,
                           loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Hourly area fact from staged polls, published partitioned by ``base_date``."""
    staged = S.stage_population(_classified(spark, root))
    fact = S.hourly_population(staged, read_table(spark, root, "dim_area"), loaded_at)
    return publish_fact(spark, fact, lake_root(spark, lake))


def deduplicate_hourly_facts(spark: SparkSession, root: str) -> DataFrame:
    return Q.deduplicate_facts(read_table(spark, root, "fact_population_hourly"))


def conform_population_sources(spark: SparkSession, root: str,
                               priority: list[str] | None = None) -> DataFrame:
    deduped = Q.deduplicate_facts(read_table(spark, root, "fact_population_hourly"))
    return S.conform_sources(deduped, S.DEFAULT_PRIORITY if priority is None else priority)


def conformed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated facts with one source per area and hour (default priority)."""
    return S.conform_sources(Q.deduplicate_facts(read_table(spark, root, "fact_population_hourly")))


def calibrate_population_sources(spark: SparkSession, root: str) -> DataFrame:
    """Hourly population per area with the main feed's gaps filled from scaled carrier and sensor feeds."""
    return S.calibrate_sources(Q.deduplicate_facts(read_table(spark, root, "fact_population_hourly")))


def check_coordinates(spark: SparkSession, root: str,
                      bbox: tuple[float, float, float, float] | None = None, lake: str | None = None) -> DataFrame:
    """Flag every place and area, and put the rows with an issue into the quarantine table."""
    checked = Q.check_coordinates(read_table(spark, root, "dim_place"), read_table(spark, root, "dim_area"), bbox)
    publish(checked.where("issue <> 'ok'"), f"{lake_root(spark, lake)}/coordinate_quarantine")
    return checked


def flag_abnormal_population(spark: SparkSession, root: str, ratio: float = 3.0) -> DataFrame:
    return Q.flag_abnormal(read_table(spark, root, "fact_population_hourly"), ratio)


def missing_hours(spark: SparkSession, root: str, start_date: _dt.date | None = None,
                  end_date: _dt.date | None = None) -> DataFrame:
    """Missing local hours per area and source; the range defaults to the table's dates."""
    facts = read_table(spark, root, "fact_population_hourly")
    if start_date is None or end_date is None:
        lo, hi = facts.agg(F.min("base_date"), F.max("base_date")).first()
        start_date, end_date = start_date or lo, end_date or hi
    return Q.missing_hours(facts, start_date, end_date)


def suppress_small_cells(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return Q.suppress_small(read_table(spark, root, "fact_population_hourly"), k)


def end_to_end_refresh(spark: SparkSession, root: str, lake: str | None = None,
                       loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Landed responses to the published mart, each step written before the next.

    Raw tables, staging tables, the merged and backfilled place master, the
    hourly fact and finally the mart are written in order; every write is a new
    version, so a failure at any step leaves the previously published mart as
    the current one.
    """
    from crowdlens.plans.ingest import append_raw_tables

    lake = lake_root(spark, lake)
    # Decoded once, used by both raw tables and both staging tables.
    classified = R.classify(read_table(spark, root, "responses")).persist()
    append_raw_tables(spark, classified, lake)
    hits = _publish_and_read(spark, S.stage_places(classified), f"{lake}/stg_place")
    staged = _publish_and_read(spark, S.stage_population(classified), f"{lake}/stg_population_hourly")
    merged = pop.backfill_geom(S.build_dim_place(read_table(spark, root, "dim_place"), hits))
    master = spark.read.schema(SCHEMAS["dim_place"]).parquet(publish(merged, f"{lake}/dim_place"))
    fact = publish_fact(spark, S.hourly_population(staged, read_table(spark, root, "dim_area"), loaded_at), lake)
    classified.unpersist()
    return publish_mart(spark, pop.mart_by_date(pop.nearby_days(master, fact), loaded_at), lake)


def match_place_area_names(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Best area per place by normalised name."""
    from crowdlens.operators.names import match_names

    return match_names(read_table(spark, root, "dim_place"), read_table(spark, root, "dim_area"), max_distance)
