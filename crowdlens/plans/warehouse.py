"""Jobs over the whole warehouse: every layer's tables under their catalog names, and the
repair of chosen days from archived payloads."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.operators import responses as R
from crowdlens.operators import staging as S
from crowdlens.plans.ingest import archive_payloads
from crowdlens.plans.mart import publish_mart
from crowdlens.plans.staging import publish_fact
from crowdlens.session import lake_root
from crowdlens.sources import archive as A
from crowdlens.sources.catalog import NEARBY_VIEW, create_namespaces, load_table
from crowdlens.sources.tables import read_table
from crowdlens.sources.versions import publish


def _payloads(raw: DataFrame, source: str, name: str) -> DataFrame:
    """Rows of a raw table in the form of decoded responses."""
    return raw.select("run_id", F.lit(source).alias("source"), F.col(name).alias("name"), "collected_at",
                      F.lit(True).alias("ok"), F.col("raw_json").alias("body"))


def publish_warehouse(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build every layer from landed responses and list the tables with their number of rows.

    Each table is stored before the next reads it by name, so bodies are decoded
    once and a failed run leaves the tables before it in place.
    """
    lake = lake_root(spark, lake)
    create_namespaces(spark, lake)
    classified = R.classify(read_table(spark, root, "responses"))
    load = lambda df, name, partition=None: load_table(df, lake, name, partition)
    searches = load(R.place_search_raw(classified), "location_raw.google_places_raw", "collected_date")
    polls = load(R.population_raw(classified), "location_raw.seoul_realtime_population", "collected_date")
    hits = load(S.stage_places(_payloads(searches, R.PLACES, "query")), "location_stg.stg_place")
    staged = load(S.stage_population(_payloads(polls, R.POPULATION, "area_name")), "location_stg.stg_population_hourly")
    master = load(pop.backfill_geom(S.build_dim_place(read_table(spark, root, "dim_place"), hits)), "location_mart.dim_place")
    fact = load(S.hourly_population(staged, read_table(spark, root, "dim_area")),
                "location_mart.fact_population_hourly", "base_date")
    load(pop.popularity_mart(master, fact), "location_mart.fact_place_popularity_hourly", "base_date")
    spark.sql(NEARBY_VIEW)
    relations = [("location_raw", "google_places_raw", "table"), ("location_raw", "seoul_realtime_population", "table"),
                 ("location_stg", "stg_place", "table"), ("location_stg", "stg_population_hourly", "table"),
                 ("location_mart", "dim_place", "table"), ("location_mart", "fact_population_hourly", "table"),
                 ("location_mart", "fact_place_popularity_hourly", "table"),
                 ("location_mart", "v_place_population_500m", "view")]
    counts = [(ns, name, kind, spark.table(f"{ns}.{name}").count()) for ns, name, kind in relations]
    return spark.createDataFrame(counts, "namespace string, relation string, kind string, row_count bigint")


def archived_population(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archived population payloads as decoded responses, known by their object keys.

    The collection time is the one in the key, in whole seconds.
    """
    stamp = F.regexp_extract("object_key", r"-(\d{8}T\d{6}Z)\.json$", 1)
    return (A.read_documents(spark, archive_root, R.POPULATION)
            .select(F.col("object_key").alias("run_id"), "source", F.lit(None).cast("string").alias("name"),
                    F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmssX")).alias("collected_at"),
                    F.lit(True).alias("ok"), F.col("payload").alias("body")))


def reprocess_days_from_archive(spark: SparkSession, root: str, start_date: _dt.date | None = None,
                                end_date: _dt.date | None = None, archive: str | None = None,
                                lake: str | None = None) -> DataFrame:
    """Rebuild the hours of some local dates from archived payloads and rescore the mart.

    A rebuilt hour replaces all fact rows of its area and source; every other
    row stays.  The dates default to the last seven of the fact table.  Without
    an ``archive`` folder, the landed responses are archived first.
    """
    lake = lake_root(spark, lake)
    facts = read_table(spark, root, "fact_population_hourly")
    end_date = end_date or facts.agg(F.max("base_date")).first()[0]
    start_date = start_date or end_date - _dt.timedelta(days=6)
    if archive is None:
        archive = f"{lake}/archive_repair/{uuid.uuid4().hex}"
        archive_payloads(spark, R.judge(read_table(spark, root, "responses")), archive, "documents")
    staged = S.stage_population(archived_population(spark, archive))
    hours = (S.hourly_population(staged, read_table(spark, root, "dim_area"))
             .where(F.col("base_date").between(F.lit(start_date), F.lit(end_date))))
    rebuilt = spark.read.schema(hours.schema).parquet(publish(hours, f"{lake}/rebuilt_hours"))
    kept = facts.join(rebuilt, ["area_id", "source", "base_date", "base_hour"], "left_anti")
    repaired = publish_fact(spark, kept.select(*S.FACT_COLUMNS).unionByName(rebuilt.select(*S.FACT_COLUMNS)), lake)
    days = pop.nearby_days(pop.backfill_geom(read_table(spark, root, "dim_place")), repaired)
    return publish_mart(spark, pop.mart_by_date(days), lake)
