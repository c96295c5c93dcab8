"""Report, dashboard, spatial and context jobs over the popularity mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import context as C
from crowdlens.operators import reports as B
from crowdlens.operators import spatial as G
from crowdlens.plans.mart import mart_frame
from crowdlens.plans.staging import conformed_facts
from crowdlens.session import cut_lineage, lake_root
from crowdlens.sources.tables import read_table

# Default grid origin: Seoul City Hall.
GRID_ORIGIN_LAT = 37.5665
GRID_ORIGIN_LNG = 126.9780


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def enriched_mart(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    return C.enrich(mart_frame(spark, root, radius_m), _t(spark, root, "dim_place"), _t(spark, root, "holidays"),
                    _t(spark, root, "weather_hourly"), _t(spark, root, "dim_event"), radius_m)


def enrich_mart_context(spark: SparkSession, root: str) -> DataFrame:
    return enriched_mart(spark, root).select("place_id", "place_name", "base_date", "base_hour", "is_holiday",
                                             "weather", "temperature", "event_name")


def popularity_profile(spark: SparkSession, root: str) -> DataFrame:
    return B.popularity_profile(mart_frame(spark, root))


def compare_places_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return B.compare_places(mart_frame(spark, root), k)


def dashboard_slice(spark: SparkSession, root: str, **filters) -> DataFrame:
    return B.dashboard_slice(mart_frame(spark, root), _t(spark, root, "dim_place"), **filters)


def dashboard_extract_suppressed(spark: SparkSession, root: str, k: int = 10, **filters) -> DataFrame:
    return B.suppress_dashboard(dashboard_slice(spark, root, **filters), k)


def busiest_hours_per_place(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return B.busiest_hours(mart_frame(spark, root), n)


def demographic_mix(spark: SparkSession, root: str) -> DataFrame:
    return B.demographic_mix(conformed_facts(spark, root))


def day_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return B.day_type_profile(mart_frame(spark, root), _t(spark, root, "holidays"))


def weather_lift(spark: SparkSession, root: str) -> DataFrame:
    return B.weather_lift(enriched_mart(spark, root))


def event_lift(spark: SparkSession, root: str) -> DataFrame:
    return B.event_lift(enriched_mart(spark, root))


def spend_correlation(spark: SparkSession, root: str) -> DataFrame:
    return B.spend_correlation(conformed_facts(spark, root), _t(spark, root, "card_spend"))


def detect_anomalies(spark: SparkSession, root: str, z: float = 3.5) -> DataFrame:
    return B.robust_anomalies(mart_frame(spark, root), z)


def approx_baseline_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_quantiles(mart_frame(spark, root))


def default_cutoff(spark: SparkSession, root: str, horizon_days: int = 7) -> _dt.date:
    """The forecast cutoff that leaves the last ``horizon_days`` of facts for evaluation."""
    last = _t(spark, root, "fact_population_hourly").agg(F.max("base_date")).first()[0]
    return last - _dt.timedelta(days=horizon_days - 1)


def seasonal_mean_forecast(spark: SparkSession, root: str, cutoff: _dt.date | None = None,
                           horizon_days: int = 7) -> DataFrame:
    cutoff = cutoff or default_cutoff(spark, root, horizon_days)
    return B.seasonal_mean_forecast(mart_frame(spark, root), cutoff, horizon_days)


def forecast_error_seasonal(spark: SparkSession, root: str, cutoff: _dt.date | None = None,
                            horizon_days: int = 7) -> DataFrame:
    cutoff = cutoff or default_cutoff(spark, root, horizon_days)
    # Means, actual values and errors all read the mart, so it is computed once.
    mart = cut_lineage(spark, mart_frame(spark, root), f"{lake_root(spark)}/reports/forecast_mart")
    return B.forecast_errors(mart, B.seasonal_mean_forecast(mart, cutoff, horizon_days), cutoff, horizon_days)


def grid_population(spark: SparkSession, root: str, cell_m: float = 500.0, origin_lat: float = GRID_ORIGIN_LAT,
                    origin_lng: float = GRID_ORIGIN_LNG) -> DataFrame:
    return G.grid_population(conformed_facts(spark, root), cell_m, origin_lat, origin_lng)


def zone_population(spark: SparkSession, root: str) -> DataFrame:
    return G.zone_population(conformed_facts(spark, root), _t(spark, root, "zones"))


def nearby_poi_counts(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    return G.nearby_pois(_t(spark, root, "dim_place"), radius_m)


def place_ridership_500m(spark: SparkSession, root: str, radius_m: float = 500.0) -> DataFrame:
    return G.place_ridership(_t(spark, root, "dim_place"), _t(spark, root, "ridership"), radius_m)


def zone_place_leaderboard(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return G.zone_place_leaderboard(mart_frame(spark, root), _t(spark, root, "dim_place"), _t(spark, root, "zones"), k)


def zone_popularity_index(spark: SparkSession, root: str) -> DataFrame:
    """0-100 index per district or trade area and hour against the zone's own peak."""
    return B.zone_popularity_index(G.zone_population(conformed_facts(spark, root), _t(spark, root, "zones")))


def congestion_label_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Population range behind each reported congestion label, per area."""
    return B.congestion_label_ranges(conformed_facts(spark, root))
