"""Comparison and dashboard tables over the popularity mart.

All of these are grouped aggregates or windows whose partitions are one place
(bounded by the calendar) or one date-hour.  Top-k filters over ``rank`` let
Spark insert a partial group limit before the shuffle, so only the leading
rows of each group travel.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.geo import place_point
from crowdlens.functions.population import effective_population, ratio_index

BANDS = [(25.0, "low"), (50.0, "medium"), (75.0, "high")]


def popularity_profile(mart: DataFrame) -> DataFrame:
    """Mean index per place by weekday and hour, with hour, weekday and place subtotals."""
    g = (mart.groupingSets([["place_id", "day_of_week", "base_hour"], ["place_id", "base_hour"],
                            ["place_id", "day_of_week"], ["place_id"]],
                           "place_id", "day_of_week", "base_hour")
         .agg(F.avg("popularity_index").alias("avg_index"), F.count(F.lit(1)).alias("rows"),
              F.grouping("day_of_week").alias("g_day"), F.grouping("base_hour").alias("g_hour")))
    level = (F.when((F.col("g_day") == 0) & (F.col("g_hour") == 0), "day_hour")
             .when(F.col("g_hour") == 0, "hour").when(F.col("g_day") == 0, "day").otherwise("all"))
    return g.select("place_id", level.alias("level"), "day_of_week", "base_hour", "avg_index", "rows")


def compare_places(mart: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked within each date and hour by nearby population; top ``k`` with ties."""
    w = Window.partitionBy("base_date", "base_hour").orderBy(F.col("population_nearby").desc())
    return (mart.select("base_date", "base_hour", "place_id", "place_name", "population_nearby",
                        "popularity_index", F.rank().over(w).alias("rank"))
            .where(F.col("rank") <= int(k)))


def band(index: Column) -> Column:
    """Congestion band of a 0-100 index: four equal bands."""
    out = F.when(index.isNull(), F.lit(None).cast("string"))
    for upper, name in BANDS:
        out = out.when(index < upper, name)
    return out.otherwise("very_high")


def latest_place_points(places: DataFrame, by: Iterable[str] = ("place_id", "display_name")) -> DataFrame:
    """The point of the latest master row per key (geom, else lat/lng)."""
    by = list(by)
    pt = place_point(F.col("geom"), F.col("lat"), F.col("lng"))
    return (places.groupBy(*by)
            .agg(F.max_by(pt, F.col("updated_at")).alias("pt")))


def dashboard_slice(mart: DataFrame, places: DataFrame, start_date: _dt.date | None = None,
                    end_date: _dt.date | None = None, hours: Iterable[int] | None = None,
                    place_names: Iterable[str] | None = None, weekdays: Iterable[str] | None = None,
                    bands: Iterable[str] | None = None) -> DataFrame:
    """Filtered mart rows with their congestion band and map coordinates."""
    rows = mart.withColumn("band", band(F.col("popularity_index")))
    if start_date is not None:
        rows = rows.where(F.col("base_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(F.col("base_date") <= F.lit(end_date).cast("date"))
    if hours is not None:
        rows = rows.where(F.col("base_hour").isin([int(h) for h in hours]))
    if place_names is not None:
        rows = rows.where(F.col("place_name").isin(list(place_names)))
    if weekdays is not None:
        rows = rows.where(F.col("day_of_week").isin(list(weekdays)))
    if bands is not None:
        rows = rows.where(F.col("band").isin(list(bands)))
    pts = latest_place_points(places).withColumnRenamed("display_name", "place_name")
    return (rows.join(pts, ["place_id", "place_name"], "left")
            .select("base_date", "base_hour", "place_id", "place_name", "day_of_week", "population_nearby",
                    "popularity_index", "band", F.col("pt.lat").alias("lat"), F.col("pt.lng").alias("lng")))


def suppress_dashboard(slice_: DataFrame, k: int = 10) -> DataFrame:
    """Mask nearby population below ``k`` and everything derived from it."""
    small = F.coalesce(F.col("population_nearby") < F.lit(int(k)), F.lit(False))
    return slice_.select(
        "base_date", "base_hour", "place_id", "place_name", "day_of_week",
        F.when(~small, F.col("population_nearby")).alias("population_nearby"),
        F.when(~small, F.col("popularity_index")).alias("popularity_index"),
        F.when(~small, F.col("band")).alias("band"), "lat", "lng", small.alias("masked"))


def busiest_hours(mart: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest hours of each place on each weekday by mean index."""
    means = (mart.where(F.col("popularity_index").isNotNull())
             .groupBy("place_id", "day_of_week", "base_hour")
             .agg(F.avg("popularity_index").alias("avg_index")))
    w = Window.partitionBy("place_id", "day_of_week").orderBy(F.col("avg_index").desc(), F.col("base_hour"))
    return (means.select("place_id", "day_of_week", F.row_number().over(w).alias("rank"), "base_hour", "avg_index")
            .where(F.col("rank") <= int(n)))


SEX_GROUPS = [("male", "male_count"), ("female", "female_count")]
AGE_GROUPS = [("10", "age_10"), ("20", "age_20"), ("30", "age_30"), ("40", "age_40"), ("50", "age_50"),
              ("60_plus", "age_60_plus")]


def demographic_mix(facts: DataFrame) -> DataFrame:
    """Sex and age counts per area and hour, each with its share of the row's total."""
    def total(groups):
        return sum((F.coalesce(F.col(c), F.lit(0)) for _, c in groups), F.lit(0))

    def entries(dimension, groups, tot):
        return [F.struct(F.lit(dimension).alias("dimension"), F.lit(g).alias("group_name"),
                         F.col(c).alias("count"),
                         F.try_divide(F.col(c).cast("double"), F.nullif(tot.cast("double"), F.lit(0.0))).alias("share"))
                for g, c in groups]

    rows = facts.select("area_id", "base_date", "base_hour",
                        F.explode(F.array(*entries("sex", SEX_GROUPS, total(SEX_GROUPS)),
                                          *entries("age", AGE_GROUPS, total(AGE_GROUPS)))).alias("m"))
    return rows.select("area_id", "base_date", "base_hour", "m.dimension", "m.group_name", "m.count", "m.share")


def day_type_profile(mart: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean index and population per place and hour for weekdays, weekends and holidays."""
    hol = holidays.select("base_date").distinct().withColumn("_hol", F.lit(True))
    dow = F.dayofweek("base_date")
    day_type = (F.when(F.col("_hol"), "holiday").when(dow.isin(1, 7), "weekend").otherwise("weekday"))
    return (mart.join(hol, "base_date", "left")
            .groupBy("place_id", day_type.alias("day_type"), "base_hour")
            .agg(F.avg("popularity_index").alias("avg_index"), F.avg("population_nearby").alias("avg_population"),
                 F.count(F.lit(1)).alias("rows")))


def weather_lift(enriched: DataFrame) -> DataFrame:
    """Mean nearby population under each weather against other weather, per place and hour."""
    rows = enriched.where(F.col("weather").isNotNull())
    per = (rows.groupBy("place_id", "base_hour", "weather")
           .agg(F.count(F.lit(1)).alias("rows_with"), F.sum("population_nearby").alias("sum_with")))
    tot = (rows.groupBy("place_id", "base_hour")
           .agg(F.count(F.lit(1)).alias("n_all"), F.sum("population_nearby").alias("sum_all")))
    j = per.join(tot, ["place_id", "base_hour"])
    rows_without = F.col("n_all") - F.col("rows_with")
    mean_with = F.col("sum_with") / F.col("rows_with")
    mean_without = F.try_divide((F.col("sum_all") - F.col("sum_with")).cast("double"),
                                F.nullif(rows_without.cast("double"), F.lit(0.0)))
    return j.select("place_id", "base_hour", "weather", "rows_with", rows_without.alias("rows_without"),
                    mean_with.alias("mean_with"), mean_without.alias("mean_without"),
                    F.try_divide(mean_with, F.nullif(mean_without, F.lit(0.0))).alias("lift"))


def event_lift(enriched: DataFrame) -> DataFrame:
    """Mean nearby population on event days against days without, per place and hour."""
    on = F.col("event_name").isNotNull()
    g = (enriched.groupBy("place_id", "base_hour")
         .agg(F.count_if(on).alias("rows_with"), F.count_if(~on).alias("rows_without"),
              F.avg(F.when(on, F.col("population_nearby"))).alias("mean_with"),
              F.avg(F.when(~on, F.col("population_nearby"))).alias("mean_without"))
         .where(F.col("rows_with") > 0))
    return g.select("place_id", "base_hour", "rows_with", "rows_without", "mean_with", "mean_without",
                    F.try_divide(F.col("mean_with"), F.nullif(F.col("mean_without"), F.lit(0.0))).alias("lift"))


def spend_correlation(facts: DataFrame, spend: DataFrame) -> DataFrame:
    """Pearson correlation of hourly footfall and card spend per area and category."""
    s = (spend.distinct()
         .select("area_id", "base_date", F.col("base_hour").cast("bigint").alias("base_hour"),
                 F.lower(F.trim(F.col("category"))).alias("category"), "amount")
         .where(F.col("category").isNotNull())
         .groupBy("area_id", "category", "base_date", "base_hour").agg(F.sum("amount").alias("spend")))
    p = facts.select("area_id", "base_date", "base_hour", effective_population().alias("population"))
    pairs = s.join(p, ["area_id", "base_date", "base_hour"])
    g = (pairs.groupBy("area_id", "category")
         .agg(F.count(F.lit(1)).alias("pairs"),
              F.covar_pop("population", "spend").alias("cov"),
              F.stddev_pop("population").alias("sx"), F.stddev_pop("spend").alias("sy")))
    corr = F.when((F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("cov") / (F.col("sx") * F.col("sy")))
    return g.select("area_id", "category", "pairs", corr.alias("correlation"))


def robust_anomalies(mart: DataFrame, z: float = 3.5) -> DataFrame:
    """Rows whose nearby population is far from the place-hour median by robust z-score.

    Median and MAD are exact window aggregates over one (place, hour) partition,
    which holds one row per date and name, so both share one exchange.
    """
    w = Window.partitionBy("place_id", "base_hour")
    with_median = mart.withColumn("median", F.median("population_nearby").over(w))
    scored = (with_median
              .withColumn("mad", F.median(F.abs(F.col("population_nearby") - F.col("median"))).over(w))
              .withColumn("robust_z", F.try_divide(F.lit(0.6745) * (F.col("population_nearby") - F.col("median")),
                                                   F.nullif(F.col("mad"), F.lit(0.0)))))
    return (scored.where(F.abs(F.col("robust_z")) > F.lit(float(z)))
            .select("place_id", "place_name", "base_date", "base_hour", "population_nearby", "median", "mad",
                    "robust_z"))


def approx_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of nearby population per place and hour."""
    q = F.percentile_approx("population_nearby", [0.5, 0.9], accuracy)
    return (mart.groupBy("place_id", "base_hour")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("place_id", "base_hour", "rows", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def seasonal_mean_forecast(mart: DataFrame, cutoff: _dt.date, horizon_days: int = 7) -> DataFrame:
    """Mean past population of the same place, weekday and hour, for each day of the horizon."""
    cut = F.lit(cutoff).cast("date")
    train = mart.where(F.col("base_date") < cut)
    means = (train.groupBy("place_id", F.dayofweek("base_date").alias("dow"), "base_hour")
             .agg(F.avg("population_nearby").alias("predicted_population")))
    peaks = train.groupBy("place_id").agg(F.max("population_nearby").alias("peak"))
    days = (mart.sparkSession.range(1)
            .select(F.explode(F.sequence(cut, F.date_add(cut, int(horizon_days) - 1))).alias("base_date"))
            .withColumn("dow", F.dayofweek("base_date")))
    return (means.join(days, "dow").join(peaks, "place_id")
            .select("place_id", "base_date", "base_hour", "predicted_population",
                    ratio_index(F.col("predicted_population"), F.col("peak")).alias("predicted_index")))


def forecast_errors(mart: DataFrame, forecast: DataFrame, cutoff: _dt.date, horizon_days: int = 7) -> DataFrame:
    """MAE and RMSE per place and overall ('*') on the forecast period."""
    cut = F.lit(cutoff).cast("date")
    actual = mart.where((F.col("base_date") >= cut) & (F.col("base_date") <= F.date_add(cut, int(horizon_days) - 1)))
    pairs = (actual.join(forecast.select("place_id", "base_date", "base_hour", "predicted_population"),
                         ["place_id", "base_date", "base_hour"])
             .withColumn("err", F.col("predicted_population") - F.col("population_nearby")))
    aggs = [F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("err")).alias("mae"),
            F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse")]
    per_place = pairs.groupBy("place_id").agg(*aggs)
    overall = pairs.agg(*aggs).select(F.lit("*").alias("place_id"), "pairs", "mae", "rmse")
    return per_place.unionByName(overall)


def zone_popularity_index(zone_hours: DataFrame) -> DataFrame:
    """Zone population per hour scored 0-100 against the zone's own peak, with
    the zone's hour-of-day average; the zone-level counterpart of the mart."""
    by_zone = Window.partitionBy("zone_id")
    by_hour = Window.partitionBy("zone_id", "base_hour")
    return zone_hours.select(
        "zone_id", "kind", "base_date", "base_hour", "population",
        ratio_index(F.col("population"), F.max("population").over(by_zone)).alias("popularity_index"),
        F.avg("population").over(by_hour).alias("baseline_avg"))


def congestion_label_ranges(facts: DataFrame) -> DataFrame:
    """Per area and reported congestion label: how many hours carry it and the
    effective population range behind it (labels trimmed, lower-cased, spaces
    to '_'; hours without a label are left out)."""
    label = F.regexp_replace(F.lower(F.trim(F.col("congestion_level"))), " +", "_")
    pop = effective_population()
    return (facts.select("area_id", label.alias("congestion_level"), pop.alias("population"))
            .where(F.col("congestion_level").isNotNull() & (F.col("congestion_level") != ""))
            .groupBy("area_id", "congestion_level")
            .agg(F.count(F.lit(1)).alias("hours"), F.min("population").alias("min_population"),
                 F.avg("population").alias("avg_population"), F.max("population").alias("max_population")))
