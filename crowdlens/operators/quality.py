"""Data-quality checks over responses, facts and the masters.

Each check is a grouped aggregate or a windowed comparison written with
built-in expressions.  Ordered comparisons go through
``sequences.consecutive_pairs`` so a busy target or area never lands in a
single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.clock import minutes_between, utc_clock, utc_date, utc_hour
from crowdlens.operators.responses import classify
from crowdlens.operators.sequences import consecutive_pairs

COUNT_FIELDS = ["population_total", "male_count", "female_count", "age_10", "age_20", "age_30",
                "age_40", "age_50", "age_60_plus"]


def response_health(responses: DataFrame) -> DataFrame:
    """Fetch health per source and UTC hour, failures split by class."""
    return health_counts(classify(responses))


def health_counts(decoded: DataFrame, windowed: bool = False) -> DataFrame:
    """Health counts from decoded responses (``source, collected_at, http_status, ok``).

    ``windowed`` groups by event-time windows, which tell a stream when an hour is complete.
    """
    status = F.col("http_status")
    cls = (F.when(status.isNull(), "transport")
           .when(status.between(400, 499), "client")
           .when(status >= 500, "server")
           .when(~F.col("ok"), "payload")
           .otherwise("ok"))
    at = F.col("window.start") if windowed else F.col("collected_at")
    hour = [utc_date(at).alias("collected_date"), utc_hour(at).cast("int").alias("collected_hour")]
    if windowed:
        groups = decoded.select("source", "collected_at", cls.alias("cls")).groupBy("source", F.window("collected_at", "1 hour"))
    else:
        groups = decoded.select("source", *hour, cls.alias("cls")).groupBy("source", "collected_date", "collected_hour")
        hour = ["collected_date", "collected_hour"]
    g = groups.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("cls") == "ok").alias("ok"),
                   F.count_if(F.col("cls") == "client").alias("client_errors"),
                   F.count_if(F.col("cls") == "server").alias("server_errors"),
                   F.count_if(F.col("cls") == "transport").alias("transport_errors"),
                   F.count_if(F.col("cls") == "payload").alias("payload_errors"))
    return g.select("source", *hour, "total", "ok", "client_errors", "server_errors", "transport_errors", "payload_errors",
                    (F.col("total") - F.col("ok")).alias("failures"),
                    ((F.col("total") - F.col("ok")) / F.col("total")).alias("failure_rate"))


def _poll_pairs(responses: DataFrame, series: list[str]) -> DataFrame:
    polls = responses.select(*series, "collected_at").distinct()
    return consecutive_pairs(polls, series, "collected_at",
                             F.date_trunc("hour", utc_clock(F.col("collected_at"))))


def collection_gaps(responses: DataFrame, max_gap_minutes: float = 20.0) -> DataFrame:
    """Consecutive polls of one target further apart than ``max_gap_minutes``."""
    pairs = _poll_pairs(responses, ["source", "name"]).where(F.col("prev_order").isNotNull())
    gap = minutes_between(F.col("collected_at"), F.col("prev_order"))
    return (pairs.select("source", "name", F.col("prev_order").alias("gap_start"),
                         F.col("collected_at").alias("gap_end"), gap.alias("gap_minutes"))
            .where(F.col("gap_minutes") > F.lit(float(max_gap_minutes))))


def daily_quality_report(responses: DataFrame) -> DataFrame:
    """Daily scorecard per source: failure rate, silent targets, longest polling gap."""
    c = classify(responses).withColumn("collected_date", utc_date(F.col("collected_at")))
    per_name = (c.groupBy("source", "collected_date", "name")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("ok")).alias("f"),
                     F.max(F.col("ok").cast("int")).alias("any_ok")))
    polls = c.select("source", "collected_date", "name", "collected_at").distinct()
    pairs = consecutive_pairs(polls, ["source", "collected_date", "name"], "collected_at",
                              F.date_trunc("hour", utc_clock(F.col("collected_at"))))
    gaps = (pairs.where(F.col("prev_order").isNotNull())
            .groupBy("source", "collected_date")
            .agg(F.max(minutes_between(F.col("collected_at"), F.col("prev_order"))).alias("max_gap_minutes")))
    daily = (per_name.groupBy("source", "collected_date")
             .agg(F.sum("n").alias("responses"), F.sum("f").alias("failures"),
                  F.count(F.lit(1)).alias("targets_polled"),
                  F.count_if(F.col("any_ok") == 0).alias("targets_without_success")))
    return (daily.join(gaps, ["source", "collected_date"], "left")
            .select("source", "collected_date", "responses", "failures",
                    (F.col("failures") / F.col("responses")).alias("failure_rate"),
                    "targets_polled", "targets_without_success", "max_gap_minutes"))


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def target_freshness(targets: DataFrame, responses: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """Latest attempt and success per configured target, and minutes since success."""
    as_of_c = _as_ts(as_of)
    c = classify(responses).where(F.col("collected_at") <= as_of_c)
    last = (c.groupBy("source", "name")
            .agg(F.max("collected_at").alias("last_attempt_at"),
                 F.max(F.when(F.col("ok"), F.col("collected_at"))).alias("last_success_at")))
    return (targets.select("source", "name").distinct()
            .join(last, ["source", "name"], "left")
            .select("source", "name", "last_attempt_at", "last_success_at",
                    minutes_between(as_of_c, F.col("last_success_at")).alias("minutes_since_success")))


def targets_due(targets: DataFrame, responses: DataFrame, as_of: _dt.datetime | Column,
                ttl_days: int = 7) -> DataFrame:
    """Targets never fetched successfully, or not within ``ttl_days`` before ``as_of``."""
    as_of_c = _as_ts(as_of)
    ok = classify(responses).where(F.col("ok") & (F.col("collected_at") <= as_of_c))
    last = ok.groupBy("source", "name").agg(F.max("collected_at").alias("last_success_at"))
    horizon = as_of_c - F.make_dt_interval(F.lit(int(ttl_days)))
    return (targets.select("source", "name").distinct()
            .join(last, ["source", "name"], "left")
            .select("source", "name", "last_success_at",
                    (F.col("last_success_at").isNull() | (F.col("last_success_at") < horizon)).alias("due")))


def deduplicate(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One deterministic survivor per key: the row with the largest ``order``.

    ``order`` lists columns compared left to right (wrap a column in ``-`` or a
    descending rank expression for "smallest wins").  It is a partial
    ``max_by`` aggregate, so a hot key is combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*rest), F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])).alias("r")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in df.columns])


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """One row per area, source, date and hour: latest ``loaded_at``, then latest ``base_time``.

    A partial ``max_by`` aggregate, so a hot area is combined map-side.
    """
    return deduplicate(facts, ["area_id", "source", "base_date", "base_hour"],
                       [F.col("loaded_at"), F.col("base_time")])


def flag_abnormal(facts: DataFrame, ratio: float = 3.0) -> DataFrame:
    """Zero observations and jumps of at least ``ratio`` from the previous observation."""
    value = F.coalesce(F.col("population_total"), F.col("max_population"))
    obs = (deduplicate_facts(facts)
           .select("area_id", "source", "base_time", "base_date", "base_hour", value.alias("value"))
           .where(F.col("value").isNotNull()))
    keyed = consecutive_pairs(obs, ["area_id", "source"], "base_time",
                              F.date_trunc("day", utc_clock(F.col("base_time"))), value="value",
                              carry=["base_date", "base_hour"])
    prev = F.col("prev_value")
    change = F.when(prev > 0, F.col("value").cast("double") / prev.cast("double"))
    r = float(ratio)
    flag = (F.when(F.col("value") == 0, F.lit("zero"))
            .when((prev > 0) & ((change >= F.lit(r)) | (change <= F.lit(1.0 / r))), F.lit("jump")))
    return (keyed.select("area_id", "source", "base_time", "base_date", "base_hour", "value",
                         prev.alias("previous"), change.alias("change"), flag.alias("flag"))
            .where(F.col("flag").isNotNull()))


def missing_hours(facts: DataFrame, start_date: _dt.date, end_date: _dt.date) -> DataFrame:
    """Local hours with no row, per area and source, between two dates inclusive.

    The expected hours are generated per series with ``explode(sequence(...))``
    and compared with an anti join; no cross join is planned.
    """
    series = facts.select("area_id", "source").distinct()
    expected = (series
                .select("area_id", "source",
                        F.explode(F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
                        .alias("base_date"))
                .select("area_id", "source", "base_date",
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("base_hour")))
    present = facts.select("area_id", "source", "base_date", F.col("base_hour").cast("bigint")).distinct()
    return expected.join(present, ["area_id", "source", "base_date", "base_hour"], "left_anti")


def suppress_small(facts: DataFrame, k: int = 10) -> DataFrame:
    """Mask counts below ``k`` and the female share derived from them."""
    d = deduplicate_facts(facts)
    masked = {c: F.when(F.col(c) >= F.lit(int(k)), F.col(c)) for c in COUNT_FIELDS}
    suppressed = sum((F.when(F.col(c).isNotNull() & masked[c].isNull(), 1).otherwise(0) for c in COUNT_FIELDS),
                     F.lit(0))
    out = d.select("area_id", "source", "base_date", "base_hour",
                   *[masked[c].alias(c) for c in COUNT_FIELDS], suppressed.cast("int").alias("suppressed"))
    share = F.try_divide(F.col("female_count").cast("double"),
                         F.nullif((F.col("male_count") + F.col("female_count")).cast("double"), F.lit(0.0)))
    return out.select("area_id", "source", "base_date", "base_hour", *COUNT_FIELDS,
                      share.alias("female_share"), "suppressed")


def check_coordinates(places: DataFrame, areas: DataFrame,
                      bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Flag NULL, NaN, swapped, out-of-range and out-of-box coordinates.

    ``bbox`` is ``(min_lat, min_lng, max_lat, max_lng)``, bounds inclusive.
    """
    rows = (places.select(F.lit("dim_place").alias("table_name"), F.col("place_id").alias("row_id"), "lat", "lng")
            .unionByName(areas.select(F.lit("dim_area").alias("table_name"), F.col("area_id").alias("row_id"),
                                      "lat", "lng")))
    lat, lng = F.col("lat"), F.col("lng")
    issue = F.when(lat.isNull() | lng.isNull(), "null").when(F.isnan(lat) | F.isnan(lng), "nan")
    if bbox is not None:
        min_lat, min_lng, max_lat, max_lng = (float(b) for b in bbox)
        inside = lat.between(min_lat, max_lat) & lng.between(min_lng, max_lng)
        swapped_inside = lng.between(min_lat, max_lat) & lat.between(min_lng, max_lng)
        issue = issue.when(~inside & swapped_inside, "swapped")
    issue = issue.when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), "out_of_range")
    if bbox is not None:
        issue = issue.when(~inside, "outside_bbox")
    return rows.select("table_name", "row_id", "lat", "lng", issue.otherwise("ok").alias("issue"))
