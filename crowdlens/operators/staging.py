"""Staging and loading: from raw payloads to typed hits, the place master and the
hourly population fact.

Payloads are parsed once into ``VARIANT`` and read with strictly typed getters;
arrays become rows with ``posexplode``.  "Latest row wins" selections are
``min_by``/``max_by`` aggregates over an ordering struct, which Spark combines
map-side, so a place or area polled far more often than others never lands in
one task whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions import json as J
from crowdlens.functions.clock import local_clock, utc_date
from crowdlens.functions.geo import is_usable, point
from crowdlens.functions.text import nfc, strip_space
from crowdlens.operators.responses import PLACES, PLACES_RAW_SOURCE, POPULATION, POPULATION_RAW_SOURCE
from crowdlens.sources.tables import COUNT_COLUMNS, SCHEMAS

STG_PLACE_COLUMNS = [
    "run_id", "collected_at", "query", "position", "place_id", "display_name", "formatted_address",
    "lat", "lng", "types", "rating", "user_rating_count", "regular_opening_hours", "business_status",
]

# Field masks for place search hits: the staged columns each mask keeps.
FIELD_MASKS = {
    "minimal": ["place_id", "formatted_address", "lat", "lng", "types"],
    "dashboard": ["place_id", "formatted_address", "lat", "lng", "types", "display_name"],
    "commercial": ["place_id", "formatted_address", "lat", "lng", "types", "display_name", "rating",
                   "user_rating_count", "regular_opening_hours", "business_status"],
}

FACT_COLUMNS = [f.name for f in SCHEMAS["fact_population_hourly"].fields]


def _elements(rows: DataFrame, array: Column, keep: list[str]) -> DataFrame:
    return (rows.select(*keep, F.posexplode(F.try_variant_get(array, "$", "array<variant>")).alias("position", "e"))
            .where(J.is_object(F.col("e"))))


def stage_places(classified: DataFrame) -> DataFrame:
    """One typed row per search hit that is a JSON object, in each successful place response."""
    ok = classified.where(F.col("ok") & (F.col("source") == PLACES))
    places = J.field(J.parse_checked(F.col("body")), "$.places")
    with_array = ok.select("run_id", "collected_at", F.col("name").alias("query"), places.alias("places"))
    hits = _elements(with_array.where(J.is_array(F.col("places"))), F.col("places"),
                     ["run_id", "collected_at", "query"])
    e = F.col("e")
    return hits.select(
        "run_id", "collected_at", "query", F.col("position").cast("int").alias("position"),
        J.as_string(J.field(e, "$.id")).alias("place_id"),
        J.as_string(J.field(e, "$.displayName.text")).alias("display_name"),
        J.as_string(J.field(e, "$.formattedAddress")).alias("formatted_address"),
        J.as_double(J.field(e, "$.location.latitude")).alias("lat"),
        J.as_double(J.field(e, "$.location.longitude")).alias("lng"),
        J.as_string_array(J.field(e, "$.types")).alias("types"),
        J.as_double(J.field(e, "$.rating")).alias("rating"),
        J.as_integer(J.field(e, "$.userRatingCount")).alias("user_rating_count"),
        J.as_json_text(J.field(e, "$.regularOpeningHours")).alias("regular_opening_hours"),
        J.as_string(J.field(e, "$.businessStatus")).alias("business_status"))


def select_place_fields(hits: DataFrame, mask: str = "commercial") -> DataFrame:
    """Project staged hits to a documented field mask."""
    if mask not in FIELD_MASKS:
        raise ValueError(f"unknown field mask {mask!r}")
    return hits.select("run_id", "collected_at", "position", *FIELD_MASKS[mask])


def build_dim_place(master: DataFrame, hits: DataFrame) -> DataFrame:
    """Upsert search sightings into the place master: one row per place.

    The latest candidate supplies the attributes (ties: a hit beats a master
    row, then the smaller run id, then the smaller position); ``created_at`` is
    the first sighting and ``updated_at`` the last.
    """
    attrs = ["place_resource_name", "display_name", "formatted_address", "lat", "lng", "geom", "types",
             "rating", "user_rating_count", "regular_opening_hours", "business_status", "source"]
    from_hits = hits.where(F.col("place_id").isNotNull()).select(
        "place_id",
        F.concat(F.lit("places/"), F.col("place_id")).alias("place_resource_name"),
        "display_name", "formatted_address", "lat", "lng",
        F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), point(F.col("lng"), F.col("lat"))).alias("geom"),
        "types", "rating", "user_rating_count", "regular_opening_hours", "business_status",
        F.lit(PLACES_RAW_SOURCE).alias("source"),
        F.col("collected_at").alias("first_seen"),
        F.col("collected_at").alias("seen_at"),
        F.lit(0).alias("kind_rank"), "run_id", "position")
    from_master = master.select(
        "place_id", *attrs,
        F.col("created_at").alias("first_seen"),
        F.col("updated_at").alias("seen_at"),
        F.lit(1).alias("kind_rank"), F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("int").alias("position"))
    candidates = from_hits.unionByName(from_master)
    # min_by over this struct picks the latest time, then hits, then the
    # smaller run id and position; NULL run ids only occur on master rows.
    order = F.struct((-F.unix_micros("seen_at")).alias("t"), "kind_rank", "run_id", "position")
    merged = (candidates.groupBy("place_id")
              .agg(F.min_by(F.struct(*attrs), order).alias("a"),
                   F.min("first_seen").alias("created_at"),
                   F.max("seen_at").alias("updated_at")))
    return merged.select("place_id", *[F.col(f"a.{c}").alias(c) for c in attrs], "created_at", "updated_at")


def _observed_at(text: Column) -> Column:
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$")
    local = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    return (F.when(iso, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
            .when(local, F.try_to_timestamp(F.concat(text, F.lit(" +09:00")), F.lit("yyyy-MM-dd HH:mm XXX"))))


def _count(v: Column) -> Column:
    digits = F.regexp_extract(F.try_variant_get(v, "$", "string"), r"^\s*(-?[0-9]+)\s*$", 1)
    return J.once(J.kind(v), lambda kind: (
        F.when(kind == "STRING", digits.try_cast("bigint"))
        .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))))


def _congestion_level(text: Column) -> Column:
    return F.replace(F.lower(strip_space(text)), F.lit(" "), F.lit("_"))


POPULATION_FIELDS = ["observed_at", *COUNT_COLUMNS]


def population_elements(classified: DataFrame, parse: Callable[[Column], Column] = J.parse_checked) -> DataFrame:
    """Each object in ``rows`` of successful population payloads, as a variant ``e``.

    A payload is parsed in the generator alone.  A filter on what it holds would parse it once more.
    With ``parse=J.parse`` that is also where bodies are checked, so ``ok`` may be true of broken ones.
    """
    ok = classified.where((F.col("source") == POPULATION) & F.col("ok"))
    rows = J.once(parse(F.col("body")), lambda v: F.when(J.is_object(v), F.try_variant_get(v, "$.rows", "array<variant>")))
    return (ok.select("run_id", "collected_at", F.col("name").alias("request_name"), F.posexplode(rows).alias("position", "e"))
            .where(J.is_object(F.col("e"))))


def _text(name: str) -> Column:
    return J.once(J.field(F.col("e"), f"$.{name}"), J.as_string)


def population_sightings(elements: DataFrame) -> DataFrame:
    """Area and time of each payload row, typed; the rest stays in the variant ``e`` for ``read_details``."""
    return elements.select(
        "run_id", "collected_at", "request_name", F.col("position").cast("int").alias("position"),
        _text("area_id").alias("area_id"), J.once(_text("observed_at"), _observed_at).alias("observed_at"), "e")


def read_details(rows: DataFrame) -> DataFrame:
    """Put typed name, congestion and count columns in place of the variant ``e``.

    The counts are typed as one array: an expression for each would make more code than the JVM compiles.
    """
    kept = [c for c in rows.columns if c != "e"]
    typed = rows.select(
        *kept, _text("area_name").alias("area_name"), _congestion_level(_text("congestion_level")).alias("congestion_level"),
        _text("congestion_message").alias("congestion_message"),
        F.transform(F.array(*[J.field(F.col("e"), f"$.{c}") for c in COUNT_COLUMNS]), _count).alias("counts"))
    return typed.select(
        *kept, strip_space(nfc(F.col("area_name"))).alias("area_name"), "congestion_level", "congestion_message",
        *[F.col("counts")[i].alias(c) for i, c in enumerate(COUNT_COLUMNS)])


def stage_population(classified: DataFrame) -> DataFrame:
    """Typed time, area, congestion and count columns from each payload row."""
    return read_details(population_sightings(population_elements(classified))).select(
        "run_id", "collected_at", "request_name", "position", "area_id", "area_name", "observed_at",
        "congestion_level", "congestion_message", *COUNT_COLUMNS)


def payload_cast_errors(classified: DataFrame) -> DataFrame:
    """Per UTC day and field: staged rows, and values present but not typable."""
    e = F.col("e")
    typed = {"observed_at": _observed_at(J.as_string(J.field(e, "$.observed_at")))}
    typed.update({c: _count(J.field(e, f"$.{c}")) for c in COUNT_COLUMNS})

    def bad(name: str) -> Column:
        raw = J.field(e, f"$.{name}")
        return raw.isNotNull() & ~J.is_json_null(raw) & typed[name].isNull()

    per_day = (population_elements(classified)
               .groupBy(utc_date(F.col("collected_at")).alias("collected_date"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(bad(n)).alias(n) for n in POPULATION_FIELDS]))
    long = per_day.unpivot(["collected_date", "rows"], POPULATION_FIELDS, "field", "bad")
    return long.select("collected_date", "field", "rows", F.col("bad").cast("bigint").alias("bad"),
                       (F.col("bad") / F.col("rows")).alias("bad_rate"))


def hourly_population(staged: DataFrame, areas: DataFrame,
                      loaded_at: _dt.datetime | Column | None = None,
                      offset_hours: int = 9) -> DataFrame:
    """Latest snapshot per area and local hour, located by the area master.

    Latest event time wins, then the later collection, the smaller run id and
    the smaller position.  Event time is the observation time, else the
    collection time; the local calendar is UTC+``offset_hours``.
    """
    local = local_clock(F.col("event_time"), offset_hours)
    rows = (timed_rows(staged).withColumn("base_date", F.to_date(local))
            .withColumn("base_hour", F.hour(local).cast("bigint")))
    return locate_hours(latest_snapshots(rows, ["area_id", "base_date", "base_hour"]), areas, loaded_at)


def timed_rows(staged: DataFrame) -> DataFrame:
    """Staged rows of a known area with their event time: the observation time, else the collection time."""
    return (staged.where(F.col("area_id").isNotNull())
            .withColumn("event_time", F.coalesce(F.col("observed_at"), F.col("collected_at"))))


SNAPSHOT_COLUMNS = ["event_time", "collected_at", "run_id", "position", "area_name", "congestion_level",
                    "congestion_message", *COUNT_COLUMNS]


def snapshot_order(event_time: str = "event_time") -> Column:
    """Of two snapshots of an area's hour, the one with the smaller value counts."""
    return F.struct((-F.unix_micros(event_time)).alias("t"), (-F.unix_micros("collected_at")).alias("c"),
                    "run_id", "position")


def latest_snapshots(rows: DataFrame, by: list[str]) -> DataFrame:
    """The snapshot that counts for each group of timed rows.

    Of rows that still hold their variant ``e``, only these snapshots are read in full.
    """
    unread = "e" in rows.columns
    kept = ["event_time", "collected_at", "run_id", "position", "e"] if unread else SNAPSHOT_COLUMNS
    latest = (rows.groupBy(*by).agg(F.min_by(F.struct(*kept), snapshot_order()).alias("r"))
              .select(*by, *[F.col(f"r.{c}").alias(c) for c in kept]))
    return read_details(latest) if unread else latest


def locate_hours(latest: DataFrame, areas: DataFrame, loaded_at: _dt.datetime | Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Hourly fact rows from the latest snapshots, with the area master's names and points."""
    area_point = point(F.col("a_lng"), F.col("a_lat"))
    located = areas.select("area_id", strip_space(F.col("area_name")).alias("a_name"),
                           F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"))
    if loaded_at is None:
        loaded = F.current_timestamp()
    elif isinstance(loaded_at, Column):
        loaded = loaded_at
    else:
        loaded = F.lit(loaded_at).cast("timestamp")
    joined = latest.join(located, "area_id", "left")
    return joined.select(
        F.col("event_time").alias("base_time"), "base_date", "base_hour", "area_id",
        F.coalesce(F.col("a_name"), F.col("area_name")).alias("area_name"),
        F.lit(POPULATION_RAW_SOURCE).alias("source"),
        "congestion_level", "congestion_message", *COUNT_COLUMNS,
        F.when(is_usable(area_point), area_point).alias("geom"),
        loaded.alias("loaded_at"), *keep)


DEFAULT_PRIORITY = ("seoul_citydata_ppltn", "telco_grid", "sensor_counter")


def source_rank(priority: list[str] | tuple[str, ...] = DEFAULT_PRIORITY) -> Column:
    """Position of a row's source in the priority list; unlisted sources share the place after it."""
    pos = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("source"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(priority) + 1))


def conform_sources(deduped: DataFrame, priority: list[str] | tuple[str, ...] | None = DEFAULT_PRIORITY) -> DataFrame:
    """Keep one source per area and hour by priority; unlisted sources rank after
    listed ones, by label.  An empty priority list keeps every row."""
    if priority is not None and len(priority) == 0:
        return deduped
    rank = source_rank(priority or DEFAULT_PRIORITY)
    key = ["area_id", "base_date", "base_hour"]
    rest = [c for c in deduped.columns if c not in key]
    picked = (deduped.groupBy(*key)
              .agg(F.min_by(F.struct(*rest), F.struct(rank.alias("rank"), F.col("source"))).alias("r")))
    return picked.select(*[F.col(c) if c in key else F.col(f"r.{c}").alias(c) for c in deduped.columns])


def calibrate_sources(deduped: DataFrame, priority: list[str] | tuple[str, ...] = DEFAULT_PRIORITY) -> DataFrame:
    """Hourly population per area from its main feed, with gaps filled from other feeds at its level.

    An area's main feed is its best-ranked one.  Another feed's factor is the
    ratio of the two sums over the hours that both have; without such hours, or
    with a sum of 0, the feed isn't used.  The feeds of one hour travel as one
    row, so only sums per area and feed are joined back.
    """
    value = F.coalesce("population_total", "max_population")
    hours = (deduped.select("area_id", "base_date", "base_hour", source_rank(priority).alias("rank"), "source", value.alias("value"))
             .where("value is not null")
             .groupBy("area_id", "base_date", "base_hour")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "source", "value"))).alias("feeds")))
    first = F.get("feeds", F.lit(0))
    main = hours.groupBy("area_id").agg(F.min(F.struct(first["rank"].alias("rank"), first["source"].alias("source"))).alias("m"))
    hours = hours.join(main.select("area_id", F.col("m.source").alias("main")), "area_id")
    first_is_main = first["source"] == F.col("main")
    sums = (hours.where(first_is_main)
            .select("area_id", "main", first["value"].alias("level"), F.explode("feeds").alias("feed"))
            .groupBy("area_id", "main", F.col("feed.source").alias("source"))
            .agg(F.sum("level").alias("level"), F.sum("feed.value").alias("own")))
    factor = (F.when(F.col("source") == F.col("main"), 1.0)
              .when((F.col("level") != 0) & (F.col("own") != 0), F.col("level") / F.col("own")))
    factors = (sums.select("area_id", "source", factor.alias("factor")).where("factor is not null")
               .groupBy("area_id").agg(F.map_from_entries(F.collect_list(F.struct("source", "factor"))).alias("factors")))
    chosen = F.get(F.filter("feeds", lambda f: F.map_contains_key("factors", f["source"])), F.lit(0))
    return (hours.join(factors, "area_id")
            .select("area_id", "base_date", "base_hour", "main", "factors", chosen.alias("c")).where("c is not null")
            .select("area_id", "base_date", "base_hour", "c.source", F.element_at("factors", F.col("c.source")).alias("factor"), "c.value", "main")
            .select("area_id", "base_date", "base_hour", "source", "factor", (F.col("value") * F.col("factor")).alias("population"),
                    (F.col("source") != F.col("main")).alias("filled")))
