"""The popularity mart: nearby population per place and hour, scored 0-100.

The chain is one lazy plan:

``backfill_geom`` -> ``nearby_population`` (radius join + sum) ->
``popularity_index`` (hour-of-day baseline and all-time peak per place).

Rules kept on purpose:

* Effective population is the total, else the maximum, else 0; zero is a value.
* Every matching pair of place row and fact row adds up: duplicate place rows,
  repeated facts, every source and every area in range count in full.
* Places or hours with no fact in range have no row ("missing is not zero").
* The peak spans the place's whole history, so a new peak rescales every
  earlier row of that place; a zero peak gives a NULL index.
* The place name is a grouping key but not a window key: two names of one id
  give two rows that share baseline and peak.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.geo import is_usable, place_point
from crowdlens.functions.population import effective_population, english_weekday, ratio_index
from crowdlens.operators.radius import radius_pairs

MART_COLUMNS = [
    "base_date", "base_hour", "place_id", "place_name", "source", "population_nearby",
    "popularity_index", "baseline_avg", "day_of_week", "is_holiday", "weather", "event_name",
    "loaded_at",
]


#: Over how many join keys a point's days are spread.
SPREAD = 8
#: A date of the stored mart is written by one task for each so many tasks of a shuffle.
DATE_SHARE = 16
HOURS = [f"h{h}" for h in range(24)]


def backfill_geom(places: DataFrame) -> DataFrame:
    """Fill ``geom`` from ``lng``/``lat`` where it is NULL and both are present.

    An existing point wins.  Row count and every other column are unchanged, and
    applying it twice is the same as applying it once.
    """
    filled = F.coalesce(
        F.col("geom"),
        F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(),
               F.struct(F.col("lng").alias("lng"), F.col("lat").alias("lat"))))
    return places.withColumn("geom", filled)


def located_places(places: DataFrame) -> DataFrame:
    """Place rows with a usable point, as ``place_id, place_name, place_point``."""
    pt = place_point(F.col("geom"), F.col("lat"), F.col("lng"))
    return (places.select("place_id", F.col("display_name").alias("place_name"), pt.alias("place_point"))
            .where(is_usable(F.col("place_point"))))


def place_fact_links(places: DataFrame, facts: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Which fact points are in range of which place rows.

    Returns ``place_id, place_name, copies, fact_lng, fact_lat`` where ``copies``
    is the number of identical place rows, so sums stay multiset-exact without
    joining every duplicate row to every fact.
    """
    located = located_places(places)
    place_groups = (located.groupBy("place_id", "place_name",
                                    F.col("place_point.lng").alias("place_lng"),
                                    F.col("place_point.lat").alias("place_lat"))
                    .agg(F.count(F.lit(1)).alias("copies")))
    fact_points = facts.select(F.col("geom").alias("right_point"))
    pairs = radius_pairs(located.select(F.col("place_point").alias("left_point")), fact_points,
                         radius_m)
    return (place_groups
            .join(pairs, (place_groups.place_lng == pairs.left_lng)
                  & (place_groups.place_lat == pairs.left_lat), "inner")
            .select("place_id", "place_name", "copies",
                    F.col("right_lng").alias("fact_lng"), F.col("right_lat").alias("fact_lat")))


def _tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def nearby_days(places: DataFrame, facts: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Sum of effective population within ``radius_m``: a row per place, name and date, with a column for each hour.

    Facts are first summed per point and hour (a map-side-combined aggregate),
    so the join back to the place links sees a point-hour once however many
    sources, reloads or polls landed there.  A point's day travels as one row:
    what is shuffled after the join is a row for each link and day.  The join key
    also carries the day modulo ``SPREAD`` (each link is listed once for each), so
    a point within reach of very many places spreads its fan-out over several tasks.

    The numbers of tasks are set.  Merging them by the size of what they read would
    give a task too many sums to hold, as a point's day becomes one for each place
    near it, and too many hours to sort.  Days come dealt by place, so windows over
    a place need no further shuffle.  Hours beyond 0 to 23 belong to further blocks
    of the same date.
    """
    usable = facts.where(is_usable(F.col("geom")))
    hour = F.col("base_hour").cast("bigint")
    days = (usable.groupBy(F.col("geom.lng").alias("fact_lng"), F.col("geom.lat").alias("fact_lat"),
                           "base_date", F.floor(hour / 24).alias("block"))
            .agg(*[F.sum(F.when(F.pmod(hour, F.lit(24)) == h, effective_population())).alias(c) for h, c in enumerate(HOURS)])
            .withColumn("spread", F.coalesce(F.pmod(F.unix_date("base_date"), F.lit(SPREAD)), F.lit(0))))
    links = (place_fact_links(places, usable, radius_m)
             .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    met = ["fact_lng", "fact_lat", "spread"]
    sums = (days.repartition(_tasks(places), *met).join(links.repartition(_tasks(places), *met), met, "inner")
            .groupBy("place_id", "place_name", "base_date", "block")
            .agg(*[F.sum(F.col("copies") * F.col(c)).alias(c) for c in HOURS]))
    return sums.repartition(_tasks(places), "place_id")


def nearby_population(places: DataFrame, facts: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Sum of effective population within ``radius_m`` per place, name, date and hour; see ``nearby_days``."""
    return (nearby_days(places, facts, radius_m)
            .select("place_id", "place_name", "base_date", "block", F.posexplode(F.array(*HOURS)).alias("h", "population_500m"))
            .where(F.col("population_500m").isNotNull())
            .select("place_id", "place_name", "base_date", (F.col("block") * 24 + F.col("h")).alias("base_hour"), "population_500m"))


def _loaded_at(loaded_at: _dt.datetime | Column | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(loaded_at).cast("timestamp")


def _mart_row(peak: Column, mean: Column, loaded_at: _dt.datetime | Column | None) -> list[Column]:
    pop = F.col("population_500m")
    return [
        F.col("base_date"),
        F.col("base_hour").cast("bigint").alias("base_hour"),
        F.col("place_id"),
        F.col("place_name"),
        F.lit("population_500m").alias("source"),
        pop.cast("bigint").alias("population_nearby"),
        ratio_index(pop, peak).alias("popularity_index"),
        mean.alias("baseline_avg"),
        english_weekday(F.col("base_date")).alias("day_of_week"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("weather"),
        F.lit(None).cast("string").alias("event_name"),
        _loaded_at(loaded_at).alias("loaded_at"),
    ]


def popularity_index(nearby: DataFrame, loaded_at: _dt.datetime | Column | None = None) -> DataFrame:
    """Score each place-hour against the place's all-time peak.

    Both windows partition by ``place_id`` (the hour-of-day window refines it),
    so Spark plans a single exchange for the two.  A window partition holds one
    place's hours, which grows with the calendar span, not with the fact volume.
    """
    pop = F.col("population_500m")
    return nearby.select(*_mart_row(F.max(pop).over(Window.partitionBy("place_id")),
                                    F.avg(pop).over(Window.partitionBy("place_id", "base_hour")), loaded_at))


def mart_by_date(days: DataFrame, loaded_at: _dt.datetime | Column | None = None) -> DataFrame:
    """The mart of ``nearby_days``, dealt by date for a table that is stored by date.

    Days are scored and dealt whole, and become hours where they are written: a
    shuffle of the mart's own rows would repeat names and labels for each hour.
    """
    by_place, by_block = Window.partitionBy("place_id"), Window.partitionBy("place_id", "block")
    scored = days.select("place_id", "place_name", "base_date", "block", F.array(*HOURS).alias("sums"),
                         F.max(F.greatest(*HOURS)).over(by_place).alias("peak"),
                         F.array(*[F.avg(c).over(by_block) for c in HOURS]).alias("means"))
    tasks = _tasks(days)
    dealt = scored.repartition(tasks, "base_date", F.pmod(F.xxhash64("place_id"), F.lit(-(-tasks // DATE_SHARE))))
    hours = (dealt.select("place_id", "place_name", "base_date", "block", "peak", F.posexplode(F.arrays_zip("sums", "means")).alias("h", "v"))
             .where(F.col("v.sums").isNotNull())
             .select("place_id", "place_name", "base_date", (F.col("block") * 24 + F.col("h")).alias("base_hour"),
                     F.col("v.sums").alias("population_500m"), "peak", F.col("v.means").alias("mean")))
    return hours.select(*_mart_row(F.col("peak"), F.col("mean"), loaded_at))


def popularity_mart(places: DataFrame, facts: DataFrame, radius_m: float = 500.0,
                    loaded_at: _dt.datetime | Column | None = None) -> DataFrame:
    """The full mart from a place master and an hourly population fact."""
    return popularity_index(nearby_population(backfill_geom(places), facts, radius_m), loaded_at)


def baseline_index(mart: DataFrame) -> DataFrame:
    """Index of each mart row against its hour-of-day average; may exceed 100."""
    return mart.select(
        "place_id", "place_name", "base_date", "base_hour", "population_nearby", "baseline_avg",
        ratio_index(F.col("population_nearby"), F.col("baseline_avg")).alias("baseline_index"))


def merge_increment(old_mart: DataFrame, places: DataFrame, facts: DataFrame, increment: DataFrame,
                    radius_m: float = 500.0, loaded_at: _dt.datetime | Column | None = None,
                    store: Callable[[DataFrame], DataFrame] = lambda reached: reached) -> DataFrame:
    """Upsert an increment of facts into a published mart.

    Every place within ``radius_m`` of an increment fact is rescored over its
    full history (``facts`` holds all facts, increment included): a late row, a
    new peak or a new hour changes that place's earlier rows too.  Rows of
    places the increment does not reach are carried over unchanged, their
    ``loaded_at`` included.  All rows come dealt by date.

    ``store`` may write the ids of the reached places and read them back.  Spark
    then knows their size and need not shuffle the old mart to meet a few of them.
    """
    master = backfill_geom(places)
    reached = store(place_fact_links(master, increment.where(is_usable(F.col("geom"))), radius_m).select("place_id").distinct())
    fresh = mart_by_date(nearby_days(master.join(reached, "place_id", "left_semi"), facts, radius_m), loaded_at)
    kept = old_mart.join(reached, "place_id", "left_anti").hint("rebalance", "base_date")
    return kept.select(*MART_COLUMNS).unionByName(fresh.select(*MART_COLUMNS))
