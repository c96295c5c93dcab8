"""Comparisons of footfall between places: shares of an area's population, opening
hours, and week against week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions import json as J
from crowdlens.functions.geo import is_usable, place_point, point
from crowdlens.functions.population import effective_population
from crowdlens.operators.radius import radius_pairs
from crowdlens.operators.spatial import latest_places

WEEK_MINUTES = 7 * 24 * 60
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def visit_share(places: DataFrame, areas: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Share of each area's hourly population attributed to every place in range.

    A place weighs one plus its number of reviews; distance within the range
    doesn't matter.  ``areas`` holds one fact row per area and hour, so shares of
    such a row add up to 1.  ``place_population`` sums a place over its areas.
    """
    located = (latest_places(places)
               .select("place_id", place_point(F.col("geom"), F.col("lat"), F.col("lng")).alias("p"),
                       (1 + F.greatest(F.coalesce("user_rating_count", F.lit(0)), F.lit(0))).alias("weight"))
               .where(is_usable(F.col("p"))))
    located = located.select("place_id", "weight", F.col("p.lng").alias("left_lng"), F.col("p.lat").alias("left_lat"))
    usable = areas.where(is_usable(F.col("geom")))
    pairs = radius_pairs(located.select(point(F.col("left_lng"), F.col("left_lat")).alias("left_point")),
                         usable.select(F.col("geom").alias("right_point")), radius_m)
    links = located.join(pairs, ["left_lng", "left_lat"]).select("place_id", "weight", "right_lng", "right_lat")
    total = links.groupBy("right_lng", "right_lat").agg(F.sum("weight").alias("total"))
    shares = (links.join(total, ["right_lng", "right_lat"])
              .select("place_id", F.col("right_lng").alias("lng"), F.col("right_lat").alias("lat"),
                      (F.col("weight") / F.col("total")).alias("share")))
    hours = usable.select("area_id", "base_date", "base_hour", F.col("geom.lng").alias("lng"),
                          F.col("geom.lat").alias("lat"), effective_population().alias("population"))
    attributed = F.col("population") * F.col("share")
    by_place = Window.partitionBy("place_id", "base_date", "base_hour")
    return (hours.join(shares, ["lng", "lat"])
            .select("area_id", "place_id", "base_date", "base_hour", "share", attributed.alias("attributed_population"))
            .withColumn("place_population", F.sum("attributed_population").over(by_place)))


def place_hours(mart: DataFrame) -> DataFrame:
    """Footfall per place, date and hour: the mean over the names the place goes by."""
    return mart.groupBy("place_id", "base_date", "base_hour").agg(F.avg("population_nearby").alias("footfall"))


def _week_minute(time: Column) -> Column:
    """Minute of the week, from Sunday 00:00; NULL without an integer day and hour."""
    part = lambda name: J.as_integer(J.field(time, f"$.{name}"))
    return part("day") * 1440 + part("hour") * 60 + F.coalesce(part("minute"), F.lit(0))


def opening_periods(places: DataFrame) -> DataFrame:
    """Each place's valid periods as (place_id, opens, closes) in minutes of the week.

    A period without a close never ends, which is a whole week here; one that
    closes at or before its opening closes in the week after.
    """
    periods = F.try_variant_get(J.field(J.parse(F.col("regular_opening_hours")), "$.periods"), "$", "array<variant>")
    close = J.field(F.col("period"), "$.close")
    endless = close.isNull() | J.is_json_null(close)
    return (latest_places(places).select("place_id", F.explode(periods).alias("period"))
            .select("place_id", _week_minute(J.field(F.col("period"), "$.open")).alias("opens"),
                    endless.alias("endless"), _week_minute(close).alias("ends"))
            .where(F.col("opens").isNotNull() & (F.col("endless") | F.col("ends").isNotNull()))
            .select("place_id", "opens",
                    F.when(F.col("endless"), F.col("opens") + WEEK_MINUTES)
                    .when(F.col("ends") <= F.col("opens"), F.col("ends") + WEEK_MINUTES)
                    .otherwise(F.col("ends")).alias("closes")))


def open_hours(mart: DataFrame, places: DataFrame) -> DataFrame:
    """Footfall near each place while it is open and while it is closed.

    Hours are first summed into the 168 slots of a week, so what meets the
    opening periods doesn't grow with the calendar.  The missed slot is the
    closed one with the highest mean footfall, the earlier from Monday on ties.
    """
    monday_first = F.weekday("base_date")
    slots = (place_hours(mart).groupBy("place_id", monday_first.alias("day"), "base_hour")
             .agg(F.sum("footfall").alias("total"), F.count("footfall").alias("hours")))
    periods = (opening_periods(places).groupBy("place_id")
               .agg(F.collect_set(F.struct("opens", "closes")).alias("periods")))
    minute = (F.col("day") + 1) % 7 * 1440 + F.col("base_hour") * 60
    within = lambda p, m: (m >= p["opens"]) & (m < p["closes"])
    is_open = F.exists("periods", lambda p: within(p, minute) | within(p, minute + WEEK_MINUTES))
    mean = F.col("total") / F.col("hours")
    rank = F.when(~F.col("open"), F.struct(mean.alias("mean"), (-F.col("day")).alias("d"), (-F.col("base_hour")).alias("h")))
    part = lambda col, open_: F.sum(F.when(F.col("open") == F.lit(open_), F.col(col)))
    found = (slots.join(periods, "place_id").withColumn("open", is_open)
             .groupBy("place_id")
             .agg((part("total", True) / part("hours", True)).alias("avg_open"),
                  (part("total", False) / part("hours", False)).alias("avg_closed"),
                  F.try_divide(F.coalesce(part("total", True), F.lit(0.0)), F.sum("total")).alias("open_share"),
                  F.max(rank).alias("missed")))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return found.select("place_id", "avg_open", "avg_closed", "open_share",
                        F.get(names, -F.col("missed.d")).alias("missed_day"), (-F.col("missed.h")).alias("missed_hour"))


def weekly_trend(mart: DataFrame) -> DataFrame:
    """Footfall of each place and week against the week before, over hours that both have.

    A week starts on Monday.  Rows are dealt by place once: the hours, their
    counterparts seven days earlier and the weeks are all found within a place.
    """
    week_ago = (Window.partitionBy("place_id", "base_hour").orderBy(F.unix_date("base_date"))
                .rangeBetween(-7, -7))
    hours = place_hours(mart.select("place_id", "base_date", "base_hour", "population_nearby").repartition("place_id"))
    both = (hours.withColumnRenamed("footfall", "now").withColumn("before", F.max("now").over(week_ago))
            .where("now is not null and before is not null"))
    return (both.groupBy("place_id", F.to_date(F.date_trunc("week", "base_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("now").alias("avg_population"),
                 F.avg("before").alias("previous_avg"))
            .withColumn("change", F.try_divide("avg_population", "previous_avg") - 1))
