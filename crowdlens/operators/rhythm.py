"""Groups of areas with a similar daily rhythm, such as office, leisure or residential."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.population import effective_population

#: Starts of the clustering; the tightest result stays.
STARTS = 8


def rhythm_profiles(areas: DataFrame) -> DataFrame:
    """Each area's mean population per hour on working days, then on weekends, over their mean.

    ``profile`` has 48 values, or is NULL for an area without population at any of these hours.
    """
    slot = F.when(F.weekday("base_date") >= 5, 24).otherwise(0) + F.col("base_hour")
    means = (areas.groupBy("area_id", slot.cast("int").alias("slot")).agg(F.avg(effective_population()).alias("mean"))
             .groupBy("area_id")
             .agg(F.array_sort(F.collect_list(F.when(F.col("slot").between(0, 47), F.struct("slot", "mean")))).alias("m")))
    values = F.transform("m", lambda x: x["mean"])
    level = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / 48
    return means.select("area_id", F.when((F.size("m") == 48) & (level > 0), F.transform(values, lambda x: x / level)).alias("profile"))


def rhythm_groups(profiles: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """Deal the areas into ``k`` groups of like profiles.

    Returns (area_id, group_id, distance) for all areas, and the groups' mean
    profiles as (group_id, areas, profile).  ``profiles`` is read several times,
    so it should be a stored table.  With fewer distinct profiles than ``k``,
    each is a group of its own.
    """
    usable = profiles.where("profile is not null")
    distinct = usable.select("profile").distinct().limit(k + 1).count()
    if distinct <= k:
        names = usable.groupBy("profile").agg(F.min("area_id").alias("first")).orderBy("first").limit(k).collect()
        known = profiles.sparkSession.createDataFrame(
            [(r["profile"], n) for n, r in enumerate(names, 1)], "profile array<double>, group_id int")
        grouped = usable.join(known, "profile").select("area_id", "group_id", "profile")
    else:
        points = usable.select("area_id", "profile", array_to_vector("profile").alias("features")).orderBy("area_id").persist()
        models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-9).fit(points) for seed in range(1, STARTS + 1)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        points.unpersist()
        grouped = best.transform(points).select("area_id", (F.col("prediction") + 1).alias("group_id"), "profile")
    means = (grouped.select("group_id", F.posexplode("profile").alias("slot", "value"))
             .groupBy("group_id", "slot").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("areas"))
             .groupBy("group_id")
             .agg(F.max("areas").alias("areas"), F.array_sort(F.collect_list(F.struct("slot", "value"))).alias("m"))
             .select("group_id", "areas", F.transform("m", lambda x: x["value"]).alias("profile")))
    gaps = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    near = (grouped.join(means.select("group_id", F.col("profile").alias("mean")), "group_id")
            .select("area_id", "group_id", F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda a, x: a + x)).alias("distance")))
    return profiles.select("area_id").join(near, "area_id", "left"), means
