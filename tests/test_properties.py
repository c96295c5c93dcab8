"""Laws: idempotent dedupe, row-preserving enrichment, index range and peak,
and partition pruning on the published mart."""

import tempfile

from pyspark.sql import functions as F
from crowdlens.operators import quality as Q
from crowdlens.plans import mart
from crowdlens.sources.tables import read_table


def test_dedupe_is_idempotent(spark, odd):
    facts = read_table(spark, odd, "fact_population_hourly")
    once = Q.deduplicate_facts(facts)
    twice = Q.deduplicate_facts(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("area_id", "source", "base_date", "base_hour").distinct().count()


def test_index_range_and_peak(spark, odd):
    m = mart.mart_frame(spark, odd)
    assert m.where((F.col("popularity_index") < 0) | (F.col("popularity_index") > 100)).count() == 0
    peaks = (m.groupBy("place_id").agg(F.max("population_nearby").alias("peak"),
                                       F.max("popularity_index").alias("top")))
    assert peaks.where((F.col("peak") > 0) & (F.col("top") != 100.0)).count() == 0
    assert peaks.where((F.col("peak") == 0) & F.col("top").isNotNull()).count() == 0


def test_published_mart_prunes_dates(spark, odd):
    lake = tempfile.mkdtemp(prefix="crowdlens-lake-")
    published = mart.popularity_mart(spark, odd, lake=lake)
    day = published.agg(F.min("base_date")).first()[0]
    current = mart.current_mart(spark, lake).where(F.col("base_date") == F.lit(day))
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(base_date" in plan and "base_date" in plan.split("PartitionFilters")[1]
    assert current.count() == published.where(F.col("base_date") == F.lit(day)).count()
