"""The warehouse by catalog name, and the repair of days from the archive."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crowdlens.operators import popularity as pop
from crowdlens.plans import warehouse
from crowdlens.sources.tables import SCHEMAS, read_table
from crowdlens.sources.versions import read_current


@pytest.fixture
def catalog(spark):
    """The session's catalog, left without the names that the test adds; their files stay."""
    yield spark.catalog
    spark.sql("DROP VIEW IF EXISTS location_mart.v_place_population_500m")
    for namespace in ("location_raw", "location_stg", "location_mart"):
        for table in spark.catalog.listTables(namespace):
            if not table.isTemporary:
                spark.sql(f"DROP TABLE {namespace}.{table.name}")


def test_every_layer_is_readable_by_name_from_another_session(spark, catalog, odd, tmp_path):
    first = {r["relation"]: r["row_count"] for r in warehouse.publish_warehouse(spark, odd, str(tmp_path)).collect()}
    second = {r["relation"]: r["row_count"] for r in warehouse.publish_warehouse(spark, odd, str(tmp_path)).collect()}
    assert first == second and len(first) == 8
    assert first["v_place_population_500m"] == first["fact_place_popularity_hourly"] > 0
    other = spark.newSession()
    view = other.table("location_mart.v_place_population_500m")
    want = pop.nearby_population(other.table("location_mart.dim_place"), other.table("location_mart.fact_population_hourly"))
    assert view.exceptAll(want.select(*view.columns)).isEmpty() and want.select(*view.columns).exceptAll(view).isEmpty()


def test_repair_replaces_only_rebuilt_hours(spark, tmp_path):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    body = lambda n: json.dumps({"rows": [{"area_id": "a", "area_name": "A+B", "population_total": n}]})
    tables = {  # made-up polls: two within one second share a key, and the later one counts
        "responses": [("r1", "seoul_population", "A+B", at(1), 200, body(10), None),
                      ("r2", "seoul_population", "A+B", at(1).replace(microsecond=5), 200, body(20), None)],
        "dim_area": [("a", "A+B", 37.5, 127.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    day = dt.date(2026, 3, 2)
    old = {"area_id": "a", "area_name": "A+B", "base_date": day, "base_time": at(1), "loaded_at": at(2), "population_total": 999,
           "geom": {"lng": 127.0, "lat": 37.5}}
    source = "seoul_citydata_ppltn"
    facts = [{**old, "base_hour": 10, "source": source}, {**old, "base_hour": 10, "source": source},
             {**old, "base_hour": 10, "source": "telco_grid"}, {**old, "base_hour": 11, "source": source}]
    schema = SCHEMAS["fact_population_hourly"]
    spark.createDataFrame([tuple(f.get(c) for c in schema.names) for f in facts], schema).write.parquet(f"{tmp_path}/fact_population_hourly.parquet")
    place = {"place_id": "p", "display_name": "P", "lat": 37.5, "lng": 127.0, "updated_at": at(0)}
    schema = SCHEMAS["dim_place"]
    spark.createDataFrame([tuple(place.get(c) for c in schema.names)], schema).write.parquet(f"{tmp_path}/dim_place.parquet")

    mart = warehouse.reprocess_days_from_archive(spark, str(tmp_path), lake=f"{tmp_path}/lake")
    assert {r["base_hour"]: r["population_nearby"] for r in mart.collect()} == {10: 20 + 999, 11: 999}
    stored = read_current(spark, f"{tmp_path}/lake/fact_population_hourly")
    assert stored.count() == 3
    assert stored.where(F.col("population_total") == 20).count() == 1
    assert read_table(spark, str(tmp_path), "fact_population_hourly").count() == 4
