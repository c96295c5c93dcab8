"""Typed readers for the landed, master, fact and context tables.

Every table is one Parquet dataset named after the table below a root folder
(``<root>/<name>.parquet``).  Reading with an explicit schema keeps the column
order and types stable whatever wrote the files, and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])

COUNT_COLUMNS = [
    "min_population", "max_population", "population_total", "male_count", "female_count",
    "age_10", "age_20", "age_30", "age_40", "age_50", "age_60_plus",
]


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` with simple types only."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "responses": _schema(
        "run_id string, source string, name string, collected_at timestamp, "
        "http_status int, body string, error string"),
    "fact_population_hourly": T.StructType(
        [T.StructField("base_time", T.TimestampType()),
         T.StructField("base_date", T.DateType()),
         T.StructField("base_hour", T.LongType()),
         T.StructField("area_id", T.StringType()),
         T.StructField("area_name", T.StringType()),
         T.StructField("source", T.StringType()),
         T.StructField("congestion_level", T.StringType()),
         T.StructField("congestion_message", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
        + [T.StructField("geom", POINT), T.StructField("loaded_at", T.TimestampType())]),
    "dim_place": T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("place_resource_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("geom", POINT),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("rating", T.DoubleType()),
        T.StructField("user_rating_count", T.LongType()),
        T.StructField("regular_opening_hours", T.StringType()),
        T.StructField("business_status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "dim_area": _schema("area_id string, area_name string, lat double, lng double"),
    "targets": _schema("source string, name string"),
    "zones": T.StructType([
        T.StructField("zone_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("ring", T.ArrayType(POINT)),
    ]),
    "dim_event": _schema(
        "event_id bigint, event_name string, start_date date, end_date date, lat double, lng double"),
    "ridership": _schema(
        "station_id string, lat double, lng double, base_date date, base_hour bigint, "
        "boardings bigint, alightings bigint"),
    "card_spend": _schema(
        "area_id string, base_date date, base_hour bigint, category string, amount bigint"),
    "holidays": _schema("base_date date, name string"),
    "weather_hourly": _schema(
        "base_date date, base_hour bigint, weather string, temperature double"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
