"""Versioned table publication on plain Parquet folders.

A published table is a folder of versions, ``<table>/v_<stamp>_<id>``.  Each
version is written by one Spark job; Spark's output committer writes the
``_SUCCESS`` marker only after every task has committed, so readers take the
newest version that carries the marker.  Replacing a table therefore never
touches the version being read, and a failed or interrupted write leaves the
previous version published.  Old versions are kept; expiring them is left to
the storage lifecycle policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_path(table_dir: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v_{stamp}_{uuid.uuid4().hex[:8]}"


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v_"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return versions[-1] if versions else None


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
            sort_within: list[str] | None = None, rebalance_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path.

    ``rebalance_by`` groups rows by those columns before the write so each task
    writes few folders; adaptive execution coalesces small groups and splits a
    large one (a busy date) over several tasks.  ``sort_within`` clusters rows
    inside each file for min/max skipping.
    """
    path = new_version_path(table_dir)
    out = df
    if rebalance_by:
        out = out.hint("rebalance", *rebalance_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str, schema=None, columns: list[str] | None = None) -> DataFrame:
    """Read the newest committed version of a table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(version)
    # Partition columns come back last; restore the declared order.
    return df.select(*columns) if columns else df


def publish_parts(df: DataFrame, table_dir: str, part: str, parts: list[int]) -> None:
    """Replace the given ``parts`` of a table in one step; all other parts stay where they are.

    ``df`` holds every row of these parts, told apart by its whole-number column ``part``.  The rows go to a
    new folder, and a new version of the table's list of parts, of one row each, then points there.
    Readers follow the newest complete list, so they never see some parts new and some old.
    """
    spark = df.sparkSession
    path = publish(df, f"{table_dir}/rows", partition_by=[part], rebalance_by=[part])
    fs, jpath = _fs(spark, path)
    written = {int(s.getPath().getName().split("=")[1]): s.getPath().toString()
               for s in fs.listStatus(jpath) if s.isDirectory()}
    kept = {k: v for k, v in list_parts(spark, table_dir).items() if k not in parts}
    publish(spark.createDataFrame(list((kept | written).items()), "part int, path string").coalesce(1), f"{table_dir}/parts")


def list_parts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder that holds each part of a table written by ``publish_parts``."""
    version = current_version(spark, f"{table_dir}/parts")
    rows = [] if version is None else spark.read.schema("part int, path string").parquet(version).collect()
    return {r.part: r.path for r in rows}


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """The table's current rows, or those of the given ``parts``."""
    paths = [v for k, v in list_parts(spark, table_dir).items() if parts is None or k in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
