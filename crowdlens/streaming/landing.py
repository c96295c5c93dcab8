"""Landed responses as a stream, and how its queries are started."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdlens.sources.tables import SCHEMAS


def filesystem(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed responses under ``path`` (a folder, or a single file)."""
    fs, jpath = filesystem(spark, path)
    reader = spark.readStream.schema(SCHEMAS["responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        reader = reader.option("pathGlobFilter", jpath.getName())
        return reader.parquet(jpath.getParent().toString())
    return reader.parquet(path)


def start(rows: DataFrame, process: Callable[[DataFrame, int], object], checkpoint: str,
          every: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``process``: all that has landed, then stop; or ``every`` so often, such as "10 minutes".

    Progress lives in ``checkpoint``, so a stopped job resumes where it left off.
    """
    def one(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)

    writer = rows.writeStream.foreachBatch(one).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
