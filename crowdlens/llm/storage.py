"""Tables kept between the steps of a job, in a folder that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession) -> str:
    """A path for new files below the session's ``spark.checkpoint.dir``, which all executors share.

    A session that names no such folder gets an error: a temporary one would be each machine's own.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return f"{shared.rstrip('/')}/{uuid.uuid4()}"


def stored(df: DataFrame) -> DataFrame:
    """The frame, computed once, written to a new shared folder and read back.

    What follows starts from the files, so a lost executor never costs more than the step it was in.
    The folder's own cleaning policy removes the files.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
