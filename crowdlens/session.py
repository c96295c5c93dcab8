"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Decode JSON objects with repeated keys like a standard decoder: last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app: str = "crowdlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that size scans and shuffles to the input.

    File splits of ``target_partition_bytes``; an initial shuffle width of about
    one partition per split (at least three per core), which adaptive execution
    then coalesces toward the advisory size; skewed join partitions are split
    when they exceed five times the median.
    """
    splits = max(1, -(-int(input_bytes) // target_partition_bytes))
    shuffle = max(3 * int(total_cores), splits)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
    }


def lake_root(spark: SparkSession, lake: str | None = None) -> str:
    """Root folder of the tables the jobs publish.

    An explicit argument wins, then the ``crowdlens.lake.dir`` setting, then a
    folder under the session's warehouse directory, which a cluster points at
    shared storage.
    """
    if lake:
        return lake.rstrip("/")
    configured = spark.conf.get("crowdlens.lake.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/crowdlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs never pick a machine-local folder themselves; a session without the
    setting is a configuration error outside tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def cut_lineage(spark: SparkSession, df, fallback_dir: str):
    """Materialise ``df`` once and return a DataFrame reading the stored copy.

    Uses a reliable ``checkpoint()`` into ``spark.checkpoint.dir`` when the
    session names one (shared storage on a cluster, so lost executors do not
    lose it); otherwise writes a table under ``fallback_dir`` and reads it back.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    from crowdlens.sources.versions import publish

    return spark.read.parquet(publish(df, fallback_dir))


def stream_checkpoint(spark: SparkSession, lake: str, name: str) -> str:
    """Checkpoint folder of one streaming query: under ``spark.checkpoint.dir``
    when the session names one, else beside the tables in the lake."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = configured.rstrip("/") if configured else f"{lake.rstrip('/')}/_checkpoints"
    return f"{base}/{name}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when the session has none."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)
