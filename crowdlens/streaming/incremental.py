"""Collection as a stream: landed responses become raw tables, archived payloads and a list of errors.

Each micro-batch decodes its responses once and stores them; every other output is read from there.
Responses that an earlier batch has decoded are dropped by comparing keys on the batch's collection dates
only.  All outputs of a batch lie in folders named by its id, or under the payload's own object key, so a
batch that is tried again replaces what it had written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdlens.functions.clock import utc_date
from crowdlens.operators import responses as R
from crowdlens.sources import archive as A
from crowdlens.streaming.landing import filesystem, read_landing, start

DECODED = "decoded_responses"
ERRORS = "response_errors"


class ResponseIngest:
    """The tables that one streaming ingest maintains below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, table: str) -> DataFrame | None:
        """All batches of a table, or None while no batch has written a row."""
        path = f"{self.root}/{table}"
        fs, jpath = filesystem(self.spark, path)
        if not fs.exists(jpath):
            return None
        try:
            return self.spark.read.option("basePath", path).parquet(path)
        except AnalysisException:
            # Only empty batches so far: partitioned writes of no rows leave no files.
            return None

    def outcomes(self) -> DataFrame | None:
        """One row per distinct response: ``ok``, or ``error`` with its text."""
        decoded = self.read(DECODED)
        return None if decoded is None else decoded.select(
            *R.RESPONSE_KEY, F.when(F.col("ok"), "ok").otherwise("error").alias("outcome"), "error")

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write one batch's rows by collection date, in place of an earlier attempt."""
        df.write.mode("overwrite").partitionBy("collected_date").parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = R.classify(batch).withColumn("collected_date", utc_date(F.col("collected_at")))
        seen = self.read(DECODED)
        if seen is not None:
            dates = [r[0] for r in batch.select(utc_date(F.col("collected_at"))).distinct().collect()]
            earlier = seen.where((F.col("batch_id") != batch_id) & F.col("collected_date").isin(dates))
            fresh = fresh.join(earlier.select(*R.RESPONSE_KEY), R.RESPONSE_KEY, "left_anti")
        self._write(fresh, DECODED, batch_id)
        decoded = self.read(DECODED)
        if decoded is None:
            return
        decoded = decoded.where(F.col("batch_id") == batch_id)
        self._write(R.place_search_raw(decoded), "google_places_raw", batch_id)
        self._write(R.population_raw(decoded), "seoul_realtime_population", batch_id)
        errors = decoded.where(~F.col("ok")).select(*R.RESPONSE_KEY, "http_status", "error", "collected_date")
        self._write(errors, ERRORS, batch_id)
        # One document per key: a batch tried again rewrites the same files.
        A.write_documents(R.archive_rows(decoded), f"{self.root}/archive")


def run(spark: SparkSession, landing: str, root: str, checkpoint: str, every: str | None = None,
        max_files_per_trigger: int | None = None) -> tuple[ResponseIngest, StreamingQuery]:
    """Start the ingest over ``landing``: all that has landed, then stop; or ``every`` so often, such as "10 minutes"."""
    ingest = ResponseIngest(spark, root)
    return ingest, start(read_landing(spark, landing, max_files_per_trigger), ingest.process, checkpoint, every)
