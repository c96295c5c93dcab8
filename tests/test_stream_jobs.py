"""The streaming jobs as users call them: side by side, again after a stop, and with late rows."""

import datetime as dt
import glob
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from crowdlens.plans import streams
from crowdlens.sources.tables import SCHEMAS, read_table
from crowdlens.streaming.event_time import FILES_A_DATE, EventTable


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _poll(area, hour, minute, total):
    """One made-up population response of an area, observed at ``hour``:``minute`` UTC."""
    at = dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    row = {"area_id": area, "area_name": area, "observed_at": f"{at:%Y-%m-%dT%H:%M:00Z}", "population_total": str(total)}
    return ("r", "seoul_population", f"{area}{hour}{minute}", at, 200, json.dumps({"rows": [row]}), None)


def test_late_rows_are_emitted_again_and_open_hours_wait(spark):
    scratch = tempfile.mkdtemp(prefix="crowdlens-late-")
    spark.createDataFrame([("A", "A", 37.5, 127.0), ("B", "B", 37.6, 127.1)], SCHEMAS["dim_area"]).write.parquet(f"{scratch}/dim_area.parquet")
    # No place is anywhere near, so the hours that close reach none.
    read_table(spark, _root(), "dim_place").limit(0).write.parquet(f"{scratch}/dim_place.parquet")
    landed = [[_poll("A", 12, 50, 10)], [_poll("A", 14, 5, 30)], [_poll("A", 14, 6, 31)],
              [_poll("B", 12, 5, 20), _poll("A", 12, 55, 11)], [_poll("B", 14, 7, 40)]]
    for k, rows in enumerate(landed):
        spark.createDataFrame(rows, SCHEMAS["responses"]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        time.sleep(0.01)
    again = streams.replay_late_rows(spark, scratch, f"{scratch}/landing")
    # 12:00 closed with A's first poll. Its later poll and B's only one came too late; 14:00 is open.
    assert sorted((r.area_id, r.base_hour, r.population_total) for r in again.collect()) == [("A", 21, 11), ("B", 21, 20)]


def test_a_batch_adds_few_files_to_a_date(spark):
    scratch = tempfile.mkdtemp(prefix="crowdlens-files-")
    schema = spark.createDataFrame([], "k bigint, day date").schema
    table = EventTable(spark, f"{scratch}/t", schema, ["k"], F.col("k"), "day")
    rows = spark.range(400).select(F.col("id").alias("k"), F.lit(dt.date(2026, 3, 2)).alias("day")).repartition(20)
    assert table.append(rows, 0).count() == 400
    assert 1 <= len(glob.glob(f"{scratch}/t/day=2026-03-02/batch_id=0/*.parquet")) <= FILES_A_DATE
