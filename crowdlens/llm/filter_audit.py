"""Show how filters interact: what each one removes depends on which ran before it.

Five filters have 120 orders, yet whether a document survives depends only on the set of filters applied,
and of these there are 32. Spark therefore reduces the corpus to a count for each part and combination
of failed filters. A walk through all sets of filters, each one filter away from the one before, then
finds the survivors of every set, and each step of an order is the difference of two of them.

The filters: A, under 50 words; B, few distinct words; C, many capital letters; D, signs that prose
seldom has; E, a copy of a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.words import pieces

FILTERS = "ABCDE"
FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text: str) -> int:
    """Which of the filters A to D a text fails, as bits from the lowest on."""
    data, words, distinct = text.encode(), 0, set()
    for piece in pieces(data):
        found = piece.split()
        words += len(found)
        distinct.update(found)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (words < FEWEST_WORDS)
        | (100 * len(distinct) < LEAST_DISTINCT_PERCENT * words) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (len(data.translate(None, SIGNS)) < len(data)) << 3
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's failures, and a 128-bit name that equal texts share."""
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        failed = pa.array([failures(text) for text in texts], pa.int32())
        same = pa.array([xxhash.xxh3_128_digest(text.encode()) for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], failed, same], ["doc_id", "part", "failed", "same"])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at each place of every order, for each value of the column ``part``.

    Returns ``part`` (null: an empty string), ``filter_order``, ``step`` (from 1) and counts of documents
    in that part: ``kept`` after the step, ``removed`` in it, ``redundant`` (failing the step's filter,
    removed before), ``unique_fails`` (failing this filter alone), ``good_lost`` and ``toxic_lost``
    (removed in the step, with ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley``, what the filter
    removes summed over all orders.

    Every row counts. Rows with one text and one id are not copies of each other. A row without an id
    is a copy where a row with one has its text. A null text counts as an empty one, and an id with
    several labels is good or toxic where one of them says so. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = rows.mapInArrow(_judged, "doc_id long, part string, failed int, same binary")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = (
        judged.groupBy("doc_id", "part", "failed", "same")
        .agg(F.count("*").alias("n"))
        .join(marks, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(False)).cast("long") for c in ("good", "toxic")})
    )
    # Copies shrink to one row for each part and label before the first of them is looked for.
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    copies = marked.groupBy("same", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("all"), F.min(F.struct(place.alias("place"), "n")).alias("least")
    )
    first = F.min("least.place").over(Window.partitionBy("same"))
    originals = F.when(F.col("least.place").eqNullSafe(first), F.col("least.n")).otherwise(0)
    copied = F.col("copy") > 0
    cells = (
        copies.withColumn("originals", originals)
        .withColumn("copy", F.explode(F.array(F.lit(0), F.lit(_COPY))))
        .withColumn("mask", F.col("failed").bitwiseOR(F.col("copy")))
        .withColumn("n", F.when(copied, F.col("all") - F.col("originals")).otherwise(F.col("originals")))
        .groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )
    table = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return table.mapInArrow(_all_orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` (one row of counts for each combination of failed filters) under each set of filters.

    The sets follow each other in Gray code, so a single filter is switched on or off at a time. Each
    combination counts its failures among the filters that are on; when that number leaves or reaches
    zero, its documents leave or join the running survivors.
    """
    masks = np.arange(len(cells))
    active, running = np.zeros(len(cells), np.int64), cells.sum(0)
    states, chosen = np.empty_like(cells), 0
    states[0] = running
    for step in range(1, len(cells)):
        switched = step & -step
        chosen ^= switched
        failing = masks & switched != 0
        if chosen & switched:
            running = running - cells[failing & (active == 0)].sum(0)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + cells[failing & (active == 0)].sum(0)
        states[chosen] = running
    return states


def _all_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = ["".join(p) for p in permutations(FILTERS)]
    bits = np.array([[1 << FILTERS.index(f) for f in order] for order in orders])
    after = np.cumsum(bits, axis=1)
    before, one = (after - bits).ravel(), bits.ravel()
    after = after.ravel()
    steps = pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)))
    names = pa.array(np.repeat(orders, len(FILTERS)).tolist())
    for batch in batches:
        for part, found in zip(batch["part"], batch["cells"]):
            cells = np.zeros((1 << len(FILTERS), 3), np.int64)
            for cell in found.as_py():
                cells[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
            states = survivors(cells)
            lost = states[before] - states[after]
            removed = lost[:, 0]
            total = np.bincount(one, removed).astype(np.int64)
            counts = [states[after, 0], removed, states[0, 0] - states[one, 0] - removed, cells[one, 0], lost[:, 1], lost[:, 2], total[one]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(one)), names, steps, *map(pa.array, counts)], ["part", "filter_order", "step", *_COUNTS]
            )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the ``documents`` table, by source."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
