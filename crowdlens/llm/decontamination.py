"""Find benchmark items inside documents, by MinHash containment search over size partitions.

An item has few shingles and a document may have thousands, so their Jaccard similarity says
nothing; what counts is the share of the item's shingles that the document contains. Items are
partitioned by the size of their shingle set. A partition says how many hashes of an item's MinHash
sketch, its shingles with the smallest hashes, a document must have to be a candidate, and sketches
are just so long that no document with the wanted share has fewer. The search therefore overlooks
nothing, and a single frequent shingle makes no candidates of the larger items.

Sketches and documents meet in a shuffle by shingle hash. Documents only send the shingles that a
bitmap of all items' hashes lets through; it has one size for any benchmark, and a benchmark too
large for it merely lets more through. Candidates are checked against the item's whole shingle set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from crowdlens.llm.storage import stored
from crowdlens.llm.words import shingle_sets, texts, words

#: The bitmap has this many words of 64 bits: 8 MB.
BITMAP_WORDS = 1 << 20


def contained_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document has ``percent`` of the item's shingles or more.

    Shingles are ``size`` words, with A-Z in lower case. ``n_shingles`` is the size of the item's set
    and ``n_shared`` how many of them the document has. An item with fewer words has its whole word
    sequence as its one shingle and is found wherever a document has these words in a row. Null texts
    and texts without words match nothing. Every row counts on its own, also those without an id or
    with the id of another, so repeated rows on either side give repeated pairs.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _pairs(rows, benchmark, size, percent).select("doc_id", "item_id", "n_shared", "n_shingles")


def without_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item in the sense of ``contained_items``; all columns stay."""
    digest = F.sha2("text", 256)
    found = _pairs(docs.select(digest.alias("row"), "text"), benchmark, size, percent)
    tainted = stored(found.select("row").distinct())
    return docs.join(tainted, digest == tainted["row"], "left_anti")


def _pairs(rows: DataFrame, benchmark: DataFrame, size: int, percent: int) -> DataFrame:
    """Each of ``rows`` (``row``, its key, and ``text``) with the items it contains; equal keys have equal texts."""
    items = _items(benchmark, size, percent)
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    schema = rows.drop("text").schema.add("found", ArrayType(LongType()))
    found = stored(rows.mapInArrow(_known_shingles(_bitmap(items), widths), schema).dropDuplicates(["row"]))
    sketches = items.select("item", "wanted", F.explode("sketch").alias("hash"))
    candidates = (
        found.select("row", F.explode(F.array_distinct("found")).alias("hash"))
        .join(sketches, "hash")
        .groupBy("row", "item")
        .agg(F.count("*").alias("n"), F.first("wanted").alias("wanted"))
        .where("n >= wanted")
    )
    shared = F.size(F.array_intersect("found", "hashes")).cast("long")
    return (
        candidates.select("row", "item")
        .join(items.select("item", "item_id", "hashes", "n_shingles"), "item")
        .join(found, "row")
        .withColumn("n_shared", shared)
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    )


def _items(benchmark: DataFrame, size: int, percent: int) -> DataFrame:
    """The items that have words, with their shingles' hashes and sketches.

    A partition holds the items of 2^k to 2^(k+1) - 1 shingles; its documents must have one hash of a
    sketch for every 16 of these 2^k, and at least one.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts(batch["text"], 1 << 18):
                own = shingle_sets(some, size)
                width = np.minimum(np.diff(words(some).first), size).astype(np.int32)
                hashes = pa.ListArray.from_arrays(pa.array(own.first, pa.int32()), pa.array(own.hashes.view(np.int64)))
                part = batch.slice(some.first, some.last - some.first)
                yield pa.RecordBatch.from_arrays([part["item"], part["item_id"], pa.array(width), hashes], ["item", "item_id", "width", "hashes"])

    numbered = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), "text")
    n = F.size("hashes")
    least = F.ceil(n * percent / F.lit(100)).cast("int")
    return stored(
        numbered.mapInArrow(sets, "item long, item_id long, width int, hashes array<long>")
        .where(n > 0)
        .withColumn("partition", F.floor(F.log2(n)).cast("int"))
        .withColumn("wanted", F.greatest(F.lit(1), F.least(least, F.floor(F.pow(2.0, F.col("partition") - 4)).cast("int"))))
        .withColumn("sketch", F.slice("hashes", F.lit(1), n - least + F.col("wanted")))
        .withColumn("n_shingles", n.cast("long"))
    )


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit for each shingle hash of any item; at most ``BITMAP_WORDS`` rows reach the driver."""
    bit = F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, 20) & 63 AS int)))")
    word = F.col("hash").bitwiseAND(F.lit(BITMAP_WORDS - 1))
    filled = items.select(F.explode("hashes").alias("hash")).groupBy(word.alias("word")).agg(bit.alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _known_shingles(bitmap: np.ndarray, widths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows whose texts have shingles that the bitmap knows, with these shingles' hashes instead of the text."""

    def known_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for some in texts(batch["text"]):
                for width in widths:
                    own = shingle_sets(some, width)
                    bits = bitmap[(own.hashes & np.uint64(BITMAP_WORDS - 1)).astype(np.int64)]
                    at = np.flatnonzero((bits >> ((own.hashes >> np.uint64(20)) & np.uint64(63))) & np.uint64(1))
                    owners.append(some.first + np.searchsorted(own.first, at, "right") - 1)
                    found.append(own.hashes[at])
            owner = np.concatenate(owners)
            hashes = np.concatenate(found)[np.argsort(owner, kind="stable")].view(np.int64)
            rows, counts = np.unique(owner, return_counts=True)
            ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            kept = [name for name in batch.schema.names if name != "text"]
            columns = [batch[name].take(pa.array(rows)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, pa.array(hashes))], [*kept, "found"])

    return known_shingles


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` items that documents of the ``documents`` table contain, by five-word shingles."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
