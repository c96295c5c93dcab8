"""Find near copies by 64-bit SimHash fingerprints that differ in a few bits.

Where two fingerprints differ in at most three bits, one of their halves differs in at most one. So each
half is indexed as it is and, for each of its bits, without that bit; fingerprints whose halves differ in
one bit then meet in the variant that lacks it, by a plain equality join. What meets is verified.

Only distinct fingerprints are indexed, so copies cost nothing here. Where many of them share one
variant, their other halves are cut and indexed once more in the same way. Fingerprints that then still
meet have 47 bits or more in common, which bounds their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.components import connected
from crowdlens.llm.storage import stored
from crowdlens.llm.words import pieces

SHINGLE = 3
SEED = 42
DISTANCE = 3
#: Fingerprints with one variant in common that are compared without a second index.
GROUP = 2048


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's three-word shingles, repeats included; A-Z count as a-z.

    A bit is set where over half of the shingles' hashes have it. A text with fewer words has all of
    them as its one shingle, and one without words has the fingerprint zero.
    """
    votes, n, held = np.zeros(64, np.int64), 0, []
    for piece in pieces(text.lower()):
        held += piece.split()
        if len(held) >= SHINGLE:
            votes += _votes(map(b" ".join, zip(*(held[k:] for k in range(SHINGLE)))))
            n += len(held) - SHINGLE + 1
            held = held[1 - SHINGLE :]
    if not n and held:
        votes, n = _votes([b" ".join(held)]), 1
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _votes(shingles: Iterator[bytes]) -> np.ndarray:
    """How many of the shingles' hashes have each bit, the highest bit first."""
    hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    return np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint((text.as_py() or "").encode()) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "print"])


def group_by_fingerprint(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints, 16 hexadecimal digits, link where at most three bits differ. ``component_id`` is the
    smallest id that links lead to, the row's own included. Rows without an id take part like all
    others; their component has no id only where no row in it has one. Null texts count as empty, and
    all texts without words link with each other. ``group`` changes the way, not the result.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected(near_pairs(distinct.select("print"), group))
    rooted = distinct.join(roots, distinct["print"] == roots.node, "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(named, "root").select("print", "component_id")
    return prints.join(components, "print").select("doc_id", F.format_string("%016x", "print").alias("fingerprint"), "component_id")


def near_pairs(prints: DataFrame, group: int = GROUP) -> DataFrame:
    """Pairs (a, b) of the distinct numbers in ``print`` that differ in at most three bits.

    Not all such pairs are returned, but enough to connect whatever all of them would.
    """
    # Each number becomes 66 rows, so small partitions are wanted here.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first = _variants(prints.withColumn("key", F.lit(0).cast("long")), [F.col("print"), F.shiftrightunsigned("print", 32)], 32)
    met = stored(_meeting(first))
    # The half that is not in the key is the one to cut once more.
    other = F.when(F.shiftright("key", 32) > 32, F.col("print")).otherwise(F.shiftrightunsigned("print", 32))
    second = _meeting(_variants(met.where(F.col("n") > group).select("print", "key"), [other, F.shiftrightunsigned(other, 16)], 16))
    groups = met.where(F.col("n") <= group).select("key", "print").union(second.select("key", "print"))
    lists = groups.groupBy("key").agg(F.collect_list("print").alias("prints"))
    return lists.select("prints").mapInArrow(_linked, "a long, b long").distinct()


def _variants(prints: DataFrame, parts: list[Column], width: int) -> DataFrame:
    """Each fingerprint once for each variant of its two ``parts``: without one of ``width`` bits, or as it is.

    ``key`` gets the variant added at its end, and ``bit`` is the bit left out (0 where none is).
    """
    kinds = width + 1
    left_out = F.col("variant") % kinds
    part = F.when(F.col("variant") < kinds, parts[0]).otherwise(parts[1]).bitwiseAND(F.lit((1 << width) - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), left_out.cast("int"))
    return (
        prints.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(2 * kinds - 1))))
        .withColumn("part", part)
        .withColumn("bit", F.col("part").bitwiseAND(one) != 0)
        .withColumn("rest", F.col("part").bitwiseAND(F.bitwise_not(one)))
        .select(
            "print",
            F.shiftleft(F.shiftleft("key", 6 if width == 16 else 7) + F.col("variant"), width).bitwiseOR(F.col("rest")).alias("key"),
            (left_out == width).alias("whole"),
            "bit",
        )
    )


def _meeting(variants: DataFrame) -> DataFrame:
    """The variants that several fingerprints share, with the number ``n`` of these.

    Fingerprints that also agree in the bit left out meet in the whole part already.
    """
    sizes = variants.groupBy("key").agg(F.count("*").alias("n"), F.first("whole").alias("whole"), F.min("bit").alias("low"), F.max("bit").alias("high"))
    met = sizes.where("n > 1 and (whole or low <> high)").select("key", "n")
    # Spark estimates a table's size without the rows that ``explode`` adds, and would broadcast either side.
    return variants.select("print", "key").hint("merge").join(met, "key")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of fingerprints, links that connect all that are near each other."""
    for batch in batches:
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for prints in batch["prints"]:
            for one, near in connecting_links(prints.values.to_numpy()):
                left.append(np.full(len(near), one))
                right.append(near)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def connecting_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Walk from each fingerprint to those near it that no walk has reached; each step is a link."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= DISTANCE
            if near.any():
                yield one, left[near]
                reached += list(left[near])
                left = left[~near]


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and groups of near copies of the ``documents`` table."""
    return group_by_fingerprint(spark.read.parquet(f"{root}/documents.parquet"))
