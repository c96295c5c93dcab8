"""Pack documents into training sequences of a fixed length, by minimum bin slack.

Sequences are filled one after the other. Each starts with the longest piece left; a subset-sum
search over the lengths still available, with one bit for each total, then finds the combination
that fills the rest best. Only how many pieces of each length there are matters for this, so the
plan is made from one count per length, whatever the size of the corpus, and a combination is used
as often as the counts allow. The pieces then look up their places in the plan by their rank among
those of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm import tokenizers
from crowdlens.llm.storage import stored

SEQUENCE = 1024
END = 2


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end: int = END) -> DataFrame:
    """Cut documents into pieces of at most ``length`` tokens and give each a place in a sequence.

    ``tokenizer`` is the path of a byte-level BPE file. ``end`` follows each document's ids. Documents
    longer than ``length`` are cut so that only their first piece is shorter than that. A null or
    empty text is a piece of just ``end``. Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in that sequence. Sequences have no gaps
    before or between pieces. Repeated rows, and rows that share an id, are packed as often as they occur.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, length, end), schema))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    return _ranked(pieces).mapInArrow(_placed(plan_bins(counts, length)), f"{schema}, sequence_id long, offset long")


def _pieces(path: str, length: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(tokenizers.byte_bpe_ids(path, text.as_py() or ""), end).astype("<u4")
                stop = len(ids) if len(ids) <= length else len(ids) % length or length
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + length, piece + 1
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pieces


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0.

    The pieces of one length are dealt into as many groups as the session has shuffle partitions and
    numbered within each; the groups' sizes say where each starts.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "group")
        .agg(F.count("*").alias("n"))
        .select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    return (
        dealt.withColumn("inside", inside)
        .join(starts, ["length", "group"])
        .select(*pieces.columns, (F.col("first") + F.col("inside") - 1).alias("rank"))
    )


def plan_bins(counts: dict[int, int], length: int) -> np.ndarray:
    """Fill bins of ``length`` from ``counts`` pieces of each size, with as little slack as can be found.

    Returns rows of (size, first rank, first bin, pieces of this size per bin, offset of the first of
    them), ascending: the pieces of a size from that rank on, up to the next row's, fill these bins.
    """
    left, used, rows, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        largest = max(left)
        chosen = {largest: 1}
        for size in _fullest(left, largest, length - largest):
            chosen[size] = chosen.get(size, 0) + 1
        times = min(left[size] // n for size, n in chosen.items())
        offset = 0
        for size, n in chosen.items():
            rows.append((size, used[size], bins, n, offset))
            offset += size * n
            used[size] += n * times
            left[size] -= n * times
            if not left[size]:
                del left[size]
        bins += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _fullest(left: dict[int, int], taken: int, room: int) -> list[int]:
    """Sizes that fill ``room`` best, from those left after one of ``taken`` is gone; longer ones first.

    Bit t of a number says whether some of the sizes so far add up to t.
    """
    totals, steps, mask = 1, [], (1 << room + 1) - 1
    for size in sorted((s for s in left if s <= room), reverse=True):
        copies, part = min(left[size] - (size == taken), room // size), 1
        while copies > 0 and not totals >> room & 1:
            part = min(part, copies)
            steps.append((totals, size, part))
            totals |= totals << size * part & mask
            copies, part = copies - part, part * 2
        if totals >> room & 1:
            break
    total, sizes = totals.bit_length() - 1, []
    for before, size, part in reversed(steps):
        if not before >> total & 1:
            sizes += [size] * part
            total -= size * part
    return sizes


def _placed(plan: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.zeros(len(size), np.int64)
            for one in np.unique(size):
                first, last = np.searchsorted(plan[:, 0], [one, one + 1])
                own = size == one
                row[own] = first + np.searchsorted(plan[first:last, 1], rank[own], "right") - 1
            _, start, bins, per_bin, offset = plan[row].T
            place = rank - start
            columns = [batch[c] for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bins + place // per_bin), pa.array(offset + place % per_bin * size)],
                [c for c in batch.schema.names if c != "rank"] + ["sequence_id", "offset"],
            )

    return placed


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, f"{tokenizers.default_folder()}/byte_bpe_50k.json")
