"""Find documents with nearly the same word shingles, by joining signature trees.

Documents with equal shingle sets are one entry. MinHash keys first say which entries can meet: two
sets as alike as the threshold share none of their keys with a chance below one in a billion. The
entries that share keys form a family. Each family becomes a signature tree: a leaf holds sets of
similar size, and each node the union of its sets' token bitmaps and their range of sizes. A tree is
joined with itself from the root down. Two nodes part when their sizes, or the tokens that their
bitmaps can have in common, rule out every pair below them. Leaves that remain are compared by exact
intersection sizes. Nodes whose documents are all linked already need no further look.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.blocks import unused
from crowdlens.llm.components import connected
from crowdlens.llm.storage import stored
from crowdlens.llm.words import mix, shingle_sets, texts

BAND_ROWS = 3
MISSED = 1e-9
CELL = 4096
_LEAF = 64
_FAN_OUT = 8


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group the documents whose sets of ``size``-word shingles are alike, directly or through others.

    Two documents link when 100 * (shared shingles) >= ``percent`` * (shingles of either). Words are
    compared with A-Z in lower case. A text with fewer than ``size`` words has its whole word sequence
    as its one shingle; one that is null or has no words links with nothing. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to, itself included, for each
    row. Rows that share an id are linked each on its own. So are rows without one; their component
    has no id only where no row in it has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    groups = link_rows(rows, size, percent).join(rows.select("row", "doc_id"), "row")
    named = groups.groupBy("first").agg(F.min("doc_id").alias("component_id"))
    return groups.join(named, "first").select("doc_id", "n_shingles", "component_id")


def link_rows(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """For each of ``rows`` (``row``, a number of its own, and ``text``): ``row``, ``n_shingles`` and the ``first`` row of its group."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    docs = rows.select(F.col("row").alias("doc_id"), "text")
    sets = stored(docs.mapInArrow(_sketch(size, bands), "doc_id long, n_shingles long, same binary, keys array<long>"))
    filled = sets.where("n_shingles > 0")
    entries = filled.groupBy("same").agg(F.min("doc_id").alias("entry"), F.min_by("keys", "doc_id").alias("keys"))
    keyed = entries.select("entry", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("entry").alias("leader"), F.count("*").alias("n")).where("n > 1")
    families = keyed.join(leaders, "key").select("leader", "entry").distinct()
    links = _verified(docs, families, size, percent)
    copies = filled.join(entries.select("same", "entry"), "same").select(F.col("doc_id").alias("a"), F.col("entry").alias("b"))
    roots = connected(links.union(copies))
    return sets.join(roots, sets.doc_id == roots.node, "left").select(
        F.col("doc_id").alias("row"), "n_shingles", F.coalesce("root", "doc_id").alias("first")
    )


def _sketch(size: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: the size of its shingle set, a 128-bit name of the set, and its MinHash keys."""
    seeds = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64)).reshape(2, bands, BAND_ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys = [], [], []
            for some in texts(batch["text"]):
                found = shingle_sets(some, size)
                n = np.diff(found.first)
                full = n > 0
                key = np.zeros((len(n), bands), np.uint64)
                name = np.zeros((len(n), 2), np.uint64)
                if full.any():
                    at = found.first[:-1][full]
                    name[full, 0] = np.add.reduceat(found.hashes, at)
                    name[full, 1] = np.add.reduceat(mix(found.hashes), at)
                    for band in range(bands):
                        both = np.full(len(at), band, np.uint64)
                        for row in range(BAND_ROWS):
                            turned = (found.hashes ^ seeds[0, band, row]) * (seeds[1, band, row] | np.uint64(1))
                            both = mix(both + np.minimum.reduceat(turned, at))
                        key[full, band] = both
                counts.append(n)
                names += [x.tobytes() for x in name]
                keys.append(key)
            if counts:
                flat = np.concatenate(keys).view(np.int64)
                ends = np.arange(0, flat.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].cast(pa.int64()),
                        pa.array(np.concatenate(counts)),
                        pa.array(names, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel())),
                    ],
                    ["doc_id", "n_shingles", "same", "keys"],
                )

    return sketch


def _verified(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """True links (a, b) that connect every family as all its links would.

    A family of more than ``CELL`` entries is dealt into groups, and each pair of groups is one task,
    so that no task holds more than two groups' texts.
    """
    groups = families.groupBy("leader").agg(F.ceil(F.count("*") / CELL).cast("int").alias("groups"))
    own = F.pmod(F.xxhash64("entry"), F.col("groups")).cast("int")
    cells = (
        families.join(groups, "leader")
        .select("leader", "entry", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other"))
        .select("leader", "entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return (
        cells.join(docs, cells.entry == docs.doc_id)
        .select("leader", "low", "high", "doc_id", "text")
        .groupBy("leader", "low", "high")
        .applyInArrow(_join_family(size, percent), "a long, b long")
    )


class _Groups:
    """Which documents are linked so far."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def link(self, a: int, b: int) -> bool:
        x, y = self.of[a], self.of[b]
        if x != y:
            self.of[self.of == max(x, y)] = min(x, y)
        return bool(x != y)


def _join_family(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(table: pa.Table) -> pa.Table:
        sets = []
        for some in texts(table["text"]):
            found = shingle_sets(some, size)
            sets += np.split(found.hashes, found.first[1:-1])
        ids = table["doc_id"].to_numpy()
        pairs = [(ids[a], ids[b]) for a, b in linked(sets, percent)]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return join


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of alike sets that connect the sets just as all alike pairs do."""
    counts = np.array([len(x) for x in sets])
    order = np.lexsort(([x[0] if len(x) else 0 for x in sets], counts))
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(counts)])
    bits = 1 << max(9, int(4 * np.median(counts)).bit_length())
    levels = [_leaves(order, counts, flat, at, bits)]
    while len(levels[-1]) > 1:
        levels.append([_parent(levels[-1], i) for i in range(0, len(levels[-1]), _FAN_OUT)])
    groups, found = _Groups(len(sets)), []
    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        a, b = levels[level][i], levels[level][j]
        if not _may_match(a, b, percent):
            continue
        if len(np.unique(groups.of[np.concatenate([a["docs"], b["docs"]])])) == 1:
            continue
        if level:
            below = range(i * _FAN_OUT, min((i + 1) * _FAN_OUT, len(levels[level - 1])))
            beside = range(j * _FAN_OUT, min((j + 1) * _FAN_OUT, len(levels[level - 1])))
            pairs = [(level - 1, x, y) for x in below for y in beside if x <= y]
            stack += sorted(pairs, key=lambda p: p[1] == p[2])
            continue
        shared = _shared(a["docs"], b["docs"], flat, at, len(tokens))
        either = counts[a["docs"]][:, None] + counts[b["docs"]][None, :] - shared
        for x, y in zip(*np.nonzero(100 * shared >= percent * either)):
            x, y = int(a["docs"][x]), int(b["docs"][y])
            if groups.link(x, y):
                found.append((x, y))
    return found


def _leaves(order: np.ndarray, counts: np.ndarray, flat: np.ndarray, at: np.ndarray, bits: int) -> list[dict]:
    leaves = []
    for k in range(0, len(order), _LEAF):
        docs = order[k : k + _LEAF]
        union, extra = np.zeros(bits, bool), 0
        for d in docs:
            own = np.unique(flat[at[d] : at[d + 1]] % bits)
            union[own] = True
            extra = max(extra, int(counts[d]) - len(own))
        leaves.append({"docs": docs, "bits": union, "extra": extra, "low": counts[docs].min(), "high": counts[docs].max()})
    return leaves


def _parent(nodes: list[dict], first: int) -> dict:
    below = nodes[first : first + _FAN_OUT]
    return {
        "docs": np.concatenate([x["docs"] for x in below]),
        "bits": np.logical_or.reduce([x["bits"] for x in below]),
        "extra": max(x["extra"] for x in below),
        "low": min(x["low"] for x in below),
        "high": max(x["high"] for x in below),
    }


def _may_match(a: dict, b: dict, percent: int) -> bool:
    """Whether sizes and bitmaps leave room for an alike pair.

    A set's tokens that share a bit with another of its tokens number ``extra`` at most, so no pair
    shares more tokens than the nodes share bits, plus that.
    """
    if 100 * min(a["high"], b["high"]) < percent * max(a["low"], b["low"]):
        return False
    most = np.count_nonzero(a["bits"] & b["bits"]) + min(a["extra"], b["extra"])
    return (100 + percent) * most >= percent * (a["low"] + b["low"])


def _shared(a: np.ndarray, b: np.ndarray, flat: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each set of ``a`` has in common with each of ``b``."""
    used = np.unique(np.concatenate([flat[at[d] : at[d + 1]] for d in a]))
    column = np.full(n, -1, np.int32)
    column[used] = np.arange(len(used), dtype=np.int32)
    sides = []
    for docs in (a, b):
        grid = np.zeros((len(docs), len(used)), np.float32)
        for row, d in enumerate(docs):
            of = column[flat[at[d] : at[d + 1]]]
            grid[row, of[of >= 0]] = 1
        sides.append(grid)
    return np.rint(sides[0] @ sides[1].T).astype(np.int64)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table's groups of near copies, by three-word shingles at a similarity of 0.9."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, the one with the smallest ``doc_id``; all columns stay.

    Every row counts on its own, also those without an id or with the id of another. Of a group's
    rows, one without an id stays only where none has any.
    """
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    groups = link_rows(rows.select(F.col(row).alias("row"), "text"), size, percent).join(ids, "row")
    first = groups.groupBy("first").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias(row))
    return rows.join(first.select(row), row, "left_semi").drop(row)
