"""Remove passages that an earlier document already has, by prefix-partitioned suffix trees.

Every word of a document starts a suffix. Only its first ``window`` words matter for repeats of
that length, so each suffix is cut there, and the node it ends in is named by the hash of the words
that lead to it. The bits of that name, as many as the size of the corpus asks for, say which
partition holds the subtree, so each partition fits in memory. A node at full depth that suffixes
of several documents reach is a repeat, and neighbouring ones make up the maximal repeats.

Documents are handled in blocks of neighbouring ids. A block names each of its nodes once, however
many of its documents hold the passage, so a passage that a third of the corpus shares costs no
partition more than one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm import blocks
from crowdlens.llm.words import Texts, Words, run_hashes, run_starts, texts, words


def drop_repeats(docs: DataFrame, window: int = 13, join_words: bool = False) -> DataFrame:
    """Cut from every text the words that repeat a passage of a document with a smaller ``doc_id``.

    A word goes if any ``window`` consecutive words that cover it also occur, as the same words in
    the same order, in a document with a smaller id. Passages are judged on the texts as they come
    in, not on what is left of them. Returns all columns of ``docs`` with the shortened ``text``,
    and ``n_words`` and ``n_removed``; columns that already have these names are replaced.

    With ``join_words`` the words that stay are joined by single spaces; otherwise they keep the
    white space that follows them. Null texts count as empty and come back empty. Documents without
    an id come after all others; rows that share an id do not count as earlier than each other.
    """
    cut = blocks.by_id(docs, "doc_id")
    dealt, block = cut.frame, cut.block
    parts = max(16, cut.rows // 1024)
    nodes = dealt.groupBy(block).applyInArrow(_name_nodes(block, window, parts), "block long, part long, nodes binary")
    seen = nodes.groupBy("part").applyInArrow(_seen_before(cut.ages()), "block long, part long, seen binary")
    schema = blocks.with_fields(docs.schema, n_words=T.LongType(), n_removed=T.LongType())
    return (
        dealt.groupBy(block)
        .cogroup(seen.groupBy("block"))
        .applyInArrow(_cut(window, parts, join_words, schema.names), schema)
    )


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_end"))


def _suffixes(column: pa.ChunkedArray, window: int) -> tuple[list[tuple[Texts, Words, np.ndarray]], np.ndarray]:
    """The words of each slice and which start a full window, and the names of all those windows."""
    read, names = [], [np.zeros(0, np.uint64)]
    for some in texts(column):
        found = words(some)
        at = np.flatnonzero(run_starts(found.first, window))
        read.append((some, found, at))
        names.append(run_hashes(found.hashes, window)[at] if len(at) else names[0])
    return read, np.concatenate(names)


def _name_nodes(block: str, window: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    def name(table: pa.Table) -> pa.Table:
        _, names = _suffixes(table["text"], window)
        distinct, part, starts = blocks.by_name(names, parts)
        return pa.table(
            {
                "block": pa.array(np.full(len(part), table[block][0].as_py())),
                "part": pa.array(part),
                "nodes": pa.array([distinct[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
            }
        )

    return name


def _seen_before(ages: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """For each block's nodes in a partition, a bit each: whether a block of smaller ids reaches it."""

    def seen_before(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        nodes = [np.frombuffer(x, np.uint64) for x in table["nodes"].to_pylist()]
        sizes = [len(x) for x in nodes]
        names, age = np.concatenate(nodes), np.repeat(ages(table["block"].to_numpy()), sizes)
        order = np.argsort(names, kind="stable")
        runs = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
        seen = np.zeros(len(names), bool)
        seen[order] = np.repeat(age[order[runs]], np.diff(np.append(runs, len(order)))) < age[order]
        bits = [np.packbits(seen[e - n : e]).tobytes() for n, e in zip(sizes, np.cumsum(sizes))]
        return pa.table({"block": table["block"], "part": table["part"], "seen": pa.array(bits, pa.binary())})

    return seen_before


def _cut(
    window: int, parts: int, join_words: bool, names: list[str]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, seen: pa.Table) -> pa.Table:
        table = _ordered(table)
        read, nodes = _suffixes(table["text"], window)
        distinct, part, starts = blocks.by_name(nodes, parts)
        earlier = np.zeros(len(distinct), bool)
        bits = dict(zip(seen["part"].to_pylist(), seen["seen"].to_pylist()))
        for p, a, b in zip(part.tolist(), starts, starts[1:]):
            earlier[a:b] = np.unpackbits(np.frombuffer(bits[p], np.uint8), count=b - a)
        ids = table["doc_id"].to_numpy()
        ids = np.unique(np.where(np.isnan(ids), np.inf, ids) if ids.dtype.kind == "f" else ids, return_inverse=True)[1]
        owners = [
            np.searchsorted(found.first, at, "right") - 1 + some.first for some, found, at in read
        ]
        owner = ids[np.concatenate(owners)] if owners else np.zeros(0, np.int64)
        order = np.argsort(nodes, kind="stable")
        runs = np.flatnonzero(np.diff(nodes[order], prepend=~nodes[order[:1]]))
        least = np.repeat(owner[order[runs]], np.diff(np.append(runs, len(order))))
        repeat = np.zeros(len(nodes), bool)
        repeat[order] = least < owner[order]
        repeat |= earlier[np.searchsorted(distinct, nodes)]
        done, kept, counts, removed = 0, [], [], []
        for some, found, at in read:
            hit = at[repeat[done : done + len(at)]]
            done += len(at)
            cover = np.zeros(len(found.starts) + 1, np.int32)
            cover[hit] += 1
            cover[hit + window] -= 1
            keep = np.cumsum(cover[:-1]) == 0
            kept.append(_kept_text(some, found, keep, join_words))
            total = np.concatenate([[0], np.cumsum(~keep)])
            counts.append(np.diff(found.first))
            removed.append(np.diff(total[found.first]))
        return blocks.with_columns(
            table,
            names,
            text=pa.chunked_array(kept, pa.string()),
            n_words=pa.array(np.concatenate(counts)),
            n_removed=pa.array(np.concatenate(removed)),
        )

    return cut


def _kept_text(some: Texts, found: Words, keep: np.ndarray, join_words: bool) -> pa.Array:
    """The texts with only these words, cut out of the slice's bytes in one go."""
    data, n = some.data, len(some.data)
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    if join_words:
        at, of = found.starts[keep], owner[keep]
        ends = found.ends[keep]
        more = np.zeros(len(at), bool)
        more[:-1] = of[1:] == of[:-1]
        data = data.copy()
        data[ends[more]] = 0x20
        ends = ends + more
        edges = np.zeros(n + 1, np.int8)
        edges[at] += 1
        edges[ends] -= 1
        stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    else:
        after = np.append(found.starts[1:], n)
        after = np.minimum(after, some.starts[owner + 1])
        edges = np.zeros(n + 1, np.int8)
        edges[found.starts[~keep]] += 1
        edges[after[~keep]] -= 1
        stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(stays)])[some.starts].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the ``documents`` table: its words, how many repeat earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs, join_words=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
