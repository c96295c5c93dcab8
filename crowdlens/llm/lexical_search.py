"""Rank all documents for each of a set of search texts, by reading lists of terms from the highest impact on.

The impact of a term on a document is what it adds to the score. Each term's documents form a list in
descending order of impact, and a search reads its terms' lists side by side. A document's score is at
least the impacts read so far, and at most that plus the next unread impact of every list in which it has not
turned up. Documents whose upper end falls below the best lower ends are out. Reading goes on until
every document still in has a single possible score, so ranks, ties and scores are all exact.

Documents are dealt into blocks and searches into groups, of bounded size both, and each pair of them is
a task of its own. Frequent terms thus spread evenly, and only the best of each block are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.storage import stored
from crowdlens.llm.words import pieces

BEST = 10
#: About how many entries the lists of one block have, and how many terms the searches of one group.
BLOCK_ENTRIES = 2_000_000
GROUP_TERMS = 200_000
#: Hash values that a term can have in the table which keeps terms that no search asks for out of the lists.
ASKED = 1 << 20

_MILLIARD = 1_000_000_000
#: ASCII letters in lower case, digits and all other characters beyond ASCII stay; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str) -> Counter:
    """How often each term occurs: runs of ASCII letters and digits and of characters beyond ASCII, A-Z as a-z."""
    found = Counter()
    for piece in pieces(text.encode().translate(_TERM_BYTES)):
        found.update(piece.split())
    return found


def _hashes(found: Counter) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_hashes(terms(text.as_py() or "")) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])


def _counted(asked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its number of terms, and the hash and count of each term that may be asked for."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, names, counts = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py() or "")
                hashes, times = _hashes(found), np.fromiter(found.values(), np.int64, len(found))
                keep = asked[hashes % ASKED]
                length.append(int(times.sum()))
                names.append(hashes[keep])
                counts.append(times[keep])
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(c, k) for c, k in zip((length, names, counts), kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], ["doc_id", "length", "terms", "counts"])

    return counted


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """The ``best`` documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores above 0 only. Let N be the
    number of documents with a term and L that of all their terms. A term in df documents weighs
    w = floor(1000 ln((2 N + 2) / (2 df + 1))), and adds w (10^9 tf div (1000 tf + 8 m)) to a document that
    has it tf times among its n terms, where m = 10 + 90 n N div L. Equal scores rank by ascending id.

    Rows of ``items`` with one id are one search for the terms of all. Every row of ``docs`` is a document
    of its own, also where ids repeat; rows without an id rank last among equals. A null text has no
    terms. A search without terms, or for terms that no document has, gives no rows.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", "text").mapInArrow(_searched, f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>")
    wanted = stored(wanted.select("item_id", F.explode("terms").alias("term")).distinct())
    asked = np.zeros(ASKED, bool)
    slots = wanted.select(F.pmod("term", F.lit(ASKED)).alias("slot")).distinct().toArrow()  # ASKED numbers at most
    asked[slots["slot"].to_numpy()] = True
    lists = stored(docs.select("doc_id", "text").mapInArrow(_counted(asked), "doc_id long, length long, terms array<long>, counts array<long>"))
    n, total, entries = lists.where("length > 0").agg(F.count("*"), F.sum("length"), F.sum(F.size("terms"))).first()

    frequency = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2).cast("double") / (2 * F.col("df") + 1).cast("double")))
    weighted = stored(wanted.join(frequency, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0"))
    blocks, groups = (entries or 0) // block_entries + 1, weighted.count() // GROUP_TERMS + 1

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    dealt = lists.where(F.size("terms") > 0).withColumn("row", F.monotonically_increasing_id())
    left = dealt.select("doc_id", "length", "terms", "counts", own("row", blocks).alias("block"), every(groups).alias("group"))
    right = weighted.select("item_id", "term", "weight", own("item_id", groups).alias("group"), every(blocks).alias("block"))
    found = (
        left.groupBy("block", "group")
        .cogroup(right.groupBy("block", "group"))
        .applyInArrow(_search_block(n, total, best), f"item_id {wanted.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _search_block(n: int, total: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(docs: pa.Table, items: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id").combine_chunks()  # rows without an id come last
        items = items.sort_by("item_id").combine_chunks()
        out = {"item": [np.zeros(0, np.int64)], "doc": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
        if len(docs) and len(items):
            lists = _impact_lists(docs, np.unique(items["term"].to_numpy()), n, total)
            same = items["item_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            bounds = np.flatnonzero(np.diff(same, prepend=-1, append=-1))
            terms, weights = items["term"].to_numpy(), items["weight"].to_numpy()
            for first, last in zip(bounds, bounds[1:]):
                own = [(lists[t][0], lists[t][1] * w) for t, w in zip(terms[first:last].tolist(), weights[first:last]) if t in lists]
                found, scores = best_by_intervals(own, len(docs), best)
                out["item"].append(np.full(len(found), first))
                out["doc"].append(found)
                out["score"].append(scores)
        item, doc, score = (np.concatenate(x) for x in out.values())
        return pa.table({"item_id": items["item_id"].take(pa.array(item)), "doc_id": docs["doc_id"].take(pa.array(doc)), "score": pa.array(score)})

    return search_block


def _impact_lists(docs: pa.Table, asked: np.ndarray, n: int, total: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term asked for, the documents that have it and its impact on each, less the term's weight, in descending order."""
    sizes = docs["terms"].combine_chunks().value_lengths().to_numpy()
    doc = np.repeat(np.arange(len(docs)), sizes)
    terms, times = (docs[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
    place = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
    keep = asked[place] == terms
    doc, place, times = doc[keep], place[keep], times[keep]
    middle = 10 + 90 * docs["length"].to_numpy() * n // total
    impact = _MILLIARD * times // (1000 * times + 8 * middle[doc])
    order = np.lexsort((-impact, place))
    doc, place, impact = doc[order], place[order], impact[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return {int(asked[place[a]]): (doc[a:b], impact[a:b]) for a, b in zip(starts, np.append(starts[1:], len(place)))}


def best_by_intervals(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` of documents 0 to ``n_docs`` - 1 by summed impact, smaller numbers first among equals.

    Each of ``lists`` holds documents and their impacts, highest first. Returns documents and scores.
    """
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside, place = np.arange(n_docs), np.arange(n_docs)
    lower, unread = np.zeros(n_docs, np.int64), np.ones((n_docs, len(lists)))
    at, following = [0] * len(lists), np.array([impacts[0] for _, impacts in lists])
    limit = int(following.max())
    while True:
        limit //= 2
        for k, (docs, impacts) in enumerate(lists):
            stop = len(impacts) if not limit else at[k] + int(np.searchsorted(-impacts[at[k] :], -limit, "right"))
            if stop == at[k]:
                continue
            found = place[docs[at[k] : stop]]
            still = found >= 0
            found = found[still]
            lower[found] += impacts[at[k] : stop][still]
            unread[found, k] = 0
            at[k], following[k] = stop, impacts[stop] if stop < len(impacts) else 0
        # Sums stay far below 2^53, so they are exact in doubles.
        upper = lower + (unread @ following.astype(float)).astype(np.int64)
        least = np.partition(lower, -best)[-best] if len(lower) > best else 0
        keep = upper >= max(least, 1)
        inside, lower, upper, unread = inside[keep], lower[keep], upper[keep], unread[keep]
        if (lower == upper).all():
            order = np.lexsort((inside, -lower))[:best]
            return inside[order], lower[order]
        place[:] = -1
        place[inside] = np.arange(len(inside))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each ``benchmark`` item best."""
    return search(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))
