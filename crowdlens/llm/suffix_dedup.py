"""Remove every long string that occurs more than once, whatever documents it is in.

The suffixes of many texts are sorted together column by column: each round puts one more symbol in
front of every text's suffix, which updates their order (a Burrows-Wheeler transform of the
collection) and the length of the prefix that each has in common with its neighbour. Two places of a
string are neighbours, or have only equal ones between them, when its first symbol is reached, so the
common prefixes tell which strings occur twice.

Whole documents would take as many rounds as the longest has bytes, all over the whole corpus. So
the texts are first cut into pieces around anchors. Every string of the wanted length has one: its
``GRAM`` bytes with the smallest hash. Equal strings have equal anchors at the same place, so only
pieces with the same anchor need sorting together, and their columns are aligned. Pieces whose anchor
occurs once hold no repeat and are left out, and equal pieces are sorted as one.

A frequent line can be the anchor of more different pieces than one task can sort. The strings of such
pieces are not sorted but named, each by a hash of all its bytes, and dealt out by name: one whose name
occurs twice is a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm import blocks
from crowdlens.llm.words import BYTE_VALUES, Texts, mix, powers, texts

GRAM = 16
#: Pieces that are sorted at a time; more only where a single anchor has them.
_CHUNK = 4096
#: Pieces around one anchor that are sorted; where there are more, their strings are named.
SORTED = 16384
_PLACE = np.uint64((1 << 28) - 1)


def remove_repeats(docs: DataFrame, length: int = 200, most: int = SORTED) -> DataFrame:
    """Cut from every text the bytes of strings of ``length`` bytes that start in more than one place.

    All places count, in the same document or another, and all of them are removed; strings are
    judged on the texts as they come in. Texts are read as UTF-8, null as empty. Returns all columns
    of ``docs`` but ``text``, then ``kept`` (the remaining bytes; a cut may fall inside a letter),
    ``n_bytes`` of the text, ``n_removed``, and ``n_spans``, the number of maximal removed stretches.
    Columns that already have these names are replaced. Repeated rows are repeats of each other.
    ``length`` is from 32 to 255, and a text has fewer than 2^28 bytes. Up to ``most`` pieces around one
    anchor are sorted together; the result does not depend on it.
    """
    cut = blocks.by_id(docs, "doc_id")
    dealt, block = cut.frame, cut.block
    parts = max(16, cut.rows // 1024)
    anchors = dealt.groupBy(block).applyInArrow(_name_anchors(block, length, parts), "block long, part long, names binary, twice binary, pieces binary")
    shared = anchors.groupBy("part").applyInArrow(_shared(most), "block long, part long, shared binary, hot binary")
    pieces = (
        dealt.groupBy(block)
        .cogroup(shared.groupBy("block"))
        .applyInArrow(
            _cut_pieces(block, length, parts),
            "block long, part long, names binary, ids binary, shapes binary, text binary, strings binary, again binary",
        )
    )
    repeats = pieces.groupBy("part").applyInArrow(_sort_pieces(length), "block long, ids binary, starts binary, strings binary")
    schema = blocks.with_fields(
        T.StructType([f for f in docs.schema if f.name != "text"]),
        kept=T.BinaryType(), n_bytes=T.LongType(), n_removed=T.LongType(), n_spans=T.LongType(),
    )
    return dealt.groupBy(block).cogroup(repeats.groupBy("block")).applyInArrow(_remove(length, schema.names), schema)


class Anchors(NamedTuple):
    """Anchors of some texts: hash and place of each, and the first and last string it stands for.

    ``sums`` are the running sums of the texts' rolling hash.
    """

    names: np.ndarray
    places: np.ndarray
    first: np.ndarray
    last: np.ndarray
    sums: np.ndarray


def find_anchors(some: Texts, length: int) -> Anchors:
    """Each string of ``length`` bytes goes to the leftmost of its byte groups with the smallest hash."""
    n = len(some.data)
    up, down = powers(max(n, 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[some.data] * up[:n], out=sums[1:])
    empty = np.zeros(0, np.int64)
    if n < length:
        return Anchors(np.zeros(0, np.uint64), empty, empty, empty, sums)
    names = mix((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1])
    least = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    fits = np.zeros(n + 1, np.int32)
    whole = np.diff(some.starts) >= length
    fits[some.starts[:-1][whole]] += 1
    fits[some.starts[1:][whole] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(fits[: len(least)]))
    places = (least[starts] & _PLACE).astype(np.int64)
    change = np.flatnonzero(np.diff(places, prepend=-1))
    # Anchors are the least of many names. Mixed once more, they spread evenly over the partitions.
    return Anchors(mix(names[places[change]]), places[change], starts[change], starts[np.append(change[1:], len(starts)) - 1], sums)


def _name_anchors(block: str, length: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    def name(table: pa.Table) -> pa.Table:
        read = [find_anchors(some, length) for some in texts(table["text"])]
        found = np.concatenate([x.names for x in read])
        ids = np.concatenate([_piece_ids(x, np.arange(len(x.names)), length) for x in read])
        distinct, part, starts = blocks.by_name(found, parts)
        of = np.searchsorted(distinct, found)
        twice = np.bincount(of, minlength=len(distinct)) > 1
        pieces = np.bincount(of[np.unique(ids, return_index=True)[1]], minlength=len(distinct)).astype(np.uint32)
        ranges = list(zip(starts, starts[1:]))
        return pa.table(
            {
                "block": pa.array(np.full(len(part), table[block][0].as_py())),
                "part": pa.array(part),
                "names": pa.array([distinct[a:b].tobytes() for a, b in ranges], pa.binary()),
                "twice": pa.array([twice[a:b].tobytes() for a, b in ranges], pa.binary()),
                "pieces": pa.array([pieces[a:b].tobytes() for a, b in ranges], pa.binary()),
            }
        )

    return name


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All rows' binary arrays in one, and where each row's starts."""
    rows = column.to_pylist()
    ends = np.cumsum([0] + [len(x) for x in rows]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(rows), kind), ends


def _shared(most: int) -> Callable[[pa.Table], pa.Table]:
    """For each block's anchors in a partition, whether they occur more than once, and in over ``most`` pieces."""

    def share(table: pa.Table) -> pa.Table:
        names, bounds = _joined(table["names"], np.uint64)
        twice, _ = _joined(table["twice"], np.bool_)
        pieces, _ = _joined(table["pieces"], np.uint32)
        _, of, count = np.unique(names, return_inverse=True, return_counts=True)
        flags = {"shared": twice | (count[of] > 1), "hot": (np.bincount(of, pieces) > most)[of]}
        bits = {k: [np.packbits(x[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])] for k, x in flags.items()}
        return pa.table({"block": table["block"], "part": table["part"], **{k: pa.array(x, pa.binary()) for k, x in bits.items()}})

    return share


def _string_names(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each start on."""
    _, down = powers(len(sums))
    return mix((sums[starts + length] - sums[starts]) * down[starts])


def _piece_ids(found: Anchors, which: np.ndarray, length: int) -> np.ndarray:
    """A hash of each piece's bytes, their number and the anchor's place among them."""
    first, stop = found.first[which], found.last[which] + length
    _, down = powers(len(found.sums))
    text = (found.sums[stop] - found.sums[first]) * down[first]
    return mix(mix(text) + ((found.places[which] - first) * 1024 + stop - first).astype(np.uint64))


def _cut_pieces(block: str, length: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, shared: pa.Table) -> pa.Table:
        read = [(some, find_anchors(some, length)) for some in texts(table["text"])]
        distinct, part, starts = blocks.by_name(np.concatenate([np.zeros(0, np.uint64), *[x.names for _, x in read]]), parts)
        met, hot = np.zeros((2, len(distinct)), bool)
        bits = dict(zip(shared["part"].to_pylist(), zip(shared["shared"].to_pylist(), shared["hot"].to_pylist())))
        for p, a, b in zip(part.tolist(), starts, starts[1:]):
            met[a:b], hot[a:b] = (np.unpackbits(np.frombuffer(x, np.uint8), count=b - a) for x in bits[p])
        strings = [np.zeros(0, np.uint64)]
        ids, names, shapes, data = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.uint8)], []
        for some, found in read:
            of = np.searchsorted(distinct, found.names)
            which = np.flatnonzero(hot[of])
            count = found.last[which] - found.first[which] + 1
            begins = np.repeat(found.first[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
            strings.append(_string_names(found.sums, begins, length))
            which = np.flatnonzero(met[of] & ~hot[of])
            ids.append(_piece_ids(found, which, length))
            names.append(found.names[which])
            left, count = found.places[which] - found.first[which], found.last[which] - found.first[which]
            shapes.append(np.column_stack([left, count]).astype(np.uint8))
            view = memoryview(some.data)
            data += [view[a:b] for a, b in zip(found.first[which].tolist(), (found.last[which] + length).tolist())]
        ids, names, shapes = np.concatenate(ids), np.concatenate(names), np.concatenate(shapes)
        own, at, count = np.unique(ids, return_index=True, return_counts=True)
        order = np.argsort(blocks.part_of(names[at], parts), kind="stable")
        at, many = at[order], count[order] > 1
        part = blocks.part_of(names[at], parts)
        shapes = np.column_stack([shapes[at], many]).astype(np.uint8)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ranges = list(zip(starts, np.append(starts[1:], len(at))))
        number = table[block][0].as_py() if table.num_rows else 0
        sorted_ = pa.table(
            {
                "block": pa.array(np.full(len(starts), number)),
                "part": pa.array(part[starts]),
                "names": pa.array([names[at[a:b]].tobytes() for a, b in ranges], pa.binary()),
                "ids": pa.array([ids[at[a:b]].tobytes() for a, b in ranges], pa.binary()),
                "shapes": pa.array([shapes[a:b].tobytes() for a, b in ranges], pa.binary()),
                "text": pa.array([b"".join([data[k] for k in at[a:b].tolist()]) for a, b in ranges], pa.binary()),
                "strings": pa.array([b""] * len(starts), pa.binary()),
                "again": pa.array([b""] * len(starts), pa.binary()),
            }
        )
        strings = np.concatenate(strings)
        distinct, part, starts = blocks.by_name(strings, parts)
        again = np.bincount(np.searchsorted(distinct, strings), minlength=len(distinct)) > 1
        ranges = list(zip(starts, starts[1:]))
        named = {
            "block": pa.array(np.full(len(part), number)),
            "part": pa.array(part),
            "strings": pa.array([distinct[a:b].tobytes() for a, b in ranges], pa.binary()),
            "again": pa.array([again[a:b].tobytes() for a, b in ranges], pa.binary()),
        }
        none = pa.array([b""] * len(part), pa.binary())
        return pa.concat_tables([sorted_, pa.table({c: named.get(c, none) for c in sorted_.column_names})])

    return cut


def _sort_pieces(length: int) -> Callable[[pa.Table], pa.Table]:
    def match(table: pa.Table) -> pa.Table:
        names, _ = _joined(table["names"], np.uint64)
        ids, bounds = _joined(table["ids"], np.uint64)
        shapes = _joined(table["shapes"], np.uint8)[0].reshape(-1, 3).astype(np.int64)
        data, _ = _joined(table["text"], np.uint8)
        sizes = shapes[:, 1] + length
        begins = np.cumsum(sizes) - sizes
        distinct, at, of, count = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
        many = (count > 1) | (np.bincount(of, shapes[:, 2]) > 0)
        repeated = np.zeros((len(distinct), length - GRAM + 1), bool)
        repeated[many] = True
        order = np.argsort(names[at], kind="stable")
        group = np.cumsum(np.diff(names[at][order], prepend=names[at][order[:1]]) != 0)
        single = np.bincount(group, ~many[order])  # pieces of each group whose repeats are still open
        open_ = (np.bincount(group) > 1) & (single > 0)
        order, group = order[open_[group]], group[open_[group]]
        for a, b in _chunks(group):
            rows = order[a:b]
            repeated[rows] |= repeated_starts(data, begins[at[rows]], sizes[at[rows]], shapes[at[rows], 0], group[a:b], length)
        packed = np.packbits(repeated, axis=1)
        any_ = repeated.any(1)[of]
        rows = [np.arange(a, b)[any_[a:b]] for a, b in zip(bounds, bounds[1:])]
        strings, ends = _joined(table["strings"], np.uint64)
        again, _ = _joined(table["again"], np.bool_)
        _, of_string, count = np.unique(strings, return_inverse=True, return_counts=True)
        again = again | (count[of_string] > 1)
        return pa.table(
            {
                "block": table["block"],
                "ids": pa.array([ids[r].tobytes() for r in rows], pa.binary()),
                "starts": pa.array([packed[of[r]].tobytes() for r in rows], pa.binary()),
                "strings": pa.array([strings[a:b][again[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            }
        )

    return match


def _chunks(group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups with about ``_CHUNK`` pieces."""
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    a = 0
    while a < len(group):
        b = int(edges[max(np.searchsorted(edges, a + _CHUNK, "right") - 1, np.searchsorted(edges, a, "right"))])
        yield a, b
        a = b


def repeated_starts(
    data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, left: np.ndarray, group: np.ndarray, length: int
) -> np.ndarray:
    """Which strings of each piece another piece of its group has too, by the string's place in the piece.

    A piece is ``sizes`` bytes of ``data`` from ``begins`` on, with its anchor after ``left`` of them;
    ``group`` ascends. Columns are counted from the anchor, and taken from the last to the first.
    """
    n, most = len(begins), length - GRAM
    grid = np.full((most + length, n), 0xFF, np.uint8)  # no byte of UTF-8 text
    for row, (begin, size, top) in enumerate(zip(begins.tolist(), sizes.tolist(), (most - left).tolist())):
        grid[top : top + size, row] = data[begin : begin + size]
    order, common = np.arange(n), np.zeros(n, np.int32)
    found = np.zeros((most + 1, n), bool)
    base = group.astype(np.int64) * 256
    for column in range(most + length - 1, -1, -1):
        key = base + grid[column][order]
        by = np.argsort(key, kind="stable")
        key = key[by]
        same = np.flatnonzero(key[1:] == key[:-1]) + 1
        low, high = by[same - 1] + 1, by[same]
        after = np.zeros(n, np.int32)
        after[same] = common[high] + 1
        far = np.flatnonzero(low < high)
        if len(far):
            # The least common prefix between two rows is that of all neighbours from one to the other.
            pairs = np.column_stack([low[far], high[far] + 1]).ravel()
            after[same[far]] = np.minimum.reduceat(np.append(common, 0), pairs)[::2] + 1
        order, common = order[by], after
        if column <= most:
            hit = common >= length
            hit[:-1] |= hit[1:].copy()
            found[column, order[hit]] = True
    starts = np.zeros((n, most + 1), bool)
    for shift in np.unique(left):
        rows = np.flatnonzero(left == shift)
        starts[rows, : shift + 1] = found[most - shift :, rows].T
    return starts


def _remove(length: int, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, _ = _joined(repeats["ids"], np.uint64)
        starts = _joined(repeats["starts"], np.uint8)[0].reshape(len(ids), (length - GRAM + 8) // 8)
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        strings = np.sort(_joined(repeats["strings"], np.uint64)[0])
        kept, counts = [], []
        for some in texts(table["text"]):
            n = len(some.data)
            cover = np.zeros(n + 1, np.int32)
            if len(ids):
                found = find_anchors(some, length)
                own = _piece_ids(found, np.arange(len(found.names)), length)
                at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                hit = np.flatnonzero(ids[at] == own)
                row, place = np.nonzero(np.unpackbits(starts[at[hit]], axis=1))
                fits = place <= (found.last - found.first)[hit[row]]
                place = found.first[hit[row[fits]]] + place[fits]
                cover[place] += 1
                cover[place + length] -= 1
            if len(strings) and n >= length:
                sums = find_anchors(some, length).sums
                own = _string_names(sums, np.arange(n - length + 1), length)
                place = np.flatnonzero(strings[np.minimum(np.searchsorted(strings, own), len(strings) - 1)] == own)
                place = place[place + length <= some.starts[np.searchsorted(some.starts, place, "right")]]
                cover[place] += 1
                cover[place + length] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = some.starts[:-1][some.starts[:-1] < n]
            opens[edges] = gone[edges]
            removed = np.concatenate([[0], np.cumsum(gone)])[some.starts]
            spans = np.concatenate([[0], np.cumsum(opens)])[some.starts]
            counts.append(np.column_stack([np.diff(some.starts), np.diff(removed), np.diff(spans)]))
            offsets = (some.starts - removed).astype(np.int32)
            kept.append(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(some.data[~gone])]))
        counts = np.concatenate(counts)
        return blocks.with_columns(
            table,
            names,
            kept=pa.chunked_array(kept, pa.binary()),
            n_bytes=pa.array(counts[:, 0]),
            n_removed=pa.array(counts[:, 1]),
            n_spans=pa.array(counts[:, 2]),
        )

    return remove


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the ``documents`` table: its bytes, those of repeated 200-byte strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
