"""Blocks of neighbouring ids: groups of bounded size that any pass over a table finds again.

The edges of the blocks follow the ids that occur: a range with too many rows is split until it has
few enough or only one id. The rows of one id, or without any, are dealt into several blocks where
they are too many for one. Two steps that group one frame by the same block column share a single
shuffle of the texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.storage import stored

ROWS = 256
_MOST = (1 << 63) - 1


class Blocks(NamedTuple):
    """A frame with the number of each row's block in the column ``block``.

    Blocks ascend with the ids, and rows without an id come last. ``rows`` is the frame's number of
    rows. The blocks from ``shared[0][i]`` up to, but without, ``shared[1][i]`` hold rows of one id.
    ``order`` names the columns that tell the order of the rows in a block.
    """

    frame: DataFrame
    block: str
    rows: int
    shared: tuple[np.ndarray, np.ndarray]
    order: list[str]

    def ages(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function of block numbers that gives all blocks of one id the same number, the first of theirs."""
        first, stop = self.shared

        def age(numbers: np.ndarray) -> np.ndarray:
            if not len(first):
                return numbers
            at = np.maximum(np.searchsorted(first, numbers, "right") - 1, 0)
            return np.where((numbers >= first[at]) & (numbers < stop[at]), first[at], numbers)

        return age


class _Stretch(NamedTuple):
    """Ids from ``start`` on, up to the next stretch: ranges of ``width`` ids, or one id in ``parts`` blocks."""

    start: int
    width: int
    parts: int


def by_id(df: DataFrame, key: str, rows: int = ROWS) -> Blocks:
    """Deal the rows into blocks of about ``rows`` rows, and seldom over twice as many, by ascending id."""
    block = unused(df, "block")
    low, high, n, with_id = df.select(F.min(key), F.max(key), F.count(F.lit(1)), F.count(key)).first()
    low, high = (0, 0) if low is None else (low, high)
    width = min(max(1, (high - low + 1) * rows // max(with_id, 1)), _MOST)
    # No id is further from its stretch's start than a long can tell.
    stretches = [_Stretch(start, width, 1) for start in ([low, 0] if low < 0 <= high else [low])]
    while True:
        first = _first_blocks(stretches, high)
        sizes = df.where(F.col(key).isNotNull()).groupBy(_number(F.col(key), stretches, first).alias("number"))
        sizes = sizes.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("n"))
        full = {r.number: r for r in sizes.where(F.col("n") > 2 * rows).collect()} if with_id > 2 * rows else {}
        wide = {k: r for k, r in full.items() if r.low < r.high}
        if not full:
            break
        stretches = _split(stretches, first, wide or full, high, rows)
        if not wide:
            first = _first_blocks(stretches, high)
            break
    last, loose = first[-1], n - with_id
    loose = -(-loose // rows) if loose > 2 * rows else 1
    several = [(a, a + s.parts) for a, s in zip(first, stretches) if s.parts > 1] + [(last, last + loose)] * (loose > 1)
    order, tie = [key], F.lit(0)
    if several:
        order.append(unused(df, "tie"))
        df = stored(df.withColumn(order[1], F.monotonically_increasing_id()))
        tie = F.xxhash64(order[1])
    number = F.coalesce(_number(F.col(key), stretches, first, tie), F.lit(last) + F.pmod(tie, F.lit(loose)))
    shared = np.array(several, np.int64).reshape(-1, 2)
    return Blocks(df.withColumn(block, number.cast("long")), block, n, (shared[:, 0], shared[:, 1]), order)


def _first_blocks(stretches: list[_Stretch], high: int) -> list[int]:
    """The number of each stretch's first block, and the first number after all of them."""
    first = [0]
    for s, stop in zip(stretches, [*[s.start for s in stretches[1:]], high + 1]):
        first.append(first[-1] + (s.parts if s.parts > 1 else -(-(stop - s.start) // s.width)))
    return first


def _split(stretches: list[_Stretch], first: list[int], full: dict[int, Row], high: int, rows: int) -> list[_Stretch]:
    """The stretches with each of the ``full`` blocks as one of its own, in narrower ranges or, for a single id, parts."""
    numbers, out = sorted(full), []
    stops = [*[s.start for s in stretches[1:]], high + 1]
    for s, stop, a, b in zip(stretches, stops, first, first[1:]):
        at = s.start
        for k in numbers[bisect_left(numbers, a) : bisect_left(numbers, b)]:
            r, end = full[k], min(s.start + (k - a + 1) * s.width, stop)
            if at < r.low:
                out.append(_Stretch(at, s.width, 1))
            one = r.low == r.high
            out.append(_Stretch(r.low, 1 if one else max(1, (r.high - r.low + 1) * rows // r.n), -(-r.n // rows) if one else 1))
            at = r.high + 1
            if at < end:
                out.append(_Stretch(at, end - at, 1))
            at = end
        if at < stop:
            out.append(_Stretch(at, s.width, s.parts))
    return out


def _number(key: Column, stretches: list[_Stretch], first: list[int], tie: Column | None = None) -> Column:
    """The block of each id; the id's stretch is found by halving the list of them."""
    def listed(values: Iterable[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    starts, widths, firsts = listed(s.start for s in stretches), listed(s.width for s in stretches), listed(first)
    parts = listed(s.parts for s in stretches)

    def within(at: Column) -> Column:
        inside = F.call_function("div", key - F.get(starts, at), F.get(widths, at))
        return F.get(firsts, at) + inside + (F.lit(0) if tie is None else F.pmod(tie, F.get(parts, at)))

    if len(stretches) == 1:
        return within(F.lit(0))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(stretches).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= key, at + step).otherwise(at))
    return F.get(F.transform(F.array(found), within), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of the frame has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_fields(schema: T.StructType, **kinds: T.DataType) -> T.StructType:
    """The schema with these fields added at the end; a field of the same name gives way."""
    kept = [f for f in schema.fields if f.name.lower() not in kinds]
    return T.StructType(kept + [T.StructField(k, v) for k, v in kinds.items()])


def with_columns(table: pa.Table, schema: list[str], **new: pa.Array) -> pa.Table:
    """The table's columns in the order of ``schema``, with the new ones in place of those of their name."""
    return pa.table({c: new[c] if c in new else table[c] for c in schema})


def by_name(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal 64-bit names out to ``parts`` partitions.

    Returns the distinct names, ascending, the partitions that get any, and where each one's names
    start. A partition is a range of names, so ascending names are in the partitions' order too.
    """
    distinct = np.unique(names)
    part = part_of(distinct, parts)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return distinct, part[starts], np.append(starts, len(distinct))


def part_of(names: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each 64-bit name."""
    return ((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
