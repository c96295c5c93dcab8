"""Words, shingles and their 64-bit hashes for batches of text, computed on Arrow's own buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are taken in slices of whole texts so that the working arrays stay small however
many rows a batch has. Hashes are 64 bits wide and depend on the bytes alone, so every executor
computes the same ones; two different shingles of a billion share a hash with a chance of 3 %.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BREAK = re.compile(rb"[\x20\x09-\x0D]")


def pieces(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Consecutive parts of a text of about ``size`` bytes, cut at white space so that every word is whole."""
    start = 0
    while start < len(data):
        found = _BREAK.search(data, start + size)
        stop = found.start() if found else len(data)
        yield data[start:stop]
        start = stop


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = BYTE_VALUES[_LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the rolling hash's base and of its inverse."""
    if len(_powers[0]) < n:
        size = 1 << max(18, int(n - 1).bit_length())
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Texts(NamedTuple):
    """Some whole texts: rows first..last of the column, their bytes and where each starts."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


def texts(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Whole texts of a string column in slices of about ``most`` bytes; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each; text i has words first[i]..first[i+1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(some: Texts, lower: bool = False) -> Words:
    """Split texts at white space and hash each word; ``lower`` reads A-Z as a-z."""
    n = len(some.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[some.data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = some.starts[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(max(n, 1))
    sums = np.zeros(n + 1, np.uint64)
    values = (_LOWER_VALUES if lower else BYTE_VALUES)[some.data]
    values *= up[:n]
    np.cumsum(values, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, some.starts))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two runs written one after the other, from the hash of each."""
    n = min(len(left), len(right))
    return mix(left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[:n])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, by doubling; the texts' ends don't count."""
    out, width, power, step = None, 0, hashes, 1
    while size:
        if size & 1:
            out = power if out is None else join_hashes(out, power[width:])
            width += step
        size >>= 1
        if size:
            power = join_hashes(power, power[step:])
            step *= 2
    return out


def run_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Which words have ``size`` words of their own text from there on."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[0], first[-1])
    return left >= size


class Shingles(NamedTuple):
    """Distinct shingle hashes, ascending in each text; text i has first[i]..first[i+1]."""

    hashes: np.ndarray
    first: np.ndarray


def shingle_sets(some: Texts, size: int, lower: bool = True) -> Shingles:
    """The set of ``size``-word shingles of each text.

    A text with fewer words, but at least one, has its whole word sequence as its one shingle; a
    text without words has none.
    """
    found = words(some, lower)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    fits = run_starts(found.first, size)
    hashes = run_hashes(found.hashes, size)
    at = np.flatnonzero(fits)
    hashes, owner = hashes[at], owner[at]
    few = np.flatnonzero((counts > 0) & (counts < size))
    if len(few):
        short = [run_hashes(found.hashes[found.first[i] : found.first[i + 1]], int(counts[i]))[0] for i in few]
        hashes, owner = np.concatenate([hashes, np.array(short, np.uint64)]), np.concatenate([owner, few])
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[keep], owner[keep]
    return Shingles(hashes, np.searchsorted(owner, np.arange(len(counts) + 1)))
