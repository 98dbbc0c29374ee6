"""Words, word hashes and shingles of whole Arrow text columns, with numpy.

A word is a maximal run of characters other than ASCII white space (space and
``\\t \\n \\v \\f \\r``); A-Z count as a-z.  The text column's UTF-8 buffer is read in
place: no Python string is made, and the cost is a few vector operations per
byte.  Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

# Which bytes belong to words, by what counts as a word.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LETTERS = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
LINES = np.arange(256) != 0x0A
# How bytes are compared.
EXACT = np.arange(256, dtype=np.uint8)
LOWER = EXACT.copy()
LOWER[65:91] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finalizer)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverse_powers[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """All words of a batch: byte range, row and hash; ``first[r]:first[r + 1]`` are row r's."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = VISIBLE,
          compared: np.ndarray = LOWER) -> Words:
    """The words of each row; with ``LINES`` and ``EXACT``, its lines that are not empty."""
    n, rows = len(data), len(offsets) - 1
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(rows + 1, dtype=np.int64))
    inside = inside[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverse = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((compared[data].astype(np.uint64) + np.uint64(1)) * powers, out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(rows), np.diff(first)), hashes, first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the n + 1 offsets of each row's.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    h, first = found.hash, found.first
    counts = np.diff(first)
    rolled = np.zeros(len(h), dtype=np.uint64)
    for k in range(min(size, len(h))):
        rolled[:len(h) - k] = mix(rolled[:len(h) - k] ^ h[k:], k + 1)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(many)])
    at = np.repeat(first[:-1] - bounds[:-1], many) + np.arange(bounds[-1])
    out = rolled[at]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.zeros(1, dtype=np.uint64)
        for k, x in enumerate(h[first[row]:first[row + 1]]):
            whole = mix(whole ^ x, 101 + k)
        out[bounds[row]] = whole[0]
    return out, bounds


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal ``keys`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        bounds = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
