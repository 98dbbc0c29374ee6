"""Packing of token ids into training sequences of several context sizes.

Every document is encoded, cut into full windows of the longest size, and the
rest is routed to the shortest context size that holds it.  Sizes are packed from
the longest down: a window starts with the longest rest, and its gap is filled
with the longest rests of shorter sizes that fit; what then still is open takes
the front of one more rest.  All windows are full and a power of two long, so
nothing is padded.  Windows of one size are dealt to step groups of equal token
counts and even attention cost.

A task packs what it encodes, in pools of at most ``POOL_IDS`` ids: no shuffle,
bounded memory, and a rerun of a lost task gives the same rows.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.tokenizer import encoder
from starmart.llm.words import slices

SIZES = (2048, 1024, 512, 256)
POOL_IDS = 2_000_000
STEP_IDS = 16_384

# (length, document, start): a part of a document that no window holds yet.
Piece = tuple[int, int, int]


def context_size(length: int, sizes: tuple[int, ...]) -> int:
    """The shortest context size that holds ``length`` ids."""
    return min(s for s in sizes if s >= length)


def _fill(rests: list[Piece], size: int) -> list[Piece]:
    """Take pieces of exactly ``size`` ids from the sorted ``rests``, which have enough."""
    window = []
    while size:
        at = bisect_right(rests, (size, 2**62, 0)) - 1
        if at >= 0:
            piece = rests.pop(at)
        else:  # every rest is longer than the gap: cut the shortest
            length, document, start = rests.pop(0)
            piece = (size, document, start)
            insort(rests, (length - size, document, start + size))
        window.append(piece)
        size -= piece[0]
    return window


def pack(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> list[list[Piece]]:
    """Windows that hold every id of documents with these lengths exactly once."""
    longest, windows, rests = sizes[0], [], []
    for document, length in enumerate(lengths):
        full = length - length % longest
        windows += [[(longest, document, start)] for start in range(0, full, longest)]
        if length > full:
            rests.append((length - full, document, full))
    rests.sort()
    left = sum(r[0] for r in rests)
    while left:
        size = context_size(rests[-1][0], sizes)
        if size > left:
            size = 1 << (left.bit_length() - 1)
        windows.append(_fill(rests, size))
        left -= size
    return windows


def step_groups(windows: list[list[Piece]], step_ids: int = STEP_IDS) -> list[int]:
    """A group for each window: one size per group, as many ids, even attention cost."""
    groups, first, by_size = [0] * len(windows), 0, {}
    for k, window in enumerate(windows):
        by_size.setdefault(sum(p[0] for p in window), []).append(k)
    for size, members in sorted(by_size.items(), reverse=True):
        n = -(-len(members) * size // step_ids)
        members.sort(key=lambda k: (-sum(p[0] ** 2 for p in windows[k]), k))
        for place, k in enumerate(members):
            turn, column = divmod(place, n)
            groups[k] = first + (n - 1 - column if turn % 2 else column)
        first += n
    return groups


def _packer(tokenizer: str, end_id: int, sizes: tuple[int, ...]):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        next_sequence = next_step = TaskContext.get().partitionId() << 40
        pool: list[tuple[int | None, bytes]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_step
            windows = pack([len(ids) // 4 for _, ids in pool], sizes)
            groups = step_groups(windows)
            rows = []
            for k, window in enumerate(windows):
                offset, total = 0, sum(p[0] for p in window)
                for length, document, start in window:
                    doc_id, ids = pool[document]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                 next_sequence + k, offset, total, next_step + groups[k]))
                    offset += length
            types = [pa.binary() if n == "ids" else pa.int64() for n in names]
            for a in range(0, len(rows), 4096):
                columns = zip(*rows[a:a + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            next_sequence += len(windows)
            next_step += max(groups, default=-1) + 1
            pool.clear()

        held = 0
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                pool.append((doc_id, encode.encode(text or "") + end))
                held += len(pool[-1][1]) // 4
                if held >= POOL_IDS:
                    yield from packed()
                    held = 0
        yield from packed()
    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int,
                   sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``sizes`` are powers of two, longest first.  Every document ends with ``end_id``;
    a null or empty text has that id alone.  Rows that repeat a doc_id, and rows
    without one, are packed like all others.  ``ids`` are little-endian unsigned
    32-bit integers.
    """
    if any(s & (s - 1) for s in sizes) or list(sizes) != sorted(sizes, reverse=True):
        raise ValueError("sizes must be powers of two, longest first")
    return documents.select("doc_id", "text").mapInArrow(
        _packer(tokenizer, end_id, sizes),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, sequence_length bigint, step_id bigint")
