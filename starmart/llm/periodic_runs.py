"""Periodic runs: stretches of a text in which the same words come round again and again.

Texts made by a stuck generator or a broken scraper repeat a phrase, a line or a
whole page.  A run is a stretch of words with smallest period ``q`` that no
neighbouring word extends, at least ``MIN_LENGTH`` words and ``MIN_TURNS`` periods long.

Runs lie on diagonals: a word equals the one ``q`` places before it, and so do the
words after it.  Going through a text word by word, each word's earlier occurrence
gives a lag; a lag that the next word gives too stays active and its match grows, and
once it ends, a match that is long enough is a run.  Of a word's earlier occurrences,
only the latest one in the same context counts, the ``w`` words up to it: for
``w >= q`` that one lies exactly one smallest period back.  Contexts double
in length, and each length looks only at words whose shorter context came up twice.
So each word has one active lag per length, and the work grows with a text's length,
not with its square, even if the text is one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import EXACT, VISIBLE, Words, mix, slices, utf8, words

MIN_LENGTH = 24
MIN_TURNS = 3
# The shortest context: a run of MIN_LENGTH words with a period of up to 8 holds it twice.
_CONTEXT = 16
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _latest_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the index of the latest equal one before it, or -1; and whether any other is equal."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys) + 1, dtype=bool)
    again[1:-1] = keys[order[1:]] == keys[order[:-1]]
    before = np.full(len(keys), -1)
    before[order[1:][again[1:-1]]] = order[:-1][again[1:-1]]
    common = np.empty(len(keys), dtype=bool)
    common[order] = again[:-1] | again[1:]
    return before, common


def find_runs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of all rows: row, first word (from 0 in its row), length and period, in this order."""
    # The row is part of a word's name, so that no context is found in another row.
    names = mix(found.hash ^ mix(found.row.astype(np.uint64)))
    at = np.arange(len(names))
    width = 1
    runs = []
    while len(at):
        if width >= _CONTEXT:
            before, common = _latest_equal(names)
            lag = np.where(before >= 0, at - at[before], 0)
            lag[(lag > width) | ((lag <= width // 2) & (width > _CONTEXT))] = 0
            # A match goes on while the next word has the same lag.
            new = np.ones(len(at), dtype=bool)
            new[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            period = lag[first]
            start = at[first] - width + 1 - period
            length = at[last] - start + 1
            long = (period > 0) & (length >= np.maximum(MIN_LENGTH, MIN_TURNS * period))
            runs.append(np.stack([start[long], length[long], period[long]]))
            at, names = at[common], names[common]
        # A context twice as long is the one ``width`` words earlier, then this one.
        place = np.searchsorted(at, at - width)
        place[place == len(at)] = 0
        full = (at[place] == at - width) if len(at) else np.zeros(0, dtype=bool)
        full &= found.row[at - width] == found.row[at]
        names = mix(names[place[full]], 1) ^ names[full]
        names = mix(names, 2)
        at = at[full]
        width *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), dtype=np.int64), *runs], axis=1)
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    row = found.row[start]
    return row, start - found.first[row], length, period


def _collapsed(data: np.ndarray, offsets: np.ndarray, found: Words, row: np.ndarray, start: np.ndarray,
               length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The rows' words joined by single spaces, without those a run repeats."""
    depth = np.zeros(len(found.start) + 1, dtype=np.int64)
    np.add.at(depth, found.first[row] + start + period, 1)
    np.add.at(depth, found.first[row] + start + length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    # Every kept word but a row's last takes along the byte after it, as a space.
    follows = np.zeros(len(kept), dtype=bool)
    follows[:-1] = found.row[kept[1:]] == found.row[kept[:-1]]
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    edges[found.start[kept]] += 1
    edges[found.end[kept] + follows] -= 1
    inside = np.cumsum(edges[:len(data)], dtype=np.int8).astype(bool)
    text = data.copy()
    text[found.end[kept[follows]]] = 0x20
    sizes = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(inside, out=sizes[1:])
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(sizes[offsets].tobytes()), pa.py_buffer(text[inside].tobytes()))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        found = words(data, offsets, VISIBLE, EXACT)
        row, start, length, period = find_runs(found)
        fields = [pa.array(x, pa.int64()) for x in (start, length, period)]
        bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
        runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))
        text = _collapsed(data, offsets, found, row, start, length, period)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(found.first), pa.int64()), runs, text.cast(pa.string())],
            names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of ``documents``.

    ``runs`` holds each run's ``start`` (word number from 0), ``length`` and ``period``, by
    start, then period.  ``text`` is the row's words joined by single spaces,
    without every word that some run contains after its first period.  Words are
    separated by ASCII white space and compared exactly.  A null or blank text has
    no words, no runs and an empty ``text``; repeated rows are judged each on their own.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _judge, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                "text string")
