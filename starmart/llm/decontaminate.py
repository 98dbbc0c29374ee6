"""Benchmark passages in documents, found by SimHash and verified exactly.

For every benchmark item, windows as long as the item slide over each text.  A
window's 64-bit SimHash is looked up in an index that cuts fingerprints into four
blocks of 16 bits: two fingerprints within ``RADIUS`` bits differ by at most a
quarter of that in one block, so probing all near values of each block finds every
item within the radius.  Candidates are then compared exactly: their 5-word
shingles, weighted by how often each occurs, must reach the similarity.

Windows that share too few shingles with the whole benchmark to reach the
similarity with any item are skipped; that loses nothing.

The benchmark is the query set: it is taken in blocks of at most
``BLOCK_CHARACTERS``, each sent to all tasks and held against every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import shingles, slices, utf8, words

RADIUS = 19
BLOCK_CHARACTERS = 4_000_000
_BITS = np.arange(64, dtype=np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The majority of each bit over all hashes; ties give 1."""
    ones = ((hashes[:, None] >> _BITS) & np.uint64(1)).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones >= len(hashes), bitorder="little").view(np.uint64)[0])


def _near_masks(bits: int, distance: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``distance`` ones."""
    return np.array([sum(1 << b for b in c) for d in range(distance + 1) for c in combinations(range(bits), d)])


class FingerprintIndex:
    """Finds all of a fixed set of 64-bit fingerprints within ``radius`` bits."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints.astype(np.uint64), radius
        self._masks = _near_masks(16, radius // 4)
        self._blocks = []
        for block in range(4):
            values = self._block(self.prints, block)
            self._blocks.append((np.argsort(values, kind="stable"),
                                 np.searchsorted(np.sort(values), np.arange((1 << 16) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, fingerprint: int) -> np.ndarray:
        query, found = np.array([fingerprint], dtype=np.uint64), []
        for block, (order, first) in enumerate(self._blocks):
            values = self._block(query, block) ^ self._masks
            for v in values[first[values + 1] > first[values]]:
                found.append(order[first[v]:first[v + 1]])
        if not found:
            return np.zeros(0, dtype=np.int64)
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ query) <= self.radius]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each counted as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(place[:len(a)], minlength=len(values))
    right = np.bincount(place[len(a):], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class _Items:
    """The benchmark's items and the lengths of those that each shingle occurs in."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.index = FingerprintIndex(np.array([simhash(x) for x in items], dtype=np.uint64))
        of_item = np.repeat([len(x) for x in items], [len(x) for x in items])
        pairs = np.unique(np.rec.fromarrays([np.concatenate(items), of_item], names="value,length"))
        self.values, self.lengths = np.ascontiguousarray(pairs.value), np.ascontiguousarray(pairs.length)
        self.known = np.unique(self.values)

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` has shingles of the benchmark."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[at] == hashes)

    def lengths_at(self, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place once for every length of item that has its shingle."""
        first = np.searchsorted(self.values, hashes[places], side="left")
        many = np.searchsorted(self.values, hashes[places], side="right") - first
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(places, many), self.lengths[np.repeat(first, many) + within]


def _matches(hashes: np.ndarray, places: np.ndarray, items: _Items,
             similarity: float) -> dict[int, tuple[float, int]]:
    """The best window of one text for each item: (similarity, first shingle)."""
    best: dict[int, tuple[float, int]] = {}
    places, lengths = items.lengths_at(hashes, places)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        size = min(int(length), len(hashes))
        # Similarity s needs s / (1 + s) of both totals in common; a short text's window is shorter than the item.
        needed = np.ceil(similarity / (1 + similarity) * (size + length) - 1e-9)
        if count < needed:
            continue
        hits = np.zeros(len(hashes) + 1, dtype=np.int64)
        hits[places[lengths == length] + 1] = 1
        hits = np.cumsum(hits)
        for start in np.flatnonzero(hits[size:] - hits[:len(hits) - size] >= needed):
            window = hashes[start:start + size]
            for item in items.index.near(simhash(window)):
                if len(items.items[item]) == length:
                    score = weighted_similarity(window, items.items[item])
                    if score >= similarity and score > best.get(item, (0.0, 0))[0]:
                        best[item] = (score, int(start))
    return best


def _searcher(block: list[tuple[int, str]], shingle_words: int, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = words(*utf8(pa.array([text for _, text in block], pa.string())))
        hashes, bounds = shingles(found, shingle_words)
        long = [k for k in range(len(block)) if found.first[k + 1] - found.first[k] >= shingle_words]
        if not long:
            return
        items = _Items([hashes[bounds[k]:bounds[k + 1]] for k in long])
        ids = [block[k][0] for k in long]
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(words(*utf8(batch.column("text"))), shingle_words)
            if not len(hashes):
                continue
            places = items.shared(hashes)
            of_row = np.searchsorted(places, bounds)
            rows = []
            for row in np.flatnonzero(np.diff(of_row)):
                a, b = bounds[row], bounds[row + 1]
                found = _matches(hashes[a:b], places[of_row[row]:of_row[row + 1]] - a, items, similarity)
                for item, (score, start) in found.items():
                    rows.append((row, ids[item], start, len(items.items[item]) + shingle_words - 1, score))
            if rows:
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), *map(pa.array, columns)],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's rows in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(text) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                            similarity: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the best place.

    (doc_id, item_id, first_word, n_words, similarity); words count from 0, A-Z
    count as a-z.  Items shorter than ``shingle_words`` words are too short to tell
    and are not searched.  Null and empty texts hold nothing.
    """
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
    texts = documents.select("doc_id", "text")
    found = [texts.mapInArrow(_searcher(block, shingle_words, similarity), schema) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found or [documents.sparkSession.createDataFrame([], schema)])


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; rows without doc_id stay."""
    found = find_benchmark_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
