"""Near duplicates by exact Jaccard similarity of word n-grams, with signature trees.

1. Every text becomes its set of hashed n-grams.  Texts with equal sets fall
   into one class by grouped aggregation, so thousands of exact copies cost one
   row from here on.
2. Classes that agree in one of several keys share a bucket.  A key joins
   ``KEY_HASHES`` min-hashes, so that texts with few n-grams in common rarely
   meet however large the corpus is.  The number of keys follows from the
   threshold: a pair at exactly the threshold shares no bucket with a
   probability of ``MISS`` at most.
3. In a bucket the sets become leaves of a tree whose nodes hold the OR of the
   token bitmaps below them and the range of set sizes.  Two nodes are compared
   only if the largest overlap that bitmaps and sizes allow could still reach
   the threshold, and if their texts are not all linked already.  Pairs that
   remain are compared exactly, on the sets themselves.
4. The links, at most one fewer than a bucket has members, are joined into
   connected components.

A bucket with more than ``BUCKET_SHINGLES`` n-grams is cut into blocks, and
every pair of blocks is compared in a group of its own: no task holds more
than two blocks, and no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import grouped, mix, shingles, slices, utf8, words
from starmart.operators.components import connected_components

MISS = 1e-8
KEY_HASHES = 3
BUCKET_SHINGLES = 2_000_000
_LEAF = 32
_FAN_OUT = 8


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, bounds = shingles(words(*utf8(batch.column("text"))), size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _sketcher(size: int, n_keys: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _sets(batch, size)
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(counts)
            prints = np.zeros((2, len(sets)), dtype=np.uint64)
            keys = np.zeros((len(full), n_keys), dtype=np.uint64)
            if len(full):
                joined = np.concatenate([sets[i] for i in full])
                starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                for k in range(2):
                    prints[k, full] = np.add.reduceat(mix(joined, 7 + k), starts)
                for k in range(n_keys * KEY_HASHES):
                    key = keys[:, k // KEY_HASHES]
                    key[:] = mix(key ^ np.minimum.reduceat(mix(joined, 100 + k), starts), k)
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, n_keys, 0))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts),
                pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                         pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "print_1", "print_2", "keys"])
    return sketch


class _Links:
    """Links found so far: ``label`` is equal for members that are connected."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.pairs: list[tuple[int, int]] = []

    def add(self, a: int, b: int) -> None:
        if self.label[a] != self.label[b]:
            self.label[self.label == self.label[b]] = self.label[a]
            self.pairs.append((a, b))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set; about four bits for each n-gram."""
    mean = sum(map(len, sets)) / len(sets)
    bits = 1 << max(8, math.ceil(math.log2(4 * mean + 1)))
    flat = np.zeros((len(sets), bits), dtype=bool)
    for row, s in zip(flat, sets):
        row[(mix(s, 3) & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flat, axis=1).view(np.uint64)


def _may_reach(percent: int, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs at ``percent`` or more do.

    ``sets`` are sorted by length.  Levels of the tree are built bottom-up;
    the traversal goes down both sides at once.
    """
    n, links = len(sets), _Links(len(sets))
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    bitmaps = _bitmaps(sets)
    spare = sizes - np.bitwise_count(bitmaps).sum(axis=1)
    starts = np.arange(0, n, _LEAF)
    levels = [(np.bitwise_or.reduceat(bitmaps, starts), sizes[starts],
               np.maximum.reduceat(sizes, starts), np.maximum.reduceat(spare, starts))]
    while len(levels[-1][0]) > 1:
        union, low, high, extra = levels[-1]
        starts = np.arange(0, len(union), _FAN_OUT)
        levels.append((np.bitwise_or.reduceat(union, starts), low[starts],
                       np.maximum.reduceat(high, starts), np.maximum.reduceat(extra, starts)))

    def visit(level: int, a: int, b: int) -> None:
        union, low, high, extra = levels[level]
        common = np.bitwise_count(union[a] & union[b]).sum() + min(extra[a], extra[b])
        if not _may_reach(percent, min(common, high[a], high[b]), low[a], low[b]):
            return
        if level:
            below = len(levels[level - 1][0])
            for i in range(a * _FAN_OUT, min((a + 1) * _FAN_OUT, below)):
                for j in range(max(i, b * _FAN_OUT), min((b + 1) * _FAN_OUT, below)):
                    visit(level - 1, i, j)
            return
        right = np.arange(b * _LEAF, min((b + 1) * _LEAF, n))
        for x in range(a * _LEAF, min((a + 1) * _LEAF, n)):
            other = right[(right > x) & (links.label[right] != links.label[x])]
            if len(other):
                missing = np.maximum(np.bitwise_count(bitmaps[other] & ~bitmaps[x]).sum(axis=1),
                                     sizes[other] - sizes[x]
                                     + np.bitwise_count(bitmaps[x] & ~bitmaps[other]).sum(axis=1))
                other = other[_may_reach(percent, sizes[other] - missing, sizes[other], sizes[x])]
            if len(other):
                joined = np.concatenate([sets[i] for i in other])
                at = np.minimum(np.searchsorted(sets[x], joined), sizes[x] - 1)
                begin = np.concatenate([[0], np.cumsum(sizes[other])[:-1]])
                shared = np.add.reduceat((sets[x][at] == joined).astype(np.int64), begin)
                for i in other[_may_reach(percent, shared, sizes[other], sizes[x])]:
                    links.add(x, int(i))

    visit(len(levels) - 1, 0, 0)
    return links.pairs


def _expander(size: int):
    """Each text's n-gram set, once for every group that it is compared in."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.tobytes() for s in _sets(batch, size)]
            places = batch.column("places")
            row = np.repeat(np.arange(len(sets)), np.diff(places.offsets.to_numpy()))
            flat = places.flatten()
            for a in range(0, len(row), 256):
                yield pa.RecordBatch.from_arrays(
                    [*(flat.field(k)[a:a + 256] for k in range(3)),
                     batch.column("doc_id").take(pa.array(row[a:a + 256])),
                     pa.array([sets[i] for i in row[a:a + 256]], pa.binary())],
                    names=["bucket", "left", "right", "doc_id", "shingles"])
    return expand


def _linker(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["bucket", "left", "right"]):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("shingles")]
            order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
            ids = group.column("doc_id").to_numpy()[order]
            pairs = linked_pairs([sets[i] for i in order], percent) if len(sets) > 1 else []
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["src", "dst"])
    return link


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Two texts are linked when ``100 * common >= percent * all`` of their distinct
    ``shingle_words``-grams; A-Z count as a-z.  A text with fewer words is one
    shingle, a text without words has none and is linked with nothing.
    ``component_id`` is the smallest doc_id that links lead to.  Rows that repeat
    a doc_id count as one document; a row without doc_id gets no component.
    """
    if not 1 <= percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be 1 to 100 and shingle_words at least 1")
    texts = documents.select("doc_id", "text")
    agree = (percent / 100) ** KEY_HASHES
    n_keys = math.ceil(math.log(MISS) / math.log(1 - agree)) if percent < 100 else 1
    sketches = stored(texts.mapInArrow(
        _sketcher(shingle_words, n_keys),
        "doc_id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, keys array<bigint>"))
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "print_1", "print_2"]
    classes = stored(usable.groupBy(same_set).agg(
        F.min("doc_id").alias("class_id"), F.first("keys").alias("keys")))

    keyed = classes.select("class_id", "n_shingles", F.posexplode("keys").alias("position", "key"))
    buckets = (keyed.groupBy("position", "key")
               .agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"),
                    F.bit_xor(F.xxhash64("class_id")).alias("bucket"))
               .where("members > 1")
               .withColumn("blocks", F.ceil(F.col("total") / BUCKET_SHINGLES).cast("int")))
    # Keys with the same members have the same bucket id, so they are compared once.
    member = keyed.join(buckets, ["position", "key"]).select("class_id", "bucket", "blocks").distinct()
    own = F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("blocks")).cast("int")
    places = (member.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy(F.col("class_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("bucket", F.least("own", "other").alias("left"),
                                           F.greatest("own", "other").alias("right"))).alias("places")))
    sets = texts.join(places, "doc_id").mapInArrow(
        _expander(shingle_words),
        "bucket bigint, left int, right int, doc_id bigint, shingles binary")
    group = ["bucket", "left", "right"]
    near = stored(sets.repartition(*group).sortWithinPartitions(*group)
                  .mapInArrow(_linker(percent), "src bigint, dst bigint"))

    equal = (usable.join(classes.select(*same_set, "class_id"), same_set)
             .select("doc_id", "class_id").distinct())
    linked = connected_components(near).withColumnRenamed("node", "class_id")
    component = (equal.join(linked, "class_id", "left")
                 .select("doc_id", F.coalesce("component", "class_id").alias("component")))
    component = component.groupBy("doc_id").agg(F.min("component").alias("component"))
    return (sketches.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller doc_id.

    Rows without doc_id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
