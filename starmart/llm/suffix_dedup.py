"""Removal of long byte strings that an earlier document has, by suffix sorting.

Every string of ``LENGTH`` bytes belongs to the shard that its smallest hashed 8-gram
names, so equal strings always meet.  Neighbouring strings mostly share that 8-gram, their
anchor, and travel as one fragment.  A string reaches beyond its anchor by half its
other bytes on at least one side, so a shard can drop every fragment whose anchor no
other document has with the same bytes on either side.  It keeps one of each set of
equal fragments and sorts the suffixes of the rest by induction (``suffix_array``):
equal strings then stand next to each other, and the smallest doc_id among them
decides which copies go.

The number of shards grows with the corpus.  A fragment that thousands of documents
repeat is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.suffix_array import equal_to_previous, suffix_order
from starmart.llm.words import grouped, mix, slices, utf8

LENGTH = 50
SHARD_BYTES = 8_000_000
_GRAM = 8
_SEND_BYTES = 48_000_000
_SLICE_BYTES = 2 << 20
_NAMES = ["shard", "fragments", "text", "text_bytes", "anchor", "doc_id", "text_key", "start", "length"]
_TYPES = ["u1", "i8", "i8", "i8", "i4"]  # of anchor, doc_id, text_key, start and length


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, its smallest 8-gram: 32 bits of hash, then its place.

    Of equal hashes the leftmost counts, so equal strings have the same anchor.
    """
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
    least = mix(grams) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - _GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _shared_by_documents(keys: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether another document has the same key."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    least, most = (f.reduceat(doc_id[order], first) for f in (np.minimum, np.maximum))
    shared = np.empty(len(keys), dtype=bool)
    shared[order] = np.repeat(least < most, np.diff(np.append(first, len(order))))
    return shared


def _may_repeat(text: np.ndarray, start: np.ndarray, many: np.ndarray, anchor: np.ndarray,
                doc_id: np.ndarray, length: int) -> np.ndarray:
    """Fragments that share their anchor and the bytes beside it with another document."""
    side = (length - _GRAM + 1) // 2
    # All runs of eight bytes as integers, without copying the text.
    eights = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    repeat = np.zeros(len(start), dtype=bool)
    for shift in (0, -side):
        begin = start + anchor + shift
        inside = np.flatnonzero((begin >= start) & (begin + side + _GRAM <= start + many))
        if len(inside):
            keys = np.zeros(len(inside), dtype=np.uint64)
            for k in [*range(0, side, 8), side]:
                keys = mix(keys ^ eights[begin[inside] + k], 1)
            repeat[inside[_shared_by_documents(keys, doc_id[inside])]] = True
    return repeat


def _pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all pieces, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


def _fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, row, first byte and length of every fragment of the batch."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.uint64),) + (np.zeros(0, dtype=np.int64),) * 3
    least = _anchors(data, length)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    valid = np.arange(len(least)) <= offsets[1:][row] - length
    new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]) & valid
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True)) + length
    return least[starts], row[starts], starts, ends - starts


_CODEC = pa.Codec("zstd", compression_level=3)


def _packed(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values first, then the second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpacked(packed: bytes, count: int, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(_CODEC.decompress(packed, count * width), dtype=np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def _sender(length: int, shards: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[list[np.ndarray]]] = {}
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            for shard, parts in held.items():
                text, *columns = (np.concatenate(x) for x in zip(*parts))
                packed = [_packed(x) for x in (text, *columns)]
                values = [shard, len(columns[0]), packed[0], len(text), *packed[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=_NAMES)
            held.clear()

        for batch in slices(batches, "text", _SLICE_BYTES):
            data, offsets = utf8(batch.column("text"))
            anchor, row, start, many = _fragments(data, offsets, length)
            shard = (mix(anchor >> np.uint64(32), 9) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            anchor, row, start, many, shard = (x[order] for x in (anchor, row, start, many, shard))
            text = _pieces(data, start, many)
            columns = [(anchor & np.uint64(0xFFFFFFFF)).astype(np.int64) - start, batch.column("doc_id").to_numpy()[row],
                       batch.column("text_key").to_numpy()[row], start - offsets[row], many]
            columns = [c.astype(t) for c, t in zip(columns, _TYPES)]
            first = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            text_ends = np.concatenate([[0], np.cumsum(many)])
            for a, b in zip(first, first[1:]):
                if b > a:
                    held.setdefault(int(shard[a]), []).append(
                        [text[text_ends[a]:text_ends[b]], *(c[a:b] for c in columns)])
            size += len(text)
            if size > _SEND_BYTES:
                yield from sent()
                size = 0
        yield from sent()
    return send


def _received(group: pa.Table) -> list[np.ndarray]:
    """Text, anchor, doc_id, text_key, start and length of all fragments of a shard."""
    parts = []
    for r in group.to_pylist():
        names = ["anchor", "doc_id", "text_key", "start", "length"]
        parts.append([_unpacked(r["text"], r["text_bytes"], "u1"),
                      *(_unpacked(r[n], r["fragments"], t) for n, t in zip(names, _TYPES))])
    return [np.concatenate(x) for x in zip(*parts)]


def earliest_owner(fragments: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of ``length`` bytes in each fragment, the smallest owner of an equal one."""
    # No UTF-8 text has the byte 255; adding 2 makes it 1, below all others, and 0 the end.
    text = np.append(np.frombuffer(b"\xff".join(fragments) + b"\xff", dtype=np.uint8) + np.uint8(2), np.uint8(0))
    sizes = np.array([len(f) for f in fragments])
    order = suffix_order(text, length)
    owner = np.append(np.repeat(owners, sizes + 1), owners.max())
    first = np.flatnonzero(~equal_to_previous(text, order, length))
    least = np.minimum.reduceat(owner[order], first)
    result = np.empty(len(text), dtype=np.int64)
    result[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    begin = np.cumsum(sizes + 1) - sizes - 1
    return [result[a:a + s - length + 1] for a, s in zip(begin, sizes)]


def _finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["shard"]):
            text, anchor, doc_id, text_key, start, many = _received(group)
            text_start = np.cumsum(many, dtype=np.int64) - many
            if not len(many):
                continue
            shared = np.flatnonzero(_may_repeat(text, text_start, many, anchor, doc_id, length))
            if not len(shared):
                continue
            raw, number, owners, which = text.tobytes(), {}, [], np.empty(len(shared), dtype=np.int64)
            for k, (a, n, d) in enumerate(zip(text_start[shared].tolist(), many[shared].tolist(),
                                              doc_id[shared].tolist())):
                at = which[k] = number.setdefault(raw[a:a + n], len(number))
                if at == len(owners):
                    owners.append(d)
                elif d < owners[at]:
                    owners[at] = d
            earliest = earliest_owner(list(number), np.array(owners), length)
            flat, sizes = np.concatenate(earliest), np.array([len(x) for x in earliest])
            base = np.cumsum(sizes) - sizes
            for a in range(0, len(shared), 1 << 16):
                yield _repeated(shared[a:a + (1 << 16)], which[a:a + (1 << 16)], flat, sizes, base,
                                doc_id, text_key, start, length)
    return find


def _repeated(chosen: np.ndarray, which: np.ndarray, earliest: np.ndarray, sizes: np.ndarray, base: np.ndarray,
              doc_id: np.ndarray, text_key: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """The byte ranges of the chosen fragments that a document before theirs has too."""
    many = sizes[which]
    within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    fragment = np.repeat(np.arange(len(chosen)), many)
    gone = earliest[base[which][fragment] + within] < doc_id[chosen][fragment]
    edge = np.append(True, fragment[1:] != fragment[:-1])
    begins = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])))
    ends = np.flatnonzero(gone & (np.append(edge[1:], True) | ~np.append(gone[1:], False)))
    owner = chosen[fragment[begins]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id[owner]), pa.array(text_key[owner]), pa.array(start[owner] + within[begins], pa.int32()),
         pa.array(start[owner] + within[ends] + length, pa.int32())],
        names=["doc_id", "text_key", "begin", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        rows = []
        for row, (begins, ends) in enumerate(zip(batch.column("begins"), batch.column("ends"))):
            text = data[offsets[row]:offsets[row + 1]]
            change = np.zeros(len(text) + 1, dtype=np.int64)
            if begins.is_valid:
                np.add.at(change, begins.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_substrings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents``.

    A byte of a text goes if any string of ``length`` bytes that covers it also starts in
    a document with a smaller doc_id.  ``n_spans`` counts the runs that went, ``kept`` holds
    the bytes that are left; a cut may fall within a character.  A null text is empty.
    Rows that repeat a doc_id don't count as earlier than each other, and rows without
    one keep all their bytes and count as earlier than none.
    """
    if not 2 * _GRAM <= length <= 256:
        raise ValueError(f"length must be {2 * _GRAM} to 256")
    # Only where a doc_id repeats does it take more than the id to tell texts apart.
    repeated = stored(documents.groupBy("doc_id").count().where("count > 1")
                      .select("doc_id", F.lit(True).alias("repeated")))
    texts = documents.select("doc_id", "text").join(repeated, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("repeated"), F.xxhash64("text")).otherwise(0).alias("text_key"))
    searched = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    size = searched.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    sent = searched.mapInArrow(_sender(length, shards), (
        "shard bigint, fragments bigint, text binary, text_bytes bigint, anchor binary, doc_id binary, "
        "text_key binary, start binary, length binary"))
    ranges = (sent.repartition(shards, "shard").sortWithinPartitions("shard")
              .mapInArrow(_finder(length), "doc_id bigint, text_key bigint, begin int, end int")
              .groupBy("doc_id", "text_key").agg(F.collect_list("begin").alias("begins"),
                                                 F.collect_list("end").alias("ends")))
    return texts.join(ranges, ["doc_id", "text_key"], "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
