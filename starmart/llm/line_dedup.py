"""Removal of passages of lines that other documents have too.

Every line of ``MIN_BYTES`` is a chunk, and so are every two neighbouring lines that are not both
that long.  A chunk depends on nothing around it, so a passage is found wherever it stands,
and chunks that overlap cover it from its first line to its last.  Chunks that an earlier
document has are joined to runs after their bytes were compared with the first copy's.  A run
of ``MIN_BYTES`` or more is a repeated passage and stays only in the document with the smallest
doc_id; shorter ones, such as two lines that many programs share, are nobody's copy and stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.storage import stored
from starmart.llm.words import EXACT, LINES, Words, mix, slices, utf8, words
from starmart.session import unique_name

MIN_BYTES = 80  # the shortest passage that is removed


@dataclass
class _Chunks:
    """All chunks of a batch in the order of their rows, and the lines they are made of.

    A chunk's number is twice that of its first line in the row, plus 1 for a long line alone.
    """

    lines: Words
    row: np.ndarray
    number: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return self.lines.start[self.first]

    @property
    def end(self) -> np.ndarray:
        return self.lines.end[self.last]


def _chunks(data: np.ndarray, offsets: np.ndarray) -> _Chunks:
    """Blank lines between two lines belong to their chunk."""
    lines = words(data, offsets, LINES, EXACT)
    is_long = lines.end - lines.start >= MIN_BYTES
    # Two long lines are found one by one.
    pairs = np.flatnonzero((lines.row[1:] == lines.row[:-1]) & ~(is_long[1:] & is_long[:-1]))
    long = np.flatnonzero(is_long)
    first, last = np.concatenate([pairs, long]), np.concatenate([pairs + 1, long])
    hashes = np.concatenate([mix(lines.hash[pairs + 1] ^ mix(lines.hash[pairs], 1), 2), mix(lines.hash[long], 3)])
    number = 2 * (first - lines.first[lines.row[first]]) + (first == last)
    order = np.argsort(first, kind="stable")
    return _Chunks(lines, *(x[order] for x in (lines.row[first], number, first, last, hashes)))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = _chunks(*utf8(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(found.row)), pa.array(found.number),
             pa.array(found.hash.view(np.int64)), pa.array(found.end - found.start)],
            names=["doc_id", "number", "hash", "bytes"])


def _read_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the chunks whose numbers are asked for."""
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        wanted = [set(x) for x in batch.column("numbers").to_pylist()]
        found = _chunks(data, offsets)
        picked = [k for k, (row, n) in enumerate(zip(found.row.tolist(), found.number.tolist())) if n in wanted[row]]
        start, end = found.start[picked], found.end[picked]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.hash[picked].view(np.int64)), pa.array(end - start),
             pa.array([data[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
            names=["hash", "bytes", "first_text"])


def _remover(repeated: str):
    """Cuts out the passages that the column named ``repeated`` lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            found = _chunks(data, offsets)
            lines, start, end = found.lines, found.start, found.end
            bounds = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
            texts, removed = [None] * batch.num_rows, np.zeros(batch.num_rows, dtype=np.int64)
            for row, repeats in enumerate(batch.column(repeated)):
                if not repeats.is_valid:
                    continue
                # Rows that share a doc_id may have different chunks of one number.
                firsts = {(x["number"], x["first_text"]) for x in repeats.as_py()}
                gone = np.zeros(lines.first[row + 1] - lines.first[row] + 2, dtype=bool)
                for k in range(bounds[row], bounds[row + 1]):
                    if (int(found.number[k]), data[start[k]:end[k]].tobytes()) in firsts:
                        gone[found.first[k] - lines.first[row] + 1:found.last[k] - lines.first[row] + 2] = True
                edges = np.flatnonzero(gone[1:] != gone[:-1]) + lines.first[row]
                done, parts = offsets[row], []
                for a, b in zip(edges[::2], edges[1::2]):
                    if lines.end[b - 1] - lines.start[a] < MIN_BYTES:
                        continue
                    parts.append(data[done:lines.start[a]].tobytes())
                    # The line break after a removed passage goes with it.
                    done = min(lines.end[b - 1] + 1, offsets[row + 1])
                if parts:
                    removed[row] = len(parts)
                    parts.append(data[done:offsets[row + 1]].tobytes())
                    texts[row] = b"".join(parts).decode("utf-8")
            columns = {name: batch.column(name) for name in batch.schema.names if name != repeated}
            columns["text"] = pc.if_else(pa.array(removed == 0), batch.column("text").cast(pa.string()),
                                         pa.array(texts, pa.string()))
            columns["n_removed_chunks"] = pa.array(removed)
            yield pa.RecordBatch.from_pydict(columns)
    return run


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with repeated passages cut out of ``text``.

    Adds ``n_removed_chunks``, the number of places where something was cut out, in place of a
    column of that name.  Within one document the first copy stays as well.  Rows that repeat a
    doc_id count as one document.  Rows without doc_id and null texts stay
    as they are; a text can become empty.
    """
    documents = documents.drop("n_removed_chunks")
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    same = ["hash", "bytes"]
    repeated_id, repeated = unique_name("id_"), unique_name("repeats_")  # no column of the table is named so
    chunks = stored(texts.mapInArrow(_find, "doc_id bigint, number bigint, hash bigint, bytes bigint"))
    seen = stored(chunks.groupBy(*same).agg(
        F.min(F.struct("doc_id", "number")).alias("first"), F.max(F.struct("doc_id", "number")).alias("last"))
        .where("first <> last").select(*same, "first"))
    firsts = seen.groupBy("first.doc_id").agg(F.collect_list("first.number").alias("numbers"))
    first_texts = (texts.join(firsts, "doc_id")
                   .mapInArrow(_read_first, "hash bigint, bytes bigint, first_text binary").dropDuplicates(same))
    # In a document that says one line three times, the second pair is half of the first.
    part_of_first = ((F.col("doc_id") == F.col("first.doc_id"))
                     & (F.col("number") < F.col("first.number") + F.when(F.col("number") % 2 == 0, 4).otherwise(2)))
    repeats = (chunks.join(seen, same).where(~part_of_first)
               .select("doc_id", "number", *same).distinct().join(first_texts, same)
               .groupBy("doc_id").agg(F.collect_list(F.struct("number", "first_text")).alias("repeats"))
               .select(F.col("doc_id").alias(repeated_id), F.col("repeats").alias(repeated)))
    joined = documents.join(repeats, documents["doc_id"] == F.col(repeated_id), "left").drop(repeated_id)
    schema = StructType([*documents.schema.fields, StructField("n_removed_chunks", LongType())])
    return joined.mapInArrow(_remover(repeated), schema)


def distinct_passages(documents: DataFrame) -> DataFrame:
    """``documents`` after the removal, without those of which no visible text is left."""
    cut = remove_repeated_lines(documents)
    emptied = (F.col("n_removed_chunks") > 0) & ~F.col("text").rlike(r"\S")
    return cut.where(~emptied).select(documents.columns)
