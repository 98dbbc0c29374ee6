"""Token ids in flat binary files that training jobs can memory-map.

Each partition of the corpus, taken in ascending doc_id order, becomes two files:

* ``<name>.bin``: the ids of its documents one after the other, as little-endian
  unsigned integers of 16 bits if the vocabulary fits, else of 32;
* ``<name>.idx``: n + 1 unsigned 64-bit offsets of the documents in the ``.bin``
  file, counted in ids, then their n doc_ids as signed 64-bit integers.

A manifest lists the files with their base: the number of ids in all files
before, a prefix sum over one count per file.  Files of a task attempt that
failed are not in the manifest, so a lost executor leaves no wrong ids behind.
"""

from __future__ import annotations

import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.tokenizer import encoder
from starmart.llm.words import slices

NO_ID = -2**63
_OUT_IDS = 1 << 20


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offsets, doc_ids, out = encoder(tokenizer), array.array("Q", [0]), array.array("q"), None
        width = "<u2" if max(encode.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        for batch in slices(batches, "text"):
            if out is None:
                files, root = _open(folder)
                out = files.open_output_stream(f"{root}/{name}.bin")
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(encode.encode(text or "") + end, dtype="<u4")
                out.write(ids.astype(width).tobytes())
                offsets.append(offsets[-1] + len(ids))
                doc_ids.append(NO_ID if doc_id is None else doc_id)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{root}/{name}.idx") as index:
                index.write(np.array(offsets, dtype="<u8").tobytes())
                index.write(np.array(doc_ids, dtype="<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "partition": task.partitionId(), "name": name, "dtype": width,
                "documents": len(doc_ids), "ids": offsets[-1]}])
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts into files in ``folder``; returns the manifest.

    ``folder`` is made if need be; every executor must reach it.  Every document ends with
    ``end_id``; a null text is empty.  Rows without doc_id come first, rows that repeat
    one stand next to each other.
    """
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(ordered.mapInArrow(_writer(folder, tokenizer, end_id),
                                        "partition bigint, name string, dtype string, documents bigint, ids bigint"))
    rows, base = [], 0
    for r in sorted(written.collect(), key=lambda r: r["partition"]):  # one row per file
        rows.append((r["partition"], r["name"], r["dtype"], r["documents"], r["ids"], base))
        base += r["ids"]
    schema = "partition bigint, name string, dtype string, documents bigint, ids bigint, base bigint"
    return documents.sparkSession.createDataFrame(rows, schema)


class TokenFile:
    """One pair of files; local ones are memory-mapped, others read piece by piece."""

    def __init__(self, folder: str, name: str, dtype: str, documents: int):
        files, root = _open(folder)
        self._dtype = np.dtype(dtype)
        with files.open_input_file(f"{root}/{name}.idx") as index:
            self.offsets = np.frombuffer(index.read(8 * (documents + 1)), dtype="<u8").astype(np.int64)
            self.doc_ids = np.frombuffer(index.read(8 * documents), dtype="<i8")
        local = isinstance(files, pafs.LocalFileSystem)
        self._ids = pa.memory_map(f"{root}/{name}.bin") if local else files.open_input_file(f"{root}/{name}.bin")

    def ids(self, document: int) -> np.ndarray:
        start, end = self.offsets[document], self.offsets[document + 1]
        self._ids.seek(int(start) * self._dtype.itemsize)
        return np.frombuffer(self._ids.read_buffer(int(end - start) * self._dtype.itemsize), dtype=self._dtype)

    def close(self) -> None:
        self._ids.close()


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for f in (row for batch in batches for row in batch.to_pylist()):
            tokens = TokenFile(folder, f["name"], f["dtype"], f["documents"])
            first = 0
            while first < f["documents"]:
                last = int(np.searchsorted(tokens.offsets, tokens.offsets[first] + _OUT_IDS, side="right")) - 1
                last = min(max(last, first + 1), f["documents"])
                ids = [tokens.ids(k).astype("<u4").tobytes() for k in range(first, last)]
                doc_ids = tokens.doc_ids[first:last]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(tokens.offsets[first:last] + f["base"]),
                    pa.array(np.diff(tokens.offsets[first:last + 1])), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last
            tokens.close()
    return read


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, from the files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    each = manifest.repartition(max(1, manifest.count()), F.col("partition"))
    return each.mapInArrow(_reader(folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
