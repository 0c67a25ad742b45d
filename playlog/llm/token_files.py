"""Token ids of a corpus as bit-packed files, in ascending document order.

Every id takes the least number of bits that the vocabulary needs.  A file is
a run of blocks of ``BLOCK`` ids, each in whole bytes, then the document ids
and the end of each document (64-bit), the byte offset of each block, and a
footer.  Any range of ids is read from the few blocks that hold it.

A manifest table names the files that count, with the position of their first
id in the corpus.  A repeated or abandoned write leaves files that no manifest
names.  Null texts hold only the end id; null document ids come first; rows
that repeat an id are kept, in the order of their texts.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm import bits, shared_files, tokenizer
from playlog.llm.slice_ids import text_ids
from playlog.llm.text_arrays import slices

BLOCK = 1 << 14
FOOTER = struct.Struct("<4sIQQ")
MAGIC = b"TIDS"
NO_ID = np.iinfo(np.int64).min


class Writer:
    """Writes one file; ``add`` takes whole documents."""

    def __init__(self, path: str, width: int):
        self.file, self.width = shared_files.create(path), width
        self.waiting, self.count = np.zeros(0, np.int32), 0
        self.documents, self.ends, self.blocks = [], [], [0]

    def _put(self, ids: np.ndarray) -> None:
        packed = bits.pack(ids, self.width)
        self.file.write(packed.tobytes())
        self.blocks.append(self.blocks[-1] + len(packed))

    def add(self, documents: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.documents.append(documents)
        self.ends.append(offsets[1:] + self.count)
        self.count += len(ids)
        ids = np.concatenate((self.waiting, ids))
        whole = len(ids) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self._put(ids[at : at + BLOCK])
        self.waiting = ids[whole:]

    def close(self) -> None:
        if len(self.waiting):
            self._put(self.waiting)
        documents = np.concatenate(self.documents)
        for column in (documents, np.concatenate(self.ends), np.array(self.blocks)):
            self.file.write(column.astype("<i8").tobytes())
        self.file.write(FOOTER.pack(MAGIC, self.width, self.count, len(documents)))
        self.file.close()


class TokenFile:
    """Random access to the ids of one file, through a memory map."""

    def __init__(self, path: str):
        self.data = shared_files.mapped(path)
        magic, self.width, self.count, documents = FOOTER.unpack(self.data[-FOOTER.size :].tobytes())
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        blocks = -(-self.count // BLOCK) + 1
        tables = self.data[len(self.data) - FOOTER.size - 8 * (2 * documents + blocks) : -FOOTER.size].view("<i8")
        self.documents, ends, self.blocks = np.split(tables, [documents, 2 * documents])
        self.offsets = np.concatenate(([0], ends))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to ``end`` of the file."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        parts = [
            bits.unpack(self.data[self.blocks[k] : self.blocks[k + 1]], self.width, min(BLOCK, self.count - k * BLOCK))
            for k in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * BLOCK : end - first * BLOCK].astype(np.uint32)


def write(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode all texts into files below ``folder``; returns the manifest, stored there too.

    Manifest columns: part, path, tokens, start (ids in earlier files).
    """
    spark = documents.sparkSession
    name = tokenizer.send(spark, tokenizer_path)
    width = bits.width_for(max(tokenizer.vocabulary_size(tokenizer_path) - 1, end_id))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, out = TaskContext.get().partitionId(), f"{folder}/ids/{uuid.uuid4().hex}.bin", None
        for rows, data, offsets in slices(batches, "text"):
            out = out or Writer(path, width)
            ids, at = tokenizer.with_end(*text_ids(tokenizer.worker_cache(name), data, offsets), end_id)
            out.add(rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False), ids, at)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "tokens": [out.count]})

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(written, "part long, path string, tokens long").write.parquet(f"{folder}/manifest")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a corpus, one row each, with the position of their first id."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema("part long, path string, tokens long").parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens, tokens (little-endian unsigned 32-bit ids)."""

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                at = 0
                while at < len(file.documents):
                    end = max(int(np.searchsorted(file.offsets, file.offsets[at] + (1 << 20), "right")) - 1, at + 1)
                    offsets = file.offsets[at : end + 1]
                    ids = file.ids(int(offsets[0]), int(offsets[-1])).astype("<u4")
                    places = pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32))
                    tokens = pa.Array.from_buffers(pa.binary(), end - at, [None, places, pa.py_buffer(ids.tobytes())])
                    found = file.documents[at:end]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found, mask=found == NO_ID),
                            pa.array(offsets[:-1] + row["start"]),
                            pa.array(np.diff(offsets)),
                            tokens,
                        ],
                        ["doc_id", "start", "n_tokens", "tokens"],
                    )
                    at = end

    files = manifest(spark, folder)
    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(stored, "doc_id long, start long, n_tokens long, tokens binary")
