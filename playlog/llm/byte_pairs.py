"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split without regular expressions, each distinct slice is merged
once (see ``slice_ids``), and decoding gathers the bytes of every id from one
flat table.  Null texts encode to no ids, null ids decode to empty bytes;
rows are kept one to one, in any order and however often they repeat.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from playlog.llm.slice_ids import INNER_SPACE, LETTER, NUMBER, OTHER, SliceIds, text_ids
from playlog.llm.text_arrays import ragged, slices

LONG_SLICE = 64
NONE = np.iinfo(np.int32).max


class Ranks:
    """A vocabulary of byte strings in merge order."""

    def __init__(self, lines: list[bytes]):
        pairs = [line.split() for line in lines if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        merges = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 20 | right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()] + [NONE], np.int32)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or NONE."""
        keys = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self.pairs, keys)
        hit = at < len(self.pairs)
        hit[hit] = self.pairs[at[hit]] == keys[hit]
        return self.merged[np.where(hit, at, len(self.pairs))]

    def merge_many(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Merge short slices side by side: one row each, lowest rank first, leftmost on ties."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        rows = np.zeros((len(pieces), width + 1), np.int32)
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        inside = np.arange(width + 1) < lengths[:, None]
        rows[inside] = self.single[flat]
        ranks = np.full((len(pieces), width + 1), NONE, np.int32)
        pairs = np.arange(width) < lengths[:, None] - 1
        ranks[:, :-1][pairs] = self.joined(rows[:, :-1][pairs], rows[:, 1:][pairs])
        live = np.arange(len(pieces))
        column = np.arange(width + 1)
        while len(live):
            at = ranks[live].argmin(axis=1)
            best = ranks[live, at]
            live, at, best = live[best != NONE], at[best != NONE], best[best != NONE]
            if not len(live):
                break
            shift = np.minimum(column + (column > at[:, None]), width)
            rows[live] = np.take_along_axis(rows[live], shift, axis=1)
            ranks[live] = np.take_along_axis(ranks[live], shift, axis=1)
            rows[live, at] = best
            lengths[live] -= 1
            ends = at + 1 >= lengths[live]
            ranks[live, at] = np.where(ends, NONE, self.joined(best, rows[live, np.minimum(at + 1, width)]))
            left = at > 0
            ranks[live[left], at[left] - 1] = self.joined(rows[live[left], at[left] - 1], best[left])
        return [row[:n] for row, n in zip(rows, lengths.tolist())]

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long slice with a heap, in time n log n."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tokens = [piece[k : k + 1] for k in range(len(ids))]
        heap = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(ids) and (rank := self.ids.get(tokens[left] + tokens[right])) is not None:
                heapq.heappush(heap, (rank, left, right, len(tokens[left]) + len(tokens[right])))

        for k in range(len(ids)):
            offer(k)
        while heap:
            rank, left, right, size = heapq.heappop(heap)
            if ids[left] < 0 or after[left] != right or len(tokens[left]) + len(tokens[right]) != size:
                continue
            tokens[left] += tokens[right]
            ids[left], ids[right] = rank, -1
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of distinct slices and the number of ids of each."""
        out: list = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                out[k] = np.array([whole], np.int32)
            elif len(piece) > LONG_SLICE:
                out[k] = self.merge_long(piece)
            else:
                by_width.setdefault(-(-len(piece) // 4), []).append(k)
        for group in by_width.values():
            for k, ids in zip(group, self.merge_many([pieces[k] for k in group])):
                out[k] = ids
        return np.concatenate(out), np.array([len(x) for x in out], np.int64)


@cache
def _worker_ranks(name: str) -> Ranks:
    with open(SparkFiles.get(name), "rb") as file:
        return Ranks(file.read().splitlines())


@cache
def library_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the patterns of tiktoken see it."""
    points = np.concatenate((np.arange(0xD800), np.arange(0xE000, 0x110000)))  # all but surrogates
    every = points.astype("<u4").tobytes().decode("utf-32-le")
    single_bytes = {bytes([k]): k for k in range(256)}
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", INNER_SPACE)):
        matching = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matching.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return table


@cache
def _worker_cache(name: str) -> SliceIds:
    return SliceIds(_worker_ranks(name).encode, library_classes())


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of every text: columns (id, ids array<int>, ends array<int>).

    ``ends`` holds the byte position in the text at which each id ends.  The
    rank file (one base64 token and its rank a line) is sent to the executors.
    """
    documents.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rpartition("/")[2]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, ids_of = _worker_ranks(name), _worker_cache(name)
        for rows, data, offsets in slices(batches, "text"):
            ids, at = text_ids(ids_of, data, offsets)
            ends = np.cumsum(ranks.lengths[ids]) - np.repeat(offsets[:-1], np.diff(at))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), _lists(ids, at), _lists(ends.astype(np.int32), at)], ["id", "ids", "ends"]
            )

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    out = texts.mapInArrow(encoded, f"id {kind}, ids array<int>, ends array<int>")
    return out.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that the column ``ids`` stands for, and drops the array columns."""
    encoded.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rpartition("/")[2]
    kept = [f for f in encoded.schema.fields if f.name not in ("ids", "ends", "decoded")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _worker_ranks(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(part.schema.names.index("ids"))
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                sizes = np.array(lists.value_lengths().fill_null(0), np.int64)
                lengths = ranks.lengths[ids]
                data = ranks.bytes[ragged(ranks.starts[ids], lengths)]
                ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(sizes)))]
                texts = pa.Array.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
                )
                columns = [part.column(part.schema.names.index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, texts.cast(pa.binary())], [*(f.name for f in kept), "decoded"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "decoded binary"])
    return encoded.mapInArrow(decoded, schema)
