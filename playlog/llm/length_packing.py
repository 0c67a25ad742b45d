"""Packing documents into sequences by the histogram of their lengths.

Only the histogram is planned, so a plan costs the same for any corpus.
Lengths are placed longest first, each into the shortest sequences that have
room; sequences filled in the same pattern are kept as one group with a count.
A plan says which ranks of a length go where, and documents find their place by
their rank among those of equal length.

Documents stay whole where that packs well.  Otherwise whatever is longer than a
half, a quarter, ... of a sequence is cut to that length, until little is padded.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import tokenizer
from playlog.llm.components import stored
from playlog.llm.ranks import ranked
from playlog.llm.text_arrays import slices, words

# Share of padding up to which documents are not cut further, and the least length they are cut to.
PADDING = 0.01
SHORTEST_CUT = 64


class Slot(NamedTuple):
    """Where ``sequences * copies`` pieces of one length go, from ``rank`` on: side by side, then one behind the other."""

    length: int
    rank: int
    sequences: int
    copies: int
    sequence: int
    offset: int


def plan(histogram: Mapping[int, int], room: int) -> tuple[list[Slot], int]:
    """Slots for all pieces, in descending length and ascending rank, and the number of sequences."""
    groups: list[tuple[int, int, int]] = []  # fill, first sequence, count
    slots, used = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if groups and groups[0][0] + length <= room:
                fill, first, count = heapq.heappop(groups)
                next_fill = groups[0][0] if groups else room
                copies = max(1, min((next_fill - fill) // length, left // count))
                taken = min(count, left)
            else:
                fill, first, copies = 0, used, min(left, room // length)
                count = taken = left // copies
                used += count
            slots.append(Slot(length, rank, taken, copies, first, fill))
            rank, left, fill_after = rank + taken * copies, left - taken * copies, fill + copies * length
            if fill_after < room:
                heapq.heappush(groups, (fill_after, first, taken))
            if taken < count:
                heapq.heappush(groups, (fill, first + taken, count - taken))
    return slots, used


def cut_lengths(tokens: int, room: int, longest: int) -> list[int]:
    """Whole sequences first, then pieces of ``longest`` and what remains."""
    whole, rest = divmod(tokens, room)
    cut, last = divmod(rest, longest)
    return [room] * whole + [longest] * cut + [last] * (last > 0)


def longest_piece(rests: Mapping[int, int], tokens: int, room: int) -> int:
    """The greatest length to which documents can be cut so that padding stays small.

    ``rests`` counts what documents hold beyond whole sequences.  If no length
    will do, the one with the least padding is taken.
    """
    tried = []
    longest = room
    while longest >= min(SHORTEST_CUT, room):
        pieces: Counter[int] = Counter()
        for rest, count in rests.items():
            for length in cut_lengths(rest, room, longest):
                pieces[length] += count
        padded = plan(pieces, room)[1] * room - sum(n * count for n, count in pieces.items())
        # One sequence is rarely full, whatever the cut.
        if padded <= PADDING * tokens + room:
            return longest
        tried.append((padded, -longest))
        longest //= 2
    return -min(tried)[1]


def _cut(name: str, room: int, longest: int, end_id: int):
    """Token pieces of Arrow batches of documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            starts, ends, _ = words(data, offsets)
            ids, lengths = tokenizer.worker_cache(name).of(data, starts, ends)
            before = np.concatenate(([0], np.cumsum(lengths)))
            ids, at = tokenizer.with_end(ids, before[np.searchsorted(starts, offsets)], end_id)
            sizes = np.diff(at)
            cuts = [cut_lengths(n, room, longest) for n in sizes.tolist()]
            row = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            length = np.array([n for c in cuts for n in c], np.int64)
            end = np.cumsum(length)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(end.tolist(), length.tolist())]
            columns = [pa.array(x) for x in (end - length - at[row], length, np.array(sums, np.int64), sizes[row])]
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), *columns], COLUMNS)

    return cut


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def pieces(
    documents: DataFrame, tokenizer_path: str, room: int, end_id: int, longest: int | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens.

    The tokenizer must treat words between ASCII white space independently.  A
    document is the ids of its text and then ``end_id``; a null text is empty.
    """
    name = tokenizer.send(documents.sparkSession, tokenizer_path)
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return texts.mapInArrow(_cut(name, room, longest or room, end_id), schema)


def place(cut: DataFrame, room: int) -> DataFrame:
    """Adds sequence_id and offset to a table of pieces with a ``length`` of 1 to ``room``.

    Equal rows are pieces of their own.  At most ``room`` counts reach the driver.
    """
    rows = ranked(cut.drop("rank", "size", "sequence_id", "offset").sortWithinPartitions("length"), ["length"]).drop("size")
    slots, _ = plan(dict(rows.groupBy("length").count().collect()), room)
    table = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    keys = np.lexsort((table[1], table[0]))
    length, rank, sequences, _, sequence, offset = table[:, keys]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = length << 40 | rank
        for batch in batches:
            own, number = (batch.column(batch.schema.names.index(c)).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(first, own << 40 | number, "right") - 1
            behind, beside = np.divmod(number - rank[slot], sequences[slot])
            kept = [batch.column(k) for k, c in enumerate(batch.schema.names) if c != "rank"]
            columns = [*kept, pa.array(sequence[slot] + beside), pa.array(offset[slot] + behind * own)]
            yield pa.RecordBatch.from_arrays(columns, [*[c for c in batch.schema.names if c != "rank"], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("rank").schema.fields)
    return rows.mapInArrow(placed, f"{fields}, sequence_id long, offset long")


def pack(documents: DataFrame, tokenizer_path: str, room: int, end_id: int) -> DataFrame:
    """Every token of all documents in sequences of at most ``room``: the pieces with sequence_id and offset.

    The documents are tokenized once more only if they have to be cut to avoid padding.
    """
    whole = stored(pieces(documents, tokenizer_path, room, end_id), "pieces")
    rests = dict(whole.where(F.col("length") < room).groupBy("length").count().collect())
    tokens = whole.agg(F.sum("length")).first()[0] or 0
    longest = longest_piece(rests, tokens, room)
    return place(whole if longest == room else pieces(documents, tokenizer_path, room, end_id, longest), room)
