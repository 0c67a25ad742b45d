"""Packing documents into training sequences of a fixed length.

Pieces are dealt into groups of about ``GROUP`` pieces; every group is packed
by itself: best fit in descending length first, then a local search that
moves pieces, or exchanges one for one or two for one, between any two
sequences with room.  Each step raises the sum of squared fills, so some
sequences get full and others run empty; the search ends when no step does.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import tokenizer
from playlog.llm.slice_ids import text_ids
from playlog.llm.text_arrays import slices
from playlog.session import checkpointed

GROUP = 20_000


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest sequence that can take it."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    gaps = 0  # bit g is set if a sequence has g places left
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
            bins[at].append(k)
        else:
            gap, at = room, len(bins)
            bins.append([k])
        by_gap[gap - size].append(at)
        gaps |= 1 << (gap - size)
    return bins


def _step(k: int, home: np.ndarray, fill: np.ndarray, lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The pieces to bring into sequence ``k`` and those to give back for them; none if no step raises the squared fill.

    One piece moves in, alone or for one of ``k``; if that does not help, two of one sequence for one of ``k``.
    """
    gap, own = room - fill[k], np.flatnonzero(home == k)
    others = np.flatnonzero((fill[home] < room) & (home != k) & (lengths > 0))
    if not len(others):
        return None
    others = others[np.lexsort((lengths[others], home[others]))]
    give, source = lengths[others], home[others]
    lead = fill[k] - fill[source]
    own = own[np.unique(lengths[own], return_index=True)[1]]
    best, step = 0, None
    for back in (own[:0], *own[:, None]):
        gain = give - lengths[back].sum()
        rise = np.where((gain > 0) & (gain <= gap), gain * (lead + gain), 0)
        at = rise.argmax()
        if rise[at] > best:
            best, step = rise[at], (others[[at]], back)
    if step:
        return step
    places, start = np.arange(len(others)), source * (2 * room + 1)
    for back in own[:, None]:
        # The longest piece that fits beside each one, among those before it in the same sequence.
        left = gap + lengths[back].sum() - give
        beside = np.minimum(np.searchsorted(start + give, start + left, "right"), places) - 1
        gain = give + give[beside] - lengths[back].sum()
        fits = (beside >= 0) & (source[beside] == source) & (left > 0) & (gain > 0)
        rise = np.where(fits, gain * (lead + gain), 0)
        at = rise.argmax()
        if rise[at] > best:
            best, step = rise[at], (others[[at, beside[at]]], back)
    return step


def improve(bins: list[list[int]], lengths: np.ndarray, room: int) -> list[list[int]]:
    """Exchange pieces between any two sequences with room until no step makes their fills more unequal."""
    least = math.ceil(int(lengths.sum()) / room)
    home = np.zeros(len(lengths), np.int64)
    for k, held in enumerate(bins):
        home[held] = k
    fill = np.bincount(home, lengths, len(bins)).astype(np.int64)
    changed = True
    while changed and np.count_nonzero(fill) > least:
        changed = False
        for k in np.argsort(-fill, kind="stable").tolist():
            while 0 < fill[k] < room and (step := _step(k, home, fill, lengths, room)):
                taken, back = step
                source, gain = home[taken[0]], lengths[taken].sum() - lengths[back].sum()
                home[taken], home[back] = k, source
                fill[k], fill[source], changed = fill[k] + gain, fill[source] - gain, True
    if least:
        home[fill[home] == 0] = fill.argmax()  # pieces of length 0 need no sequence of their own
    order = np.argsort(home, kind="stable")
    return [held.tolist() for held in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(held)]


def pack(pieces: DataFrame, room: int, length_column: str = "length", group_size: int = GROUP) -> DataFrame:
    """Adds sequence_id and offset (long) to a table of pieces no longer than ``room``.

    Every sequence is filled without gaps from place 0.  Equal rows are packed
    one by one; a null length counts as 0.  Pieces of length 0 share places.
    The pieces are checkpointed, so that counting them does not compute them twice.
    """
    pieces = checkpointed(pieces)
    groups = max(1, math.ceil(pieces.count() / group_size))
    schema = pieces.drop("sequence_id", "offset").schema

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length_column].fillna(0).to_numpy(np.int64)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, room), lengths, room)):
            sequence[members] = key[0] << 32 | number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return rows[schema.names].assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    dealt = pieces.select(*schema.names).groupBy(F.floor(F.rand(1) * groups))
    return dealt.applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def pieces(
    documents: DataFrame, tokenizer_path: str, room: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token pieces of all documents: doc_id, piece, start, length, ids_crc32.

    A document is the ids of its text and then ``end_id``.  Only longer ones
    are cut, into pieces of ``room`` ids; what does not fill a piece comes
    first.  A null text is empty and so becomes one piece of one id.
    """
    name = tokenizer.send(documents.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            ids, at = tokenizer.with_end(*text_ids(tokenizer.worker_cache(name), data, offsets), end_id)
            sizes = np.diff(at)
            count = -(-sizes // room)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = (sizes - 1) % room + 1
            start = np.where(piece > 0, first[row] + (piece - 1) * room, 0)
            end = first[row] + piece * room
            raw = memoryview(ids.astype("<u4").tobytes())
            bounds = zip(((at[row] + start) * 4).tolist(), ((at[row] + end) * 4).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(end - start),
                    pa.array([zlib.crc32(raw[a:b]) for a, b in bounds], pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")
