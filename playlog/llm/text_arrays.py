"""Text columns as flat byte arrays, for vectorised work inside Arrow batches.

A batch of texts is one array of UTF-8 bytes plus the offset of each text.
Null texts count as empty.  Words are maximal runs of bytes other than the six
ASCII white-space characters, so they can be found without decoding.
Slices of text are compared by 64-bit hashes; among a billion distinct slices
the chance of any collision is about one in forty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

# Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and len(column) + 1 offsets into it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut batches into runs of rows whose texts hold at most ``limit`` bytes.

    A longer text gets a slice of its own.  Yields (rows, bytes, offsets), so
    the memory of vectorised steps is bounded by ``limit`` or the longest text.
    """
    for batch in batches:
        data, offsets = flat_texts(batch.column(batch.schema.names.index(column)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags that stay within one text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    begins = inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1])))
    stops = inside & (edge[1:] | np.concatenate((~inside[1:], [True])))
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the text that holds it."""
    starts, ends = runs(IS_WORD_BYTE[data], offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    return starts, ends, rows_of(starts, offsets)


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the text that holds each of the ascending positions."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def counts(rows: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(rows, minlength=texts).astype(np.int64)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each slice, whatever its position."""
    global _powers
    if len(_powers[0]) < len(data) + 1:
        size = max(len(data) + 1, SLICE_BYTES + 1)
        grown = []
        for factor in (BASE, INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(grown)
    up, down = _powers
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64, out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every slice, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within one text, and their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mixed(total[first]), first
