"""Ascending integers in little more than two bits each beyond their average gap.

The low bits of every value are packed side by side.  The high parts are
written in unary: a one for each value, a zero for each step of the high part.
Values are read by selecting ones, and searched by selecting zeros.
"""

from __future__ import annotations

import numpy as np

from playlog.llm import bits


class EliasFano:
    """A sequence over arrays that may be memory maps; see ``encode``."""

    def __init__(self, arrays: dict[str, np.ndarray], prefix: str):
        self.low, self.high = arrays[f"{prefix}.low"], arrays[f"{prefix}.high"]
        self.count, self.width = (int(x) for x in arrays[f"{prefix}.shape"])
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones = np.cumsum(ones) - ones
        self.zeros = np.arange(len(ones)) * 64 - self.ones

    def _select(self, rank: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """The place of the one (or zero) bit with the given number, counted from 0."""
        word = np.searchsorted(before, rank, "right") - 1
        left, rest = self.high[word], rank - before[word]
        if flip:
            left = ~left
        place = word * 64
        for step in (32, 16, 8, 4, 2, 1):
            held = np.bitwise_count(left & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = rest >= held
            rest = rest - held * beyond
            left = np.where(beyond, left >> np.uint64(step), left)
            place += step * beyond
        return place

    def _low(self, at: np.ndarray) -> np.ndarray:
        return bits.take(self.low, self.width, at) if self.width else np.zeros(len(at), np.uint64)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        high = self._select(at, self.ones, False) - at
        return high.astype(np.uint64) << np.uint64(self.width) | self._low(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of the first value that is not below each given one."""
        if not self.count:
            return np.zeros(len(values), np.int64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        last = int(self.zeros[-1] + 64 - np.bitwise_count(self.high[-1])) - 1
        past = high > last
        high = np.minimum(high, last)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self.zeros, True) + 1 - high, 0)
        end = np.minimum(self._select(high, self.zeros, True) - high, self.count)
        low = values & np.uint64((1 << self.width) - 1)
        live = np.flatnonzero(start < end)
        while len(live):
            middle = (start[live] + end[live]) >> 1
            less = self._low(middle) < low[live]
            start[live] = np.where(less, middle + 1, start[live])
            end[live] = np.where(less, end[live], middle)
            live = live[start[live] < end[live]]
        return np.where(past, self.count, start)


def encode(values: np.ndarray, prefix: str) -> dict[str, np.ndarray]:
    """The arrays that hold ascending unsigned values, named with ``prefix``."""
    values = values.astype(np.uint64)
    gap = int(values[-1]) // len(values) if len(values) else 0
    width = min(max(gap.bit_length() - 1, 0), 56)
    high = (values >> np.uint64(width)).astype(np.int64)
    flags = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 1, np.uint8)
    flags[high + np.arange(len(values))] = 1
    packed = np.packbits(flags, bitorder="little")
    packed = np.concatenate((packed, np.zeros(-len(packed) % 8, np.uint8)))
    return {
        f"{prefix}.low": bits.pack(values & np.uint64((1 << width) - 1), width) if width else np.zeros(1, np.uint8),
        f"{prefix}.high": packed.view(np.uint64),
        f"{prefix}.shape": np.array([len(values), width], np.int64),
    }
