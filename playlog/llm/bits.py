"""Arrays of unsigned integers stored with a fixed number of bits each."""

from __future__ import annotations

import numpy as np


def width_for(largest: int) -> int:
    """Bits that hold every value from 0 to ``largest``; at least one."""
    return max(1, int(largest).bit_length())


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of every value, one after the other, in whole bytes."""
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").view(np.uint8)
    flags = (values.astype(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(flags.astype(np.uint8).ravel(), bitorder="little")


def take(packed: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The values at the given positions, for widths of up to 56 bits."""
    first = at.astype(np.int64) * width
    byte, shift = first >> 3, (first & 7).astype(np.uint64)
    out = np.zeros(len(at), np.uint64)
    last = max(len(packed) - 1, 0)
    for k in range((width + 14) // 8):
        out |= packed[np.minimum(byte + k, last)].astype(np.uint64) << np.uint64(8 * k)
    return out >> shift & np.uint64((1 << width) - 1)


def unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    """The first ``count`` values."""
    if width in (8, 16, 32):
        return packed[: count * width // 8].view(f"<u{width // 8}").astype(np.uint64)
    return take(packed, width, np.arange(count))
