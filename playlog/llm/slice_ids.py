"""Splitting text for byte-level tokenizers, and a cache of the ids of its slices.

The split equals that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
A small automaton reads character classes; because its steps are functions on
eight states, and functions compose, all blocks of a text are read at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd

from playlog.llm.text_arrays import ragged, slice_hashes

# Characters that \s matches.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Character classes, as read by the automaton.
LETTER, NUMBER, OTHER, INNER_SPACE, LAST_SPACE, LAST_BLANK, SHORT_ENDING, LONG_ENDING = range(8)

# States: what the current slice is so far.
DONE, LETTERS, NUMBERS, OTHERS, BLANK, SPACES, ENDING, ENDING_LONG = range(8)

BLOCK = 128


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a new slice starts, by class and state.

    Classes 8 to 15 are the same classes at the start of a text.
    """
    after = np.zeros((16, 8), np.uint8)
    fresh = np.ones((16, 8), bool)
    opens = {
        LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, INNER_SPACE: SPACES,
        LAST_SPACE: DONE, LAST_BLANK: BLANK, SHORT_ENDING: ENDING, LONG_ENDING: ENDING_LONG,
    }
    for symbol, state in opens.items():
        after[symbol] = after[symbol + 8] = state
    joins = [
        (LETTER, LETTERS, LETTERS), (LETTER, BLANK, LETTERS), (LETTER, ENDING_LONG, ENDING), (LETTER, ENDING, DONE),
        (NUMBER, NUMBERS, NUMBERS), (NUMBER, BLANK, NUMBERS), (INNER_SPACE, SPACES, SPACES),
        *((symbol, state, OTHERS) for symbol in (OTHER, SHORT_ENDING, LONG_ENDING) for state in (OTHERS, BLANK)),
    ]
    for symbol, state, then in joins:
        after[symbol, state], fresh[symbol, state] = then, False
    return after, fresh


AFTER, FRESH = _automaton()


@cache
def character_classes() -> np.ndarray:
    """Letter, number, other or white space for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in WHITE_SPACE]] = INNER_SPACE
    return table


def _symbols(points: np.ndarray, firsts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """What the automaton reads: classes refined by the next one or two characters."""
    symbols = classes[points]
    edge = np.zeros(len(points) + 2, bool)
    edge[firsts] = True
    edge[len(points) :] = True
    space = symbols == INNER_SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1 : len(points)])
    symbols[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points == 39)
    ahead = np.concatenate((points, np.zeros(2, points.dtype)))
    one = np.where(edge[quotes + 1], 0, ahead[quotes + 1])
    two = np.where(edge[quotes + 1] | edge[quotes + 2], 0, ahead[quotes + 2])
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[long]] = LONG_ENDING
    symbols[firsts] += 8
    return symbols


def _new_slices(symbols: np.ndarray) -> np.ndarray:
    """Whether each character starts a slice.

    Every block is first read from all eight states at once; composing the
    blocks' functions gives each block's true first state; then all blocks are
    read again from it, side by side.
    """
    n = len(symbols)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.intp)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T) * 8
    step, fresh = AFTER.ravel(), FRESH.ravel()
    reached = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for column in columns:
        reached = step[column[:, None] + reached]
    state, first = DONE, []
    for function in reached.tolist():
        first.append(state)
        state = function[state]
    states, starts = np.array(first, np.uint8), np.empty((BLOCK, blocks), bool)
    for k, column in enumerate(columns):
        at = column + states
        starts[k], states = fresh[at], step[at]
    return starts.T.ravel()[:n]


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte positions at which the slices of all texts start, in order."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    firsts = np.searchsorted(places, offsets[:-1][np.diff(offsets) > 0])
    return places[_new_slices(_symbols(points, firsts, classes))]


class SliceIds:
    """Token ids of text slices; each distinct slice is encoded once while it is kept.

    ``encode`` turns a list of distinct byte strings into the flat array of
    their ids and the number of ids of each.  At most ``limit`` slices are
    kept; beyond that the cache starts anew, which costs time, never results.
    ``classes`` are the character classes by which texts are split; libraries
    follow different versions of Unicode.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        classes: np.ndarray | None = None,
        limit: int = 1_000_000,
    ):
        self.encode, self.limit = encode, limit
        self.classes = character_classes() if classes is None else classes
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _add(self, keys: np.ndarray, slices: list[bytes]) -> None:
        ids, lengths = self.encode(slices)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.zeros(max(len(self.ids), len(ids)), np.int32)))
        self.ids[self.used : self.used + len(ids)] = ids
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.used += len(ids)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all slices one after the other, and the number of ids of each slice."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        codes, distinct = pd.factorize(slice_hashes(data, starts, ends))
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.keys) > self.limit:
            self.clear()
        order = np.argsort(distinct)
        distinct = distinct[order]
        found = np.searchsorted(self.keys, distinct)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == distinct[known]
        if not known.all():
            at = first[order[~known]]
            raw = data.tobytes()
            self._add(distinct[~known], [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found = np.searchsorted(self.keys, distinct)
        place = np.empty(len(order), np.int64)
        place[order] = found
        place = place[codes]
        lengths = self.lengths[place]
        return self.ids[ragged(self.starts[place], lengths)], lengths


def text_ids(cache: SliceIds, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and the offset of each text's ids."""
    starts = split(data, offsets, cache.classes)
    ids, lengths = cache.of(data, starts, np.append(starts[1:], len(data)))
    total = np.concatenate(([0], np.cumsum(lengths)))
    return ids, total[np.searchsorted(starts, offsets)]
