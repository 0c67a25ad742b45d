"""Content and boilerplate lines, told apart by a linear-chain conditional random field.

Every line with a word gets a few discrete features; the field scores each
line by its features and each pair of neighbours by their labels, and Viterbi
decoding marks the likeliest labelling of all lines.  The share of words in
content lines decides whether a document stays.  The field is fitted on a
bounded sample in which a document's quality label stands for all its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import samples
from playlog.llm.text_arrays import (
    IS_WORD_BYTE, counts, mixed, rows_of, runs, slice_hashes, slices, sums, window_hashes, words,
)

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED = 10, 20
SAMPLE_ROWS, SAMPLE_LINES, SAMPLE_RUN = 4000, 200, 20
EPOCHS, RATE, DECAY = 120, 0.5, 1e-3

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(SYMBOLS)] = True
IS_UPPER = np.zeros(256, bool)
IS_UPPER[65:91] = True
IS_LETTER = IS_UPPER.copy()
IS_LETTER[97:123] = IS_LETTER[128:] = True

# Upper bounds of the bins of each line feature.
BINS = (
    (0.001, 0.03, 0.1),  # symbols and exclamation marks among all bytes
    (0.1, 0.5),  # upper case among letters
    (0.001, 0.15, 0.5),  # words equal to the word before
    (0.5, 0.8),  # letters among bytes of words
    (0.5,),  # equal to another line of the text
    (3, 8),  # words in the line
)
FEATURES = len(BINS)
WIDTH = max(map(len, BINS)) + 1


class Field(NamedTuple):
    """Scores of each label (0 boilerplate, 1 content) by feature bin, and of neighbouring labels."""

    emit: np.ndarray
    follow: np.ndarray


ALL_CONTENT = Field(np.stack([np.zeros((FEATURES, WIDTH)), np.ones((FEATURES, WIDTH))], -1), np.zeros((2, 2)))


class Lines(NamedTuple):
    """Lines with a word: the text of each, its number of words and its feature bins."""

    rows: np.ndarray
    words: np.ndarray
    bins: np.ndarray


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    _, codes, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[codes]


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    """Word and line statistics of every text, and its lines for labelling."""
    texts = len(offsets) - 1
    starts, ends, rows = words(data, offsets)
    hashes = slice_hashes(data, starts, ends)
    grams, first = window_hashes(hashes, rows, WINDOW)
    again = first[_repeats(mixed(grams + rows[first].astype(np.uint64))) > 1]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    line_starts, line_ends = runs(data != 10, offsets) if len(data) else (starts, ends)
    first_word = np.searchsorted(starts, line_starts)
    size = np.searchsorted(starts, line_ends) - first_word
    line_starts, line_ends, first_word, size = (x[size > 0] for x in (line_starts, line_ends, first_word, size))
    line_rows = rows_of(line_starts, offsets)
    keys = mixed(slice_hashes(data, line_starts, line_ends) + line_rows.astype(np.uint64))
    distinct = np.unique(keys, return_index=True)[1]
    statistics = {
        "n_words": counts(rows, texts),
        "word_chars": sums(IS_WORD_BYTE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(IS_SYMBOL[data], offsets),
        "n_dup_lines": counts(line_rows, texts) - counts(line_rows[distinct], texts),
        "n_repeat_words": counts(rows[repeated], texts),
    }

    same = np.zeros(len(starts), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])

    def within(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[end] - total[begin]

    letters = within(IS_LETTER[data], line_starts, line_ends)
    inside = np.maximum(within(IS_WORD_BYTE[data], line_starts, line_ends), 1)
    values = (
        within(IS_SYMBOL[data] | (data == 33), line_starts, line_ends) / inside,
        within(IS_UPPER[data], line_starts, line_ends) / np.maximum(letters, 1),
        within(same, first_word, first_word + size) / np.maximum(size, 1),
        letters / inside,
        (_repeats(keys) > 1).astype(float),
        size,
    )
    bins = np.stack([np.searchsorted(b, v, "right") for b, v in zip(BINS, values)], 1).astype(np.uint8)
    return statistics, Lines(line_rows, size, bins.reshape(-1, FEATURES))


def _scores(field: Field, bins: np.ndarray) -> np.ndarray:
    return field.emit[np.arange(FEATURES), bins].sum(axis=1)


def _steps(rows: np.ndarray) -> list[np.ndarray]:
    """The first lines of all texts, then the second lines, and so on."""
    if not len(rows):
        return []
    begin = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    place = np.arange(len(rows)) - np.repeat(begin, np.diff(np.append(begin, len(rows))))
    order = np.argsort(place, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(place[order])) + 1)


def viterbi(field: Field, lines: Lines) -> np.ndarray:
    """The likeliest label of every line; a tie is content."""
    best, came = _scores(field, lines.bins), np.zeros((len(lines.rows), 2), np.int8)
    steps = _steps(lines.rows)
    for now in steps[1:]:
        paths = best[now - 1][:, :, None] + field.follow
        came[now] = paths[:, 1] >= paths[:, 0]
        best[now] += paths.max(axis=1)
    labels = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for now in reversed(steps[1:]):
        labels[now - 1] = came[now, labels[now]]
    return labels


def fit(lines: Lines, labels: np.ndarray) -> Field:
    """Maximise the likelihood of the lines' labels by gradient ascent (forward-backward)."""
    emit, follow = np.zeros((FEATURES, WIDTH, 2)), np.zeros((2, 2))
    steps, n = _steps(lines.rows), len(labels)
    texts = len(np.unique(lines.rows))
    seen, pairs = np.zeros_like(emit), np.zeros_like(follow)
    column = np.arange(FEATURES)
    np.add.at(seen, (column, lines.bins, labels[:, None]), 1)
    inner = np.flatnonzero(lines.rows[1:] == lines.rows[:-1]) + 1
    np.add.at(pairs, (labels[inner - 1], labels[inner]), 1)
    speed_emit, speed_follow = np.zeros_like(emit), np.zeros_like(follow)
    for _ in range(EPOCHS):
        scores = _scores(Field(emit, follow), lines.bins)
        ahead, behind = scores.copy(), np.zeros((n, 2))
        for now in steps[1:]:
            ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + follow, axis=1)
        for now in reversed(steps[1:]):
            behind[now - 1] = np.logaddexp.reduce(follow + (scores[now] + behind[now])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        chance = np.exp(ahead + behind - total[:, None])
        hoped, hoped_pairs = np.zeros_like(emit), np.zeros_like(follow)
        for k in (0, 1):
            for f in range(FEATURES):
                hoped[f, :, k] = np.bincount(lines.bins[:, f], chance[:, k], WIDTH)
        joint = ahead[inner - 1][:, :, None] + follow + (scores[inner] + behind[inner])[:, None, :]
        hoped_pairs = np.exp(joint - total[inner][:, None, None]).sum(axis=0)
        speed_emit = 0.8 * speed_emit + (seen - hoped) / n - DECAY * emit
        speed_follow = 0.8 * speed_follow + (pairs - hoped_pairs) / n - DECAY * follow
        emit, follow = emit + RATE * speed_emit, follow + RATE * speed_follow
    return Field(emit, follow) if texts else ALL_CONTENT


def learn(documents: DataFrame, labels: DataFrame) -> Field:
    """Fit the field on at most ``SAMPLE_ROWS`` labelled documents.

    Of a document with many lines, ``SAMPLE_LINES`` take part, in runs from all
    over it.  Without documents of both labels every line counts as content.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            _, lines = measure(data, offsets)
            for k in range(rows.num_rows):
                own = lines.bins[lines.rows == k]
                own = own[samples.spread(len(own), SAMPLE_LINES, SAMPLE_RUN)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows.column(0).slice(k, 1).cast(pa.string()), "label": rows.column(2).slice(k, 1), "bins": [own.tobytes()]}
                )

    sample = samples.labelled(documents, labels, "quality", SAMPLE_ROWS).select("doc_id", "text", "label")
    rows = sorted(sample.mapInArrow(measured, "doc_id string, label int, bins binary").collect())
    rows = [r for r in rows if r.bins]
    if len({r.label for r in rows}) < 2:
        return ALL_CONTENT
    bins = [np.frombuffer(r.bins, np.uint8).reshape(-1, FEATURES) for r in rows]
    sizes = [len(b) for b in bins]
    lines = Lines(np.repeat(np.arange(len(rows)), sizes), np.ones(sum(sizes)), np.concatenate(bins))
    return fit(lines, np.repeat([r.label for r in rows], sizes))


def judge(data: np.ndarray, offsets: np.ndarray, field: Field) -> dict[str, np.ndarray]:
    """Statistics of every text, content_share, base_failed and kept.

    A text fails the base rules with fewer than ten words, or with more than a
    fifth of its words in repeated five-word windows.  It is kept if it passes
    them and at least half of its words are in content lines.
    """
    found, lines = measure(data, offsets)
    content = np.bincount(lines.rows, lines.words * viterbi(field, lines), len(offsets) - 1)
    found["content_share"] = content / np.maximum(found["n_words"], 1)
    few = found["n_words"] < LEAST_WORDS
    found["base_failed"] = few | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
    found["kept"] = ~found["base_failed"] & (found["content_share"] >= 0.5)
    return found


def report(documents: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, statistics and verdict.  A null text has no words."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            found = judge(data, offsets, field)
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["id", *found])

    kind = documents.schema[id_column].dataType.simpleString()
    schema = (
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_share double, base_failed boolean, kept boolean"
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(judged, schema).withColumnRenamed("id", id_column)


def keep_content(documents: DataFrame, field: Field, text_column: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text_column):
            yield rows.filter(pa.array(judge(data, offsets, field)["kept"]))

    return documents.mapInArrow(kept, documents.schema)
