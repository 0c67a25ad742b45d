"""Document quality from random-indexing word vectors and a small network.

Every word has a sparse random index vector, drawn from its hash; its word
vector adds the direction of the index vectors of the words around it, gathered
over the training sample.  A word that the sample lacks has its index vector
alone.  The forms of words have vectors of the same kind: a form is the pattern
of letters, digits and marks, and whether the word repeats the one before it.
The means over all words and over all forms of a document feed a two-layer
network, whose logits are divided by a temperature fitted on rows that the
network did not learn from, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import samples, shared_files
from playlog.llm.text_arrays import LOWER_ASCII, mixed, rows_of, runs, slice_hashes, slices, words
from playlog.session import fresh_dir

FORMS, SIZE, NONZERO, NEIGHBOURS = 4096, 64, 6, 2
HIDDEN, EPOCHS, RATE, DECAY = 24, 400, 0.01, 1e-4
SAMPLE_ROWS, SAMPLE_WORDS, SAMPLE_RUN = 6000, 4096, 128
KEEP_FROM = 0.7

# Every byte as its kind: letters a and A, digits 0, marks as themselves; other bytes are skipped.
KIND = np.arange(256, dtype=np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = ord("a"), ord("A"), ord("0"), 0

# Letters and digits of any script; marks around a word belong to its form only.
IN_WORD = np.isin(KIND, [ord("a"), ord("A"), ord("0"), 0])
IN_WORD[0] = False


class Tokens(NamedTuple):
    """Words or forms as numbers, and the text that holds each."""

    numbers: np.ndarray
    rows: np.ndarray


class Vectors(NamedTuple):
    """The tokens of the sample in ascending order, and the direction of the contexts of each."""

    known: np.ndarray
    contexts: np.ndarray


class Model(NamedTuple):
    """The network, and the file of its word and form vectors."""

    path: str
    first: np.ndarray
    second: np.ndarray
    temperature: float


def forms(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """The form of every word, as a number below ``FORMS``."""
    starts, ends, rows = words(data, offsets)
    if not len(starts):
        return Tokens(np.zeros(0, np.uint64), rows)
    kinds = KIND[data]
    new = kinds > 0
    new[1:] &= kinds[1:] != kinds[:-1]
    new[starts] = kinds[starts] > 0
    place = np.concatenate(([0], np.cumsum(new)))
    shape = slice_hashes(kinds[new], place[starts], place[ends])
    exact = slice_hashes(data, starts, ends)
    again = np.zeros(len(starts), np.uint64)
    again[1:] = (exact[1:] == exact[:-1]) & (rows[1:] == rows[:-1])
    return Tokens((shape * np.uint64(2) + again) % np.uint64(FORMS), rows)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """The hash of every word without marks, with A-Z in lower case."""
    if not len(data):
        return Tokens(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    starts, ends = runs(IN_WORD[data], offsets)
    return Tokens(slice_hashes(LOWER_ASCII[data], starts, ends), rows_of(starts, offsets))


def index_vectors(numbers: np.ndarray) -> np.ndarray:
    """A few random entries of 1 and -1 for every token, which has one column."""
    vectors, each = np.zeros((SIZE, len(numbers)), np.float32), np.arange(len(numbers))
    for k in range(NONZERO):
        drawn = mixed(numbers + np.uint64(k << 32))
        vectors[(drawn >> np.uint64(1)) % np.uint64(SIZE), each] += 1 - 2 * (drawn & np.uint64(1)).astype(np.float32)
    return vectors


def gathered(tokens: Tokens) -> Vectors:
    """Add up the index vectors of the tokens around each token, within one text."""
    known, code = np.unique(tokens.numbers, return_inverse=True)
    beside = {gap: tokens.rows[gap:] == tokens.rows[:-gap] for gap in range(1, NEIGHBOURS + 1)}
    contexts = index_vectors(known)
    for entry in contexts:
        own, near = entry[code], np.zeros(len(code), np.float32)
        for gap, together in beside.items():
            near[gap:] += own[:-gap] * together
            near[:-gap] += own[gap:] * together
        entry[:] = np.bincount(code, near, len(known))
    contexts /= np.maximum(np.linalg.norm(contexts, axis=0), 1e-6)
    return Vectors(known, contexts.T.astype(np.float16))


def pooled(vectors: Vectors, tokens: Tokens, texts: int) -> np.ndarray:
    """The mean vector of the tokens of each text; zeros for a text without any."""
    distinct, code = np.unique(tokens.numbers, return_inverse=True)
    own = index_vectors(distinct)
    if len(vectors.known):
        place = np.minimum(np.searchsorted(vectors.known, distinct), len(vectors.known) - 1)
        seen = np.flatnonzero(vectors.known[place] == distinct)
        own[:, seen] += vectors.contexts[place[seen]].T
    total = np.stack([np.bincount(tokens.rows, entry[code], texts) for entry in own], axis=1)
    return total / np.maximum(np.bincount(tokens.rows, minlength=texts), 1)[:, None]


def _logits(first: np.ndarray, second: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ first[:-1] + first[-1])
    return hidden @ second[:-1] + second[-1], hidden


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Both layers by Adam on four fifths of the rows, the temperature on the rest."""
    random = np.random.default_rng(4)
    layers = [random.normal(0, 0.3, (x.shape[1] + 1, HIDDEN)), random.normal(0, 0.3, HIDDEN + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    apart = np.arange(len(y)) % 5 == 0
    xs, ys = x[~apart], y[~apart]
    for epoch in range(1, EPOCHS + 1):
        logits, hidden = _logits(*layers, xs)
        error = (sigmoid(logits) - ys) / len(ys)
        back = error[:, None] * layers[1][:-1] * (1 - hidden**2)
        slopes = [np.vstack([xs.T @ back, back.sum(0)]), np.append(hidden.T @ error, error.sum())]
        for k, slope in enumerate(slopes):
            slope = slope + DECAY * layers[k]
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            layers[k] -= RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    logits = _logits(*layers, x[apart])[0]
    temperatures = np.geomspace(0.5, 8, 41)
    chance = np.clip(sigmoid(logits / temperatures[:, None]), 1e-6, 1 - 1e-6)
    loss = -(y[apart] * np.log(chance) + (1 - y[apart]) * np.log(1 - chance)).sum(axis=1)
    return layers[0], layers[1], float(temperatures[loss.argmin()])


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit vectors and network on at most ``SAMPLE_ROWS`` labelled documents.

    Of a long text, ``SAMPLE_WORDS`` words take part, in runs from all over it.
    Without documents of both labels every score is 0.5.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            columns = [rows.column(0).cast(pa.string()), rows.column(2)]
            for tokens, kind in ((plain_words(data, offsets), "<u8"), (forms(data, offsets), "<u2")):
                own = np.split(tokens.numbers.astype(kind), np.searchsorted(tokens.rows, np.arange(1, rows.num_rows)))
                own = [x[samples.spread(len(x), SAMPLE_WORDS, SAMPLE_RUN)] for x in own]
                columns.append(pa.array([x.tobytes() for x in own], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "words", "forms"])

    def joined(texts: list[bytes], kind: str) -> Tokens:
        numbers = np.frombuffer(b"".join(texts), kind)
        return Tokens(numbers.astype(np.uint64), np.repeat(np.arange(len(texts)), [len(t) // numbers.itemsize for t in texts]))

    sample = samples.labelled(documents, labels, "quality", SAMPLE_ROWS).select("doc_id", "text", "label")
    rows = sorted(sample.mapInArrow(read, "doc_id string, label int, words binary, forms binary").collect())
    y = np.array([r.label for r in rows], float)
    if len(set(y)) < 2:
        return Model("", np.zeros((2 * SIZE + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    arrays, x = {}, []
    for name, kind in (("words", "<u8"), ("forms", "<u2")):
        tokens = joined([r[name] for r in rows], kind)
        vectors = gathered(tokens)
        arrays |= {name: vectors.known, f"{name}.contexts": vectors.contexts.ravel()}
        x.append(pooled(vectors, tokens, len(rows)))
    path = f"{fresh_dir(documents.sparkSession, 'quality-network')}/vectors"
    shared_files.save_arrays(path, arrays)
    return Model(path, *train(np.hstack(x), y))


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability that each text is of good quality."""
    if not model.path:
        return np.full(len(offsets) - 1, 0.5)
    arrays, x = shared_files.load_arrays(model.path), []
    for name, tokens in (("words", plain_words(data, offsets)), ("forms", forms(data, offsets))):
        vectors = Vectors(arrays[name], arrays[f"{name}.contexts"].reshape(-1, SIZE))
        x.append(pooled(vectors, tokens, len(offsets) - 1))
    return sigmoid(_logits(model.first, model.second, np.hstack(x))[0] / model.temperature)


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id and score.  A null text is scored as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores(model, data, offsets))], ["id", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_good(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, with all their columns; all, if the model saw no labels of both kinds."""
    if not model.path:
        return documents

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text_column):
            yield rows.filter(pa.array(scores(model, data, offsets) >= KEEP_FROM))

    return documents.mapInArrow(kept, documents.schema)
