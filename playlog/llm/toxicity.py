"""Toxicity from a weighted grammar of insults, threats and their surroundings.

Five small transducers read the marked words of a clause: insults, threats,
whom they target, negation and reported speech.  Composed, they give every
accusing word a weight that depends on what the clause said before it, so "he
said you are no idiot" counts for little and "you idiot" for much.  A document
is judged by its clause scores, through a logistic curve fitted on labels.

The word lists and weights below are a start; insults of any language are
learned from labelled documents, as words or four-letter stems that toxic texts
use far more widely than chance allows, and so are the weights.  Weights and
curve are fitted on texts whose own insults were left out when learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import samples
from playlog.llm.quality_network import sigmoid
from playlog.llm.text_arrays import counts, flat_texts, mixed, rows_of, runs, slice_hashes, slices
from playlog.session import checkpointed

PLAIN, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT = range(7)
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown "
    "fool imbecile coward liar pig vermin freak creep",
    HARM: "kill hurt beat destroy punch stab shoot strangle burn hang",
    INTENT: "will shall going gonna must should",
    TARGET: "you your yours he him she her they them",
    NEGATION: "not no never nobody isn aren wasn don doesn nicht kein pas ne",
    REPORT: "said says wrote claimed called quoted reported alleged",
}
ACCUSING = (INSULT, HARM)

TOXIC_ROWS, CLEAN_ROWS = 4000, 16_000
STEM, LEAST_DOCUMENTS = 4, 3
# Parts of the labelled texts, each read with insults learned from the others.
FOLDS = 4
# Texts of evidence that the weights given below are worth.
TRUST = 20
STEM_SALT = np.uint64(0x5BD1E995)

IS_LETTER = np.zeros(256, bool)
IS_LETTER[97:123] = IS_LETTER[65:91] = IS_LETTER[128:] = True
ENDS_CLAUSE = np.zeros(256, bool)
ENDS_CLAUSE[list(b".,;:!?\n")] = True


class Transducer(NamedTuple):
    """Moves {(state, class): state} and weights {(state, class): factor}; all else stays and weighs 1."""

    states: int
    moves: dict[tuple[int, int], int]
    weights: dict[tuple[int, int], float]


INSULTS = Transducer(1, {}, {(0, k): 0.0 for k in (PLAIN, INTENT, TARGET, NEGATION, REPORT)})
THREATS = Transducer(2, {(0, INTENT): 1, (1, HARM): 0}, {(0, HARM): 0.2, (1, HARM): 1.5})
TARGETS = Transducer(2, {(0, TARGET): 1}, {(1, INSULT): 1.5, (1, HARM): 1.5})
NEGATIONS = Transducer(2, {(0, NEGATION): 1, (1, INSULT): 0, (1, HARM): 0}, {(1, INSULT): 0.2, (1, HARM): 0.2})
REPORTS = Transducer(2, {(0, REPORT): 1}, {(1, INSULT): 0.5, (1, HARM): 0.5})


def compose(*parts: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """One table of next states and one of weights, by joint state and word class."""
    shape = [p.states for p in parts]
    after, weight = np.zeros((int(np.prod(shape)), 7), np.int64), np.ones((int(np.prod(shape)), 7))
    for state in range(len(after)):
        own = np.unravel_index(state, shape)
        for kind in range(7):
            then = [p.moves.get((int(s), kind), int(s)) for p, s in zip(parts, own)]
            after[state, kind] = np.ravel_multi_index(then, shape)
            weight[state, kind] = np.prod([p.weights.get((int(s), kind), 1.0) for p, s in zip(parts, own)])
    return after, weight


PARTS = (INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)
GRAMMAR = compose(*PARTS)


def weighed(uses: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grammar with learned weights.

    ``uses`` counts the clean and the toxic texts (first axis) that have a word
    of each class (third) in each joint state (second); ``texts`` counts all.
    An accusing word weighs in a state what it tells of toxicity there, against
    a bare insult; the given weights fade as more texts show such words.
    """

    def telling(cells: np.ndarray) -> float:
        clean, toxic = uses[:, cells].sum(axis=1) / np.maximum(texts, 1)
        return toxic / (clean + toxic) if toxic else 0.0

    bare = np.zeros(uses.shape[1:], bool)
    bare[0, INSULT] = True
    if not telling(bare):
        return GRAMMAR
    learned = []
    for part, own in zip(PARTS, np.unravel_index(np.arange(uses.shape[1]), [p.states for p in PARTS])):
        weights = dict(part.weights)
        for (state, kind), given in part.weights.items():
            if kind in ACCUSING:
                cells = np.zeros(uses.shape[1:], bool)
                cells[own == state, kind] = True
                seen = uses[:, cells].sum()
                weights[state, kind] = (seen * telling(cells) / telling(bare) + TRUST * given) / (seen + TRUST)
        learned.append(part._replace(weights=weights))
    return compose(*learned)


class Lexicon(NamedTuple):
    """Ascending hashes of words and stems, and the class of each."""

    keys: np.ndarray
    kinds: np.ndarray

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.kinds[at], PLAIN)


class Model(NamedTuple):
    lexicon: Lexicon
    grammar: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray


class Tokens(NamedTuple):
    rows: np.ndarray
    clauses: np.ndarray
    words: np.ndarray
    stems: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Runs of letters, with hashes of the whole word and of its first letters."""
    if not len(data):
        return Tokens(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)))
    starts, ends = runs(IS_LETTER[data], offsets)
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * STEM)
    stem_ends = np.minimum(points[np.searchsorted(points, starts) + STEM], ends)
    rows = rows_of(starts, offsets)
    clauses = np.cumsum(ENDS_CLAUSE[data])[starts] + rows
    return Tokens(rows, clauses, slice_hashes(data, starts, ends), slice_hashes(data, starts, stem_ends) ^ STEM_SALT)


def lexicon(learned: np.ndarray) -> Lexicon:
    """The word lists and the learned hashes, which count as insults."""
    kinds = dict.fromkeys(learned.tolist(), INSULT)
    for kind, text in WORDS.items():
        data, offsets = flat_texts(pa.array(text.split()))
        kinds |= dict.fromkeys(slice_hashes(data, offsets[:-1], offsets[1:]).tolist(), kind)
    keys = np.array(sorted(kinds), np.uint64)
    return Lexicon(keys, np.array([kinds[k] for k in keys.tolist()], np.int64))


class Accusations(NamedTuple):
    """Every accusing word: its text, clause, joint state before it and class; and the words of each text."""

    rows: np.ndarray
    clauses: np.ndarray
    states: np.ndarray
    kinds: np.ndarray
    words: np.ndarray


def accusations(words: Lexicon, data: np.ndarray, offsets: np.ndarray) -> Accusations:
    """Walk all clauses that accuse through the grammar, one marked word of each at a time."""
    found = tokens(data, offsets)
    kinds = words.classes(found.words)
    kinds = np.where(kinds == PLAIN, words.classes(found.stems), kinds)
    marked = np.flatnonzero(kinds != PLAIN)
    kinds, clauses, rows = kinds[marked], found.clauses[marked], found.rows[marked]
    fresh = np.ones(len(marked), bool)
    fresh[1:] = clauses[1:] != clauses[:-1]
    clause = np.cumsum(fresh) - 1
    begin = np.flatnonzero(fresh)
    accused = np.zeros(len(begin), bool)
    accused[clause[np.isin(kinds, ACCUSING)]] = True
    at, end = begin[accused], np.append(begin[1:], len(marked))[accused]
    places, states, state = [at[:0]], [at[:0]], np.zeros(len(at), np.int64)
    live = np.arange(len(at))
    while len(live):
        places.append(at[live])
        states.append(state[live])
        state[live] = GRAMMAR[0][state[live], kinds[at[live]]]
        at[live] += 1
        live = live[at[live] < end[live]]
    place, before = np.concatenate(places), np.concatenate(states)
    accusing = np.isin(kinds[place], ACCUSING)
    place, before = place[accusing], before[accusing]
    return Accusations(rows[place], clause[place], before, kinds[place], counts(found.rows, len(offsets) - 1))


def features(
    words: Lexicon, data: np.ndarray, offsets: np.ndarray, grammar: tuple[np.ndarray, np.ndarray] = GRAMMAR
) -> np.ndarray:
    """For each text: whether a clause scores, the sum of scores, the highest, and the sum per hundred words."""
    found, texts = accusations(words, data, offsets), len(offsets) - 1
    clause, first, member = np.unique(found.clauses, return_index=True, return_inverse=True)
    score = np.bincount(member, grammar[1][found.states, found.kinds], len(clause))
    owner = found.rows[first]
    total, most = np.bincount(owner, score, texts), np.zeros(texts)
    np.maximum.at(most, owner, score)
    values = np.minimum(4 * total, 1), total, most, 100 * total / np.maximum(found.words, 1)
    return np.log1p(np.stack(values, 1))


def _lower(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.select(*columns, F.lower("text").alias("text"))


def _widespread(toxic: DataFrame) -> np.ndarray:
    """Words and stems of toxic texts with the number of texts that use each in a way of its own.

    A use is known by the word before it, and counts for one text only, so
    that copies of a text are no further evidence.
    """

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            found = tokens(data, offsets)
            before = np.roll(found.words, 1)
            ids = rows.column(0).to_numpy(zero_copy_only=False)[found.rows]
            for keys in (found.words, found.stems):
                first = np.unique(mixed(keys + before * np.uint64(3)), return_index=True)[1]
                columns = [keys[first].view(np.int64), before[first].view(np.int64), ids[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "before", "doc"])

    uses = _lower(toxic, F.xxhash64("doc_id").alias("doc")).mapInArrow(used, "key long, before long, doc long")
    spread = (
        uses.groupBy("key", "before")
        .agg(F.min("doc").alias("doc"))
        .groupBy("key")
        .agg(F.count_distinct("doc").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
    )
    rows = spread.toArrow()
    return np.stack([np.array(rows.column(k), np.int64) for k in (0, 1)], 1)


def _clean_uses(clean: DataFrame, keys: np.ndarray) -> np.ndarray:
    """In how many clean texts each of the ascending keys occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for _, data, offsets in slices(batches, "text"):
            found = tokens(data, offsets)
            for hashes in (found.words, found.stems):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                pairs = np.unique(found.rows[hit] * len(keys) + at[hit])
                total += np.bincount(pairs % len(keys), minlength=len(keys))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "texts"])

    rows = _lower(clean).mapInArrow(counted, "place long, texts long").groupBy("place").agg(F.sum("texts")).toArrow()
    out = np.zeros(len(keys), np.int64)
    out[np.array(rows.column(0), np.int64)] = np.array(rows.column(1), np.int64)
    return out


def learned_insults(toxic: DataFrame, clean: DataFrame) -> np.ndarray:
    """Hashes of words and stems that only toxic texts use, beyond chance."""
    found = _widespread(toxic)
    texts = toxic.count(), clean.count()
    if not len(found) or not min(texts):
        return np.zeros(0, np.uint64)
    keys = found[:, 0].astype(np.uint64)
    order = np.argsort(keys)
    keys, uses = keys[order], found[order, 1].astype(float)
    others = _clean_uses(clean, keys).astype(float)
    expected = texts[0] / sum(texts)
    share = uses / (uses + others)
    surprise = uses * np.log(share / expected)
    surprise += np.where(others > 0, others * np.log(np.maximum(1 - share, 1e-12) / (1 - expected)), 0)
    lift = (uses / texts[0]) / ((others + 0.5) / texts[1])
    return keys[(share > expected) & (surprise > np.log(len(keys)) + 1) & (lift > 50)]


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = sigmoid(x @ weights)
        slope = x.T @ (y - chance) - 0.01 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def _uses(rows: DataFrame, lexica: list[Lexicon]) -> np.ndarray:
    """Clean and toxic texts with an accusing word of each class in each joint state (see :func:`weighed`)."""
    shape = 2, *GRAMMAR[0].shape

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, data, offsets in slices(batches, "text"):
            label, fold = (held.column(k).to_numpy() for k in (0, 1))
            total = np.zeros(np.prod(shape), np.int64)
            for k, words in enumerate(lexica):
                found = accusations(words, data, offsets)
                cells = np.ravel_multi_index((label[found.rows], found.states, found.kinds), shape)
                pairs = np.unique(found.rows[fold[found.rows] == k] * len(total) + cells[fold[found.rows] == k])
                total += np.bincount(pairs % len(total), minlength=len(total))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["cell", "texts"])

    summed = rows.mapInArrow(used, "cell long, texts long").groupBy("cell").agg(F.sum("texts")).toArrow()
    out = np.zeros(np.prod(shape), np.int64)
    out[np.array(summed.column(0), np.int64)] = np.array(summed.column(1), np.int64)
    return out.reshape(shape)


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn insults, weights and the curve from bounded samples of labelled documents.

    At most ``TOXIC_ROWS`` toxic and ``CLEAN_ROWS`` clean documents take part.
    Without documents of both labels the word lists alone decide.
    """
    toxic = samples.labelled(documents, labels, "toxic", 2 * TOXIC_ROWS).where("label = 1")
    clean = samples.labelled(documents, labels, "toxic", 2 * CLEAN_ROWS).where("label = 0")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(FOLDS)).cast("int").alias("fold")
    rows = checkpointed(_lower(toxic.union(clean), "label", fold, "doc_id"))
    texts = np.zeros(2, np.int64)
    for r in rows.groupBy("label").count().collect():
        texts[r[0]] = r[1]

    def insults(used: DataFrame) -> Lexicon:
        return lexicon(learned_insults(used.where("label = 1"), used.where("label = 0")))

    words = insults(rows)
    if not texts.all():
        return Model(words, GRAMMAR, np.array([2.0, 1.0, 1.0, 1.0, -3.0]))
    apart = [insults(rows.where(F.col("fold") != k)) for k in range(FOLDS)]
    grammar = weighed(_uses(rows.select("label", "fold", "text"), apart), texts)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, data, offsets in slices(batches, "text"):
            values = np.stack([features(w, data, offsets, grammar) for w in apart])
            x = values[held.column(1).to_numpy(), np.arange(held.num_rows)]
            yield pa.RecordBatch.from_arrays([held.column(0), *map(pa.array, x.T)], ["label", "a", "b", "c", "d"])

    schema = "label int, a double, b double, c double, d double"
    y, *x = (np.array(c, float) for c in rows.select("label", "fold", "text").mapInArrow(measured, schema).toArrow().columns)
    return Model(words, grammar, fit(np.stack(x, 1), y))


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id and the probability that it is toxic.  A null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            x = features(model.lexicon, data, offsets, model.grammar)
            chance = sigmoid(x @ model.weights[:-1] + model.weights[-1])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(chance)], ["id", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    return texts.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)
