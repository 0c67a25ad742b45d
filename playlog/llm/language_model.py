"""An n-gram language model in Elias-Fano tries, learned from and applied to whole corpora.

All words are numbered first.  A trie then holds every n-gram as a path: a word,
the words that follow it, the words that follow these two, and so on.  A node
leads to its children by monotone pointers, and a child is found by its number
among them, so one walk from a word gives the probabilities of all orders.
Every n-gram is kept, also those seen once.  Probabilities use absolute
discounting and are stored as logarithms in steps of 1/1024.

The occurrences of all words, in the order of their numbers, are dealt into
equal shards; a frequent word is split over several of them by the words that
follow it.  Counts are gathered per task, then per shard.  Every shard becomes
one file in the shared folder, which the scoring tasks map into memory, so they
hold only the pages that they touch.

Words are runs of non-space characters with A-Z in lower case; every text ends
with an end token.  Words unknown to the model together share the probability
of words seen once.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playlog.llm import bits, shared_files
from playlog.llm.elias_fano import EliasFano, encode
from playlog.llm.text_arrays import LOWER_ASCII, slice_hashes, slices, words
from playlog.session import fresh_dir

ORDER = 3
DISCOUNT = 0.75
STEPS = 1024
GATHERED = 2_000_000
END = np.uint64(0x454E44)


class Tokens(NamedTuple):
    """Hashes of all tokens and the text of each."""

    hashes: np.ndarray
    rows: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data = LOWER_ASCII[data]
    starts, ends, rows = words(data, offsets)
    texts = np.arange(len(offsets) - 1)
    place = np.searchsorted(rows, texts, "right")
    return Tokens(np.insert(slice_hashes(data, starts, ends), place, END), np.insert(rows, place, texts))


class Model(NamedTuple):
    """The files of all shards; an empty name stands for a shard without entries.

    ``first_ids`` and ``first_places`` give the number of the first word of each
    vocabulary file and the occurrences of all words before it.  ``edges`` and
    ``edge_rests`` hold the words at the ends of a trie file, which may go on in
    the next one, and what their seen followers leave to others.
    """

    order: int
    tokens: int
    types: int
    unseen: float
    vocabulary: list[str]
    first_ids: np.ndarray
    first_places: np.ndarray
    tries: list[str]
    edges: np.ndarray
    edge_rests: np.ndarray

    @property
    def nothing(self) -> int:
        """The number that fills the places before and after a text."""
        return self.types

    @property
    def unknown(self) -> int:
        return self.types + 1


def hash_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes, in ascending order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pair_shard(model: Model, places: np.ndarray, times: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The trie file of each pair of words; it never falls as the pairs ascend."""
    at = places + times * (following / (model.types + 2))
    return np.minimum(at * (len(model.tries) / max(model.tokens, 1)), len(model.tries) - 1).astype(np.int64)


def summed(table: np.ndarray) -> np.ndarray:
    """Distinct columns of all rows but the last, ascending; the last row holds counts, which are added up."""
    keys, used = [], 0
    for row in table[:-1]:
        width = int(row.max()).bit_length()
        if keys and used + width <= 64:
            keys[-1] = keys[-1] << np.uint64(width) | row
            used += width
        else:
            keys.append(row)
            used = width
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    begin = np.flatnonzero(new)
    return np.vstack((table[:-1, order[begin]], np.add.reduceat(table[-1, order], begin)))


def _parts(table: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each of the ascending shards; equal bytes of all numbers lie together, so they compress well."""
    begin = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    for a, b in zip(begin, [*begin[1:], len(shard)]):
        part = np.ascontiguousarray(table[:, a:b]).view(np.uint8).reshape(len(table), b - a, 8)
        packed = pa.compress(part.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_pylist([{"shard": int(shard[a]), "height": len(table), "width": int(b - a), "packed": packed}], PARTS)


def _table(part: dict) -> np.ndarray:
    height, width = part["height"], part["width"]
    data = pa.decompress(part["packed"], height * width * 8, "zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(height, 8, width)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


PARTS = pa.schema([("shard", pa.int32()), ("height", pa.int32()), ("width", pa.int64()), ("packed", pa.binary())])


def _gathered(
    texts: DataFrame, rows: Callable[[Tokens], np.ndarray], shard: Callable[[np.ndarray], np.ndarray],
    build: Callable[[np.ndarray], tuple[dict, dict]], found: str, shards: int, folder: str,
) -> list[Row]:
    """Count the columns that ``rows`` gives for all texts, and write one file of what ``build`` makes of each shard.

    Returns the shard, the path and the further findings of every file.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flushed() -> Iterator[pa.RecordBatch]:
            table = np.hstack(held)
            table = summed(np.vstack((table, np.ones(table.shape[1], np.uint64))))
            yield from _parts(table, shard(table))

        for _, data, offsets in slices(batches, "text"):
            held.append(rows(tokens(data, offsets)))
            size += held[-1].shape[1]
            if size >= GATHERED:
                yield from flushed()
                held, size = [], 0
        if size:
            yield from flushed()

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = defaultdict(list)
        for batch in batches:
            for part in batch.to_dict("records"):
                parts[part["shard"]].append(part)
        for number in list(parts):
            arrays, findings = build(summed(np.hstack([_table(p) for p in parts.pop(number)])))
            path = f"{folder}/{number}-{uuid.uuid4().hex}"
            shared_files.save_arrays(path, arrays)
            yield pd.DataFrame([{"shard": number, "path": path} | findings])

    counts = texts.select("text").mapInArrow(counted, "shard int, height int, width long, packed binary")
    return counts.repartitionById(shards, F.col("shard")).mapInPandas(built, f"shard int, path string, {found}").collect()


def _quantised(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(np.round(-np.log2(chances) * STEPS), 0, 65535).astype(np.uint16)


def _restored(steps: np.ndarray) -> np.ndarray:
    return np.exp2(-steps.astype(float) / STEPS)


_sequences: dict[tuple[str, str], EliasFano] = {}


def _sequence(path: str, name: str) -> EliasFano:
    if (path, name) not in _sequences:
        _sequences[path, name] = EliasFano(shared_files.load_arrays(path), name)
    return _sequences[path, name]


def _vocabulary_file(table: np.ndarray) -> tuple[dict, dict]:
    hashes, times = table
    arrays = encode(hashes, "words") | {"places": np.concatenate(([0], np.cumsum(times.astype(np.int64))))}
    return arrays, {"types": len(hashes), "tokens": int(times.sum()), "once": int((times == 1).sum())}


def numbers(model: Model, hashes: np.ndarray) -> np.ndarray:
    """The number of each of the ascending token hashes."""
    out = np.full(len(hashes), model.unknown)
    cuts = np.searchsorted(hash_shard(hashes, len(model.vocabulary)), np.arange(len(model.vocabulary) + 1))
    for path, first, a, b in zip(model.vocabulary, model.first_ids, cuts[:-1], cuts[1:]):
        if path and a < b:
            known = _sequence(path, "words")
            place = np.minimum(known.find(hashes[a:b]), known.count - 1)
            out[a:b] = np.where(known.get(place) == hashes[a:b], first + place, model.unknown)
    return out


def occurrences(model: Model, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of all words before each of the ascending numbers, and of the word itself."""
    places, times = np.full(len(ids), model.tokens), np.zeros(len(ids), np.int64)
    cuts = np.searchsorted(ids, [*model.first_ids, model.types])
    for path, first, before, a, b in zip(model.vocabulary, model.first_ids, model.first_places, cuts[:-1], cuts[1:]):
        if path and a < b:
            known, at = shared_files.load_arrays(path)["places"], ids[a:b] - first
            places[a:b], times[a:b] = before + known[at], known[at + 1] - known[at]
    return places, times


class Windows(NamedTuple):
    """All tokens with the places around each text, as positions in a list of distinct tokens.

    ``begins`` are the starts of all n-grams, ``own`` the places of the tokens themselves.
    """

    line: np.ndarray
    begins: np.ndarray
    own: np.ndarray


def windows(code: np.ndarray, rows: np.ndarray, order: int, end: int, nothing: int) -> Windows:
    """Put an end token, which also opens a text, and ``order - 2`` empty places before and after every text."""
    texts = int(rows[-1]) + 1 if len(rows) else 0
    around = 2 * order - 3
    own = np.arange(len(rows)) + rows * around + order - 1
    line = np.full(len(rows) + texts * around, nothing)
    line[own] = code
    sizes = np.bincount(rows, minlength=texts) + around
    stops = np.cumsum(sizes)
    line[stops - sizes + order - 2] = end
    begins = np.ones(len(line), bool)
    for back in range(1, order):
        begins[stops - back] = False
    return Windows(line, np.flatnonzero(begins), own)


def _trie_file(model: Model, table: np.ndarray) -> tuple[dict, dict]:
    """The trie of ascending n-grams with their counts."""
    grams, times = table[:-1].astype(np.int64), table[-1].astype(np.int64)
    first, last = int(grams[0, 0]), int(grams[0, -1])
    total = np.maximum(occurrences(model, np.arange(first, last + 1))[1], 1)
    arrays, width = {"first": np.array([first])}, bits.width_for(model.types)
    new = np.zeros(len(times), bool)
    new[0] = True
    new[1:] = grams[0, 1:] != grams[0, :-1]
    above = None
    for depth, ids in enumerate(grams[1:], 2):
        new[1:] |= ids[1:] != ids[:-1]
        begin = np.flatnonzero(new)
        if above is None:
            pointers = np.searchsorted(grams[0, begin], np.arange(first, last + 2))
        else:
            pointers = np.append(np.searchsorted(begin, above), len(begin))
        children, count = np.diff(pointers), np.add.reduceat(times, begin)
        rests = DISCOUNT * children / total
        if above is None:
            edges = {"edges": [first, last][: 1 + (last > first)], "rests": rests[[0, -1]][: 1 + (last > first)].tolist()}
        arrays |= encode(pointers, f"pointers{depth}") | {
            f"rests{depth}": _quantised(rests),
            f"ids{depth}": bits.pack(ids[begin], width),
            f"chances{depth}": _quantised((count - DISCOUNT) / np.repeat(total, children)),
        }
        above, total = begin, count
    return arrays, edges


def learn(texts: DataFrame, order: int = ORDER) -> Model:
    """Learn from the column ``text`` of all rows; ``order`` is 2 or more.

    Only the names and sizes of the files and the words at their ends reach the driver.
    """
    spark = texts.sparkSession
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), fresh_dir(spark, "language-model")
    files = _gathered(
        texts, lambda found: found.hashes[None], lambda table: hash_shard(table[0], shards), _vocabulary_file,
        "types long, tokens long, once long", shards, f"{folder}/words",
    )
    paths, types, places = [""] * shards, np.zeros(shards + 1, np.int64), np.zeros(shards + 1, np.int64)
    for file in files:
        paths[file.shard], types[file.shard + 1], places[file.shard + 1] = file.path, file.types, file.tokens
    types, places = np.cumsum(types), np.cumsum(places)
    total, once = int(places[-1]), sum(f.once for f in files)
    unseen = min(max(once, 1) / total, 0.5) if total else 1.0
    none = np.zeros(0, np.int64)
    model = Model(order, total, int(types[-1]), unseen, paths, types[:-1], places[:-1], [""] * shards, none, none)

    def grams(found: Tokens) -> np.ndarray:
        code, distinct = pd.factorize(found.hashes, sort=True)
        line, begins, _ = windows(code, found.rows, order, int(np.searchsorted(distinct, END)), len(distinct))
        ids = np.append(numbers(model, distinct), model.nothing).astype(np.uint64)[line]
        return np.stack([ids[begins + k] for k in range(order)])

    def dealt(table: np.ndarray) -> np.ndarray:
        return pair_shard(model, *occurrences(model, table[0].astype(np.int64)), table[1].astype(np.int64))

    rests: Counter = Counter()
    files = _gathered(
        texts, grams, dealt, lambda table: _trie_file(model, table),
        "edges array<long>, rests array<double>", shards, f"{folder}/tries",
    )
    for file in files:
        model.tries[file.shard] = file.path
        for word, rest in zip(file.edges, file.rests):
            rests[word] += rest
    edges = sorted(rests)
    return model._replace(edges=np.array(edges, np.int64), edge_rests=np.array([rests[w] for w in edges]))


def _search(packed: np.ndarray, width: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted number in its own ascending range, and whether it is there."""
    low, end, live = low.copy(), high, np.flatnonzero(low < high)
    high = high.copy()
    while len(live):
        middle = (low[live] + high[live]) >> 1
        less = bits.take(packed, width, middle) < wanted[live]
        low[live] = np.where(less, middle + 1, low[live])
        high[live] = np.where(less, high[live], middle)
        live = live[low[live] < high[live]]
    hit = np.flatnonzero(low < end)
    hit = hit[bits.take(packed, width, low[hit]) == wanted[hit]]
    return low[hit], hit


def walk(model: Model, ids: np.ndarray, found: Windows, shard_of: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Follow the n-gram from each beginning through its trie, as far as it is known.

    Row ``k`` of the first result tells what the ``k + 1`` words from a place on leave to words not seen after them,
    that of the second the discounted probability of the word that comes next.  Equal n-grams are looked up once.
    """
    line, begins, _ = found
    rests, chances = np.ones((model.order - 1, len(line))), np.zeros((model.order - 1, len(line)))
    group, size, width = line[begins], int(line.max()) + 1, bits.width_for(model.types)
    for depth in range(2, model.order + 1):
        above = group
        _, some, group = np.unique(above * size + line[begins + depth - 1], return_index=True, return_inverse=True)
        if depth == 2:
            shard, node = shard_of(begins[some]), ids[line[begins[some]]]
        else:
            shard, node = shard[above[some]], node[above[some]]
        wanted = ids[line[begins[some] + depth - 1]].astype(np.uint64)
        rest, chance, below = np.ones(len(some)), np.zeros(len(some)), np.full(len(some), -1)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(model.tries) + 1))
        for path, a, b in zip(model.tries, cuts[:-1], cuts[1:]):
            if not path or a == b:
                continue
            arrays, at = shared_files.load_arrays(path), order[a:b]
            known = node[at] - (arrays["first"][0] if depth == 2 else 0)
            inside = (known >= 0) & (known < len(arrays[f"rests{depth}"]))
            known, at = known[inside], at[inside]
            pointers = _sequence(path, f"pointers{depth}")
            low, high = (pointers.get(known + k).astype(np.int64) for k in (0, 1))
            rest[at] = _restored(arrays[f"rests{depth}"][known])
            child, hit = _search(arrays[f"ids{depth}"], width, low, high, wanted[at])
            below[at[hit]], chance[at[hit]] = child, _restored(arrays[f"chances{depth}"][child])
        rests[depth - 2, begins], chances[depth - 2, begins], node = rest[group], chance[group], below
    if len(model.edges):
        first = ids[line[begins]]
        edge = np.minimum(np.searchsorted(model.edges, first), len(model.edges) - 1)
        hit = model.edges[edge] == first
        rests[0, begins[hit]] = model.edge_rests[edge[hit]]
    return rests, chances


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """n_tokens, n_known, base_score (add-one unigrams) and score of each text, both as log10 probabilities."""
    found, texts = tokens(data, offsets), len(offsets) - 1
    code, distinct = pd.factorize(found.hashes, sort=True)
    ids = numbers(model, distinct)
    known = ids < model.types
    places, times = np.full(len(ids) + 1, model.tokens), np.zeros(len(ids) + 1, np.int64)
    places[:-1][known], times[:-1][known] = occurrences(model, ids[known])
    ids = np.append(ids, model.nothing)
    around = windows(code, found.rows, model.order, int(np.searchsorted(distinct, END)), len(distinct))
    line, own = around.line, around.own
    rests, chances = walk(
        model, ids, around, lambda at: pair_shard(model, places[line[at]], times[line[at]], ids[line[at + 1]])
    )
    times = times[code]
    chance = np.where(times > 0, times / max(model.tokens, 1) * (1 - model.unseen), model.unseen)
    for back in range(1, model.order):
        chance = rests[back - 1, own - back] * chance + chances[back - 1, own - back]
    base = np.log10((times + 1) / (model.tokens + model.types + 1))
    return {
        "n_tokens": np.bincount(found.rows, minlength=texts).astype(np.int64),
        "n_known": np.bincount(found.rows[times > 0], minlength=texts).astype(np.int64),
        "base_score": np.bincount(found.rows, base, texts),
        "score": np.bincount(found.rows, np.log10(chance), texts),
    }


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the seventh that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id and the results of ``scores``.  A null text holds the end token only."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            found = scores(model, data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["id", *found])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = texts.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumnRenamed("id", id_column)
