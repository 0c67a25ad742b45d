"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash bands bring likely pairs into common buckets.  Within a bucket, MinHash
values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below ``TOLERANCE``.
What is left connects documents into clusters; inside each cluster the exact
similarity of all pairs is computed from the texts.

Equal texts are one node of the graph.  Large buckets and clusters are split
into blocks, and every pair of blocks is a task of its own, so no task grows
with a group and no row is made for a pair.  At a similarity of 0.8 the bands
miss a pair with a probability of two in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import components, stored
from playlog.llm.text_arrays import (
    BASE, counts, flat_texts, mixed, rows_of, slice_hashes, slices, window_hashes, words,
)
from playlog.session import checkpointed

WORDS, THRESHOLD = 5, 0.8
BANDS, BAND_ROWS = 25, 4
HASHES = BANDS * BAND_ROWS
STEP, TOLERANCE = 20, 1e-5
BUCKET_BLOCK, CLUSTER_BLOCK = 512, 128
NO_ID = np.iinfo(np.int64).min

FACTORS = np.random.default_rng(3).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and the text of each.

    A text with fewer words has one shingle, of all its words.
    """
    starts, ends, rows = words(data, offsets)
    hashes = slice_hashes(data, starts, ends)
    grams, first = window_hashes(hashes, rows, size)
    held = counts(rows, len(offsets) - 1)
    few = np.flatnonzero((held > 0) & (held < size))
    begin = np.cumsum(held) - held
    whole = np.zeros(len(few), np.uint64)
    for k in range(size - 1):
        more = held[few] > k
        whole[more] = whole[more] * np.uint64(BASE) + hashes[begin[few[more]] + k]
    order = np.argsort(np.concatenate((rows[first], few)), kind="stable")
    return np.concatenate((grams, mixed(whole)))[order], np.concatenate((rows[first], few))[order]


def signatures(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of the texts that have words, and the numbers of these texts."""
    grams, rows = shingles(data, offsets, size)
    begin = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else rows
    out = np.zeros((len(begin), HASHES), np.uint64)
    if len(begin):
        for k, factor in enumerate(FACTORS):
            out[:, k] = np.minimum.reduceat(grams * factor, begin)
    return out, rows[begin]


@cache
def least_matches(threshold: float) -> np.ndarray:
    """The fewest equal values among the first n with which a pair stays, for n = 0 to ``HASHES``.

    The prior of the similarity is uniform, so the posterior after m equal
    values of n is a beta distribution.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    reach = similarity >= threshold
    least = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        for m in range(n + 1):
            weight = m * np.log(similarity) + (n - m) * np.log1p(-similarity)
            weight = np.exp(weight - weight.max())
            if weight[reach].sum() >= TOLERANCE * weight.sum():
                least[n] = m
                break
    return least


def likely(one: np.ndarray, other: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which rows of two signature tables may still reach the threshold after all comparisons."""
    live, equal = np.arange(len(other)), np.zeros(len(other), np.int64)
    for at in range(0, HASHES, STEP):
        left = one[at : at + STEP] if one.ndim == 1 else one[live, at : at + STEP]
        equal[live] += (left == other[live, at : at + STEP]).sum(axis=1)
        live = live[equal[live] >= least[at + STEP]]
    return live


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int = 20_000) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that each hold some whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(batch.schema.names.index(key)).to_numpy()
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1].column(held[-1].schema.names.index(key))[-1].as_py() != keys[0]:
            change = np.concatenate(([0], change))
        if len(change) and (sum(b.num_rows for b in held) + change[-1] >= most or len(held) > 50):
            yield pa.Table.from_batches([*held, batch.slice(0, int(change[-1]))])
            held = []
            batch = batch.slice(int(change[-1]))
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def in_blocks(rows: DataFrame, group: str, size: Column, node: str, block: int) -> DataFrame:
    """Deal every group into blocks and repeat each row for every pair of blocks that holds its own.

    Adds task (one number for each group and pair of blocks) and first (true
    for rows of the pair's first block), sorted by task.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit(9)), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    task = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.withColumn("task", task).withColumn("first", F.col("own") <= F.col("other")).drop("own", "other")
    return rows.repartition("task").sortWithinPartitions("task", node)


def _forest(keys: np.ndarray, values: np.ndarray, least: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect all likely pairs of one bucket, fewer than it has members."""
    edges, left = [], np.arange(len(keys))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = likely(values[node], values[left], least)
            queue.extend(left[near])
            edges.extend((int(keys[node]), int(keys[k])) for k in left[near])
            left = np.delete(left, near)
    return edges


def _likely_edges(nodes: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect all nodes whose MinHash values make a link likely."""
    least = least_matches(threshold)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task"):
            keys = table.column("node").to_numpy()
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
            bounds = _bounds(table.column("task").to_numpy())
            sizes = np.diff(bounds)
            pair = bounds[:-1][sizes == 2]
            near = pair[likely(values[pair], values[pair + 1], least)]
            edges = [np.stack([keys[near], keys[near + 1]], 1)]
            for at, end in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
                found = _forest(keys[at:end], values[at:end], least)
                edges.append(np.array(found, np.int64).reshape(-1, 2))
            edges = np.unique(np.concatenate(edges), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    buckets = nodes.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(shared, "bucket").join(nodes.select("node", "signature").dropDuplicates(["node"]), "node")
    return in_blocks(members, "bucket", F.col("size"), "node", BUCKET_BLOCK).mapInArrow(compared, "a long, b long")


def linked(texts: list[str], size: int, threshold: float) -> np.ndarray:
    """Which pairs of texts have an exact Jaccard similarity of at least ``threshold``."""
    data, offsets = flat_texts(pa.array(texts, pa.large_string()))
    grams, rows = shingles(data, offsets, size)
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[fresh], rows[fresh]
    own = counts(rows, len(texts))
    _, code, times = np.unique(grams, return_inverse=True, return_counts=True)
    common = times[code] > 1
    column = np.cumsum(times > 1) - 1
    both = np.zeros((len(texts), len(texts)), np.float32)
    width = int((times > 1).sum())
    for at in range(0, width, 1 << 14):
        part = common & (column[code] >= at) & (column[code] < at + (1 << 14))
        held = np.zeros((len(texts), min(width - at, 1 << 14)), np.float32)
        held[rows[part], column[code[part]] - at] = 1
        both += held @ held.T
    out = both >= threshold * (own[:, None] + own[None, :] - both) - 1e-6
    out &= both > 0
    np.fill_diagonal(out, False)
    return out


def _exact_links(members: DataFrame, size: int, threshold: float) -> DataFrame:
    """For every node of a cluster: links (documents with similar texts) and to (a node it is linked with, or itself)."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task", 500):
            nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            first, texts = np.array(table.column("first").to_pylist()), table.column("text").to_pylist()
            bounds = _bounds(table.column("task").to_numpy())
            links, to = np.zeros(len(nodes), np.int64), nodes.copy()
            for at, end in zip(bounds[:-1], bounds[1:]):
                near = linked(texts[at:end], size, threshold)
                within = first[at:end]
                if not within.all():  # pairs inside one block belong to that block's own task
                    near &= within[:, None] != within[None, :]
                links[at:end] = near @ copies[at:end]
                while True:
                    lowest = np.where(near, to[None, at:end], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
                    lower = lowest < to[at:end]
                    if not lower.any():
                        break
                    to[at:end][lower] = lowest[lower]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, to, links)], ["node", "to", "links"])

    return in_blocks(members, "label", F.col("size"), "node", CLUSTER_BLOCK).mapInArrow(
        verified, "node long, to long, links long"
    )


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns id (never null), node (a hash of the text) and text."""
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("node"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )


def _signed(texts: DataFrame, size: int) -> DataFrame:
    """MinHash values of every text (two bytes each) and its band hashes, stored in the shared folder."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            values, texts = signatures(data, offsets, size)
            bands = np.zeros((len(values), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mixed(bands * np.uint64(BASE) + values[:, k::BAND_ROWS])
            bands ^= np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE)
            held = np.zeros(rows.num_rows + 1, np.int32)
            held[texts + 1] = 1
            before = np.cumsum(held, dtype=np.int32)
            short = pa.py_buffer((values >> np.uint64(48)).astype(np.uint16).tobytes())
            marks = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(before * (2 * HASHES)), short])
            lists = pa.ListArray.from_arrays(pa.array(before * BANDS), pa.array(bands.ravel().view(np.int64)))
            columns = [rows.column(0), rows.column(1), marks, lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "signature", "bands"])

    return stored(texts.mapInArrow(signed, "id long, node long, signature binary, bands array<long>"), "signatures")


def _classes(texts: DataFrame, signed: DataFrame, size: int, threshold: float) -> DataFrame:
    """For every distinct text: node, id (the lowest), label of its class, and n_links."""
    copies = signed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    clusters = components(_likely_edges(signed, threshold))
    sizes = clusters.groupBy("label").agg(F.count("*").alias("size"))
    members = checkpointed(clusters.join(sizes, "label").join(copies, "node"))
    members = members.join(texts, ["node", "id"]).dropDuplicates(["node"])
    links = checkpointed(_exact_links(members, size, threshold))
    labels = components(links.select("node", "to"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    return copies.join(counted, "node", "left").join(labels, "node", "left").select(
        "node",
        "id",
        F.coalesce("label", "node").alias("label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def join(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row for each document: its id, class_id and n_links.

    n_links counts the other documents whose text is equal or has a similarity
    of at least ``threshold``; documents connected by links share a class, named
    by its lowest id.  A null text counts as empty.  Texts without words are
    linked to equal texts only.  Rows with a null id take part like others.
    """
    texts = _texts(documents, id_column, text_column)
    signed = _signed(texts, size)
    known = F.when(F.col("id") != NO_ID, F.col("id"))
    found = _classes(texts, signed, size, threshold)
    lowest = found.groupBy("label").agg(F.min(known).alias("class_id"))
    found = found.join(lowest, "label").select("node", "class_id", "n_links")
    return signed.select(known.alias(id_column), "node").join(found, "node").drop("node")


def keep_one(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, the one with the lowest id, with all its columns."""
    texts = _texts(documents, id_column, text_column)
    found = _classes(texts, _signed(texts, WORDS), WORDS, THRESHOLD)
    chosen = found.groupBy("label").agg(F.min(F.struct("id", "node")).alias("kept")).select("kept.*")
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("node"),
        F.struct(*documents.columns).alias("row"),
    )
    return rows.join(chosen, ["id", "node"]).dropDuplicates(["id", "node"]).select("row.*")
