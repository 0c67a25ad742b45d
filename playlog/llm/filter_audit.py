"""How document filters overlap, for every order in which they could run.

Documents are counted by part and by the set of filters they fail.  The counts
of a part form a decision diagram with one level for each filter: every node
carries the weights of its documents and leads on to those that pass the
level's filter and those that fail it.  Neighbouring levels are swapped to get
from one order to the next; along the path of documents that pass everything,
each node tells what its filter removes in that order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


class Node(NamedTuple):
    """Weights of the documents that reach a node, and where those that pass or fail its filter go."""

    weights: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def _node(passed: Node, failed: Node) -> Node:
    return Node(tuple(map(sum, zip(passed.weights, failed.weights))), passed, failed)


def diagram(weights: Mapping[int, tuple[int, ...]], filters: int) -> Node:
    """The diagram of weights by failure mask; filter k, bit k of a mask, is read at level k."""
    zero = tuple(0 for _ in next(iter(weights.values())))
    level = [Node(tuple(weights.get(mask, zero))) for mask in range(1 << filters)]
    while len(level) > 1:
        half = len(level) // 2
        level = [_node(a, b) for a, b in zip(level[:half], level[half:])]
    return level[0]


def swapped(node: Node, level: int) -> Node:
    """The same weights with ``level`` and the next one in exchanged places."""
    if level:
        return Node(node.weights, swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    (_, both, second), (_, first, neither) = node.passed, node.failed
    return Node(node.weights, _node(both, first), _node(second, neither))


def adjacent_swaps(things: int) -> Iterator[int]:
    """Places to exchange with the next one, so that all orders of the things come up once."""
    if things < 2:
        return
    falling = True
    for place in chain(adjacent_swaps(things - 1), [None]):
        yield from range(things - 2, -1, -1) if falling else range(things - 1)
        if place is not None:
            yield place + falling
        falling = not falling


def removals(weights: Mapping[int, tuple[int, ...]], filters: Sequence[str]) -> Iterator[tuple[tuple[str, ...], list[Node]]]:
    """Every order of the filters with the nodes that documents pass if no filter stops them."""
    order, root = list(filters), diagram(weights, len(filters))
    for place in chain([None], adjacent_swaps(len(order))):
        if place is not None:
            order[place], order[place + 1] = order[place + 1], order[place]
            root = swapped(root, place)
        path = [root]
        while len(path) < len(order):
            path.append(path[-1].passed)
        yield tuple(order), path


def audit(documents: DataFrame, part: Column, fails: Mapping[str, Column], outcomes: Mapping[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``fails`` names the filters, each with the condition of failing it;
    ``outcomes`` names conditions whose documents are counted when lost.
    Unknown conditions count as false, a null part as the empty one.  Columns:
    part, filter_order (names joined), step (from 1), kept, removed, redundant
    (failing, but removed before), unique_fails (failing this filter only),
    ``<outcome>_lost``, and shapley, the removed documents summed over all
    orders.  The rows grow with the factorial of the number of filters.
    """
    names, lost = list(fails), [f"{name}_lost" for name in outcomes]
    sure = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    mask = sum((sure(condition) * (1 << k) for k, condition in enumerate(fails.values())), F.lit(0))
    counts = (
        documents.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *[sure(c).alias(n) for c, n in zip(outcomes.values(), lost)]
        )
        .groupBy("part", "mask")
        .agg(F.count("*").alias("documents"), *[F.sum(n).alias(n) for n in lost])
    )

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        weights = {r[0]: r[1:] for r in rows[["mask", "documents", *lost]].itertuples(index=False, name=None)}
        orders = list(removals(weights, names))
        first, last, ever = Counter(), Counter(), Counter()
        for order, path in orders:
            first[order[0]], last[order[-1]] = path[0].failed.weights[0], path[-1].failed.weights[0]
            for name, node in zip(order, path):
                ever[name] += node.failed.weights[0]
        found = [
            (rows["part"].iloc[0], "".join(order), step, node.passed.weights[0], gone[0], first[name] - gone[0], last[name], *gone[1:], ever[name])
            for order, path in orders
            for step, (name, node) in enumerate(zip(order, path), 1)
            for gone in [node.failed.weights]
        ]
        return pd.DataFrame(found)

    longs = ("kept", "removed", "redundant", "unique_fails", *lost, "shapley")
    return counts.groupBy("part").applyInPandas(
        steps, f"part string, filter_order string, step int, {', '.join(f'{n} long' for n in longs)}"
    )


def repeats_earlier(rows: DataFrame, key: str, digest: str, name: str) -> DataFrame:
    """Adds whether a row with a smaller ``key`` has the same digest.

    Only the first key of each digest is looked up, by key, so copies of one
    text never meet in one task.  A null key is neither earlier nor later.
    """
    first = rows.groupBy(digest).agg(F.min(key).alias("_first")).withColumnRenamed(digest, "_digest")
    same = (F.col(key) == F.col("_first")) & (F.col(digest) == F.col("_digest"))
    return rows.join(first, same, "left").select(
        *rows.columns, (F.col(key).isNotNull() & F.col("_first").isNull()).alias(name)
    )
