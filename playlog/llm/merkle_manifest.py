"""A manifest that vouches for every row of a table by one digest, and proofs for its rows.

Rows are leaves.  The leaves of each group form a tree in their order, and the
roots of all groups form one more.  Every ``ARITY`` consecutive nodes become
one, whose digest covers theirs; the last run may be shorter.  What is stored
are records: a digest and the digests of its children.  A proof is found by
descending from the root: the digits of a leaf's rank say which child to follow,
and the other children are collected.  Read backwards, they lead from the leaf
to the root.

One task builds or descends a few levels of a tree at a time, so at most
``ARITY ** levels`` nodes meet in it, however many leaves a group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import stored
from playlog.llm.ranks import ranked

ARITY = 3
LEVELS = 8

RECORDS = "tree string, block long, digest string, children array<string>, top boolean, levels int, size long"
PATH = "places array<int>, others array<array<string>>, subroot string, root string"
PATH_COLUMNS = ("places", "others", "subroot", "root")
PATH_TYPES = (pa.list_(pa.int32()), pa.list_(pa.list_(pa.string())), pa.string(), pa.string())


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its number of UTF-8 bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joining(levels: int):
    """A function that joins the nodes of one block level by level; its last record is the block's top."""

    def records(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("rank")
        run, size, height, found = nodes["digest"].to_pylist(), nodes["size"][0].as_py(), 0, []
        while size > 1 and height < levels:
            parts = [run[k : k + ARITY] for k in range(0, len(run), ARITY)]
            run = [sha256("".join(part).encode()).hexdigest() for part in parts]
            found += zip(run, parts)
            size, height = -(-size // ARITY), height + 1
        digests, children = zip(*(found or [(run[0], [])]))
        n = len(digests)
        columns = {
            "tree": pa.array([nodes["tree"][0].as_py()] * n, pa.string()),
            "block": pa.array([nodes["rank"][0].as_py() // ARITY**levels] * n, pa.int64()),
            "digest": pa.array(digests, pa.string()),
            "children": pa.array(children, pa.list_(pa.string())),
            "top": pa.array([False] * (n - 1) + [True]),
            "levels": pa.array([height] * n, pa.int32()),
            "size": pa.array([size] * n, pa.int64()),
        }
        return pa.table(columns)

    return records


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The records of all trees, lowest levels first.  ``nodes`` has tree, rank, digest and size (nodes of the tree)."""
    most, layers = nodes.agg(F.max("size")).first()[0] or 0, []
    while most > 1 or not layers:
        grouped = nodes.select("tree", "rank", "digest", "size").groupBy("tree", _block(levels))
        layers.append(stored(grouped.applyInArrow(_joining(levels), RECORDS), "manifest"))
        nodes, most = _tops(layers[-1]), -(-most // ARITY**levels)
    return layers


def _block(levels: int) -> Column:
    return F.floor(F.col("rank") / ARITY**levels).alias("block")


def _tops(layer: DataFrame) -> DataFrame:
    return layer.where("top").select("tree", F.col("block").alias("rank"), "digest", "size")


def _descended(wanted: pa.Table, records: pa.Table) -> pa.Table:
    """Follow the rank of every wanted node from the top of its block down, and put the path above behind its own."""
    rows = records.to_pylist() if wanted.num_rows else []
    children = {r["digest"]: r["children"] for r in rows if r["digest"]}
    above = next((r for r in rows if r["places"] is not None), None)
    top = next((r for r in rows if r["top"]), None)
    places, others = [], []
    for rank in wanted["rank"].to_pylist():
        digest, own, left = top["digest"], [], []
        for level in reversed(range(top["levels"])):
            place, run = rank // ARITY**level % ARITY, children[digest]
            own.append(place)
            left.append(run[:place] + run[place + 1 :])
            digest = run[place]
        places.append(own[::-1] + above["places"])
        others.append(left[::-1] + above["others"])
    ends = [[above[c]] * len(places) if above else [] for c in ("subroot", "root")]
    for name, kind, values in zip(PATH_COLUMNS, PATH_TYPES, (places, others, *ends)):
        wanted = wanted.append_column(name, pa.array(values, kind))
    return wanted


def _paths(layers: list[DataFrame], above: DataFrame, nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, rank, ...) with their path to the root; ``above`` has the path of each tree's own root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for number in reversed(range(len(layers))):
        wanted = _tops(layers[number - 1]) if number else nodes
        records = layers[number].drop("size").unionByName(above.select("tree", "block", *PATH_COLUMNS), allowMissingColumns=True)
        dealt = wanted.select("*", _block(levels))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema.fields)
        found = dealt.groupBy("tree", "block").cogroup(records.groupBy("tree", "block")).applyInArrow(_descended, f"{fields}, {PATH}")
        above = found.select("tree", F.col("rank").alias("block"), *PATH_COLUMNS) if number else found
    return above


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Every leaf with its proof: adds subroot, root, places and others.

    ``others`` holds, level by level from the leaf up, the other nodes of its
    run, and ``places`` how many of them lie before it.  ``leaves`` should be
    narrow; all its columns are kept, but for those that clash with results.
    Groups come in the order of their names, the null group first; in a group,
    leaves ascend by ``order``, null first, rows with equal keys by digest.
    Equal rows are leaves of their own.  No leaves give no rows.
    """
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in PATH_COLUMNS]
    rows = leaves.select(
        F.col(group).cast("string").alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")
    )
    keys = ["tree", "key", "digest"]
    ordered = stored(rows, "leaves").repartitionByRange(*keys).sortWithinPartitions(*keys)
    nodes = ranked(ordered, ["tree"]).drop("key")
    layers = _layers(nodes, levels)
    named = _tops(layers[-1]).select(F.col("tree").alias("name"), "digest").repartitionByRange("name").sortWithinPartitions("name")
    subroots = ranked(named, []).withColumn("tree", F.lit("all groups"))
    upper = _layers(subroots, levels)
    none = [F.array().cast("array<int>"), F.array().cast("array<array<string>>"), F.lit(None).cast("string")]
    root = _tops(upper[-1]).select("tree", *[c.alias(n) for c, n in zip(none, PATH_COLUMNS)], F.col("digest").alias("root"))
    found = _paths(upper, root, subroots, levels)
    above = found.select(F.col("name").alias("tree"), "places", "others", F.col("digest").alias("subroot"), "root")
    return _paths(layers, above, nodes, levels).select("row.*", *PATH_COLUMNS)


def folded(leaf: Column, places: Column, others: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the true one if the row was changed."""

    def joined(digest: Column, step: Column) -> Column:
        place, run = step["places"], step["others"]
        before, after = F.slice(run, 1, place), F.slice(run, place + 1, F.size(run))
        return F.sha2(F.concat(F.array_join(before, ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(F.arrays_zip(places.alias("places"), others.alias("others")), leaf, joined)


def proof_digest(others: Column) -> Column:
    """One digest over all nodes of a proof."""
    return F.sha2(F.array_join(F.flatten(others), ""), 256)
