"""Manifest and proofs against a tree built in plain Python, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playlog.llm.merkle_manifest import folded, leaf_digest, prove

SCHEMA = "doc_id long, source string, lang string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root, and for each leaf the other nodes of its runs from the leaf up."""
    level, held, proofs = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        joined = []
        for at in range(0, len(level), 3):
            run = range(at, min(at + 3, len(level)))
            for k in run:
                for leaf in held[k]:
                    proofs[leaf].append([level[j] for j in run if j != k])
            joined.append((digest(*(level[j] for j in run)), [leaf for k in run for leaf in held[k]]))
        level, held = map(list, zip(*joined))
    return level[0], proofs


def rows_by_source(sizes):
    return [(k * 7 % 1009 - 3, source, None if k % 5 else "é:", "clash") for source, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_equal_a_plain_tree(spark, levels):
    # Two levels a task make blocks of 9 nodes, so that trees need several layers.
    rows = rows_by_source({None: 1, "": 2, "a": 3, "b": 4, "é": 28, "z": 300, "ab": 81, "B": 82, "c": 10, "d": 1, "e": 1})
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang")))
    found = {(r.source, r.doc_id): r for r in prove(table, levels=levels).collect()}
    assert len(found) == len(rows)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0], digest(*map(field, r[:3]))) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([leaf for _, leaf in leaves[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    for source, above in zip(sources, upper):
        subroot, proofs = trees[source]
        for (doc_id, leaf), proof in zip(leaves[source], proofs, strict=True):
            r = found[source, doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
            assert [list(run) for run in r.others] == proof + above


def test_only_unchanged_rows_lead_to_the_root(spark):
    table = spark.createDataFrame(rows_by_source({"a": 50, None: 20}), SCHEMA)
    leaf = leaf_digest(F.col("doc_id"), F.col("lang"))
    changed = leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") % 2 == 0, F.lit("x")).otherwise(F.col("lang")))
    proved = prove(table.select("doc_id", "source", leaf.alias("leaf"), changed.alias("now")))
    checked = proved.select("doc_id", (folded(F.col("now"), F.col("places"), F.col("others")) == F.col("root")).alias("holds"))
    assert all(r.holds == (r.doc_id % 2 == 1) for r in checked.collect())


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, "a", "x", ""), (1, "a", "x", ""), (1, "a", "x", ""), (1, "a", None, "")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang")))
    proved = prove(table).withColumn("end", folded(F.col("leaf"), F.col("places"), F.col("others"))).collect()
    assert len(proved) == 4 and len({r.root for r in proved}) == 1 and all(r.end == r.root for r in proved)
    assert prove(table.limit(0)).count() == 0
    (alone,) = prove(table.limit(1)).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.others == []
