"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(count: int, most: int, run: int) -> np.ndarray:
    """At most ``most`` of ``count`` places, in runs spread evenly over all of them."""
    if count <= most:
        return np.arange(count)
    starts = np.linspace(0, count - run, most // run).astype(np.int64)
    return (starts[:, None] + np.arange(run)).ravel()


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fourth that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled(documents: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents: doc_id, text, label (0 or 1).

    The rows with the smallest hashes of their ids are taken, as many of one
    label as of the other where both have enough.  Held-out rows are left out.
    """
    usable = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col(column).cast("int").alias("label"), F.xxhash64("doc_id").alias("turn"))
    zero, one = (usable.where(F.col("label") == k).orderBy("turn", "doc_id").limit(rows // 2) for k in (0, 1))
    chosen = zero.union(one).drop("turn").dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample has at most ``rows`` narrow rows, whatever the size of the tables.
    return texts.join(F.broadcast(chosen), "doc_id")
