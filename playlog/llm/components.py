"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import checkpointed, fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it from there, a few columns at a time."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """One label for all connected nodes: columns node, label.

    ``edges`` has two columns of node numbers, which should be hashes.  In
    every round each node joins its lowest neighbour, and edges between joined
    nodes remain; with random numbers the rounds grow with the logarithm of the
    longest path.  Nodes without an edge to another node are left out.
    """
    a, b = edges.columns
    edges = checkpointed(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        rounds.append(joined)
        left, right = joined.toDF("a", "new_a"), joined.toDF("b", "new_b")
        edges = edges.join(left, "a").join(right, "b").where("new_a != new_b")
        edges = checkpointed(edges.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    if not rounds:
        return edges.toDF("node", "label")
    labels = rounds[0].toDF("node", "label")
    for joined in rounds[1:]:
        moved = labels.join(joined.toDF("label", "to"), "label", "left")
        labels = moved.select("node", F.coalesce("to", "label").alias("label"))
    return labels
