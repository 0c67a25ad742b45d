"""Counting and ranking: leaderboards.

Counts use ``count(name)``, so a null name forms its own group with total 0
and ranks last.  Ties are broken by name in code-point order (Spark compares
strings as UTF-8 bytes, which orders by code point), nulls last, so ranks are
deterministic and never shared.

Per-key top-k uses ``row_number`` over a window with a ``rank <= k`` filter;
Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so at
most k rows per key and task cross the network, however heavy the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def play_counts(plays: DataFrame, name: str, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Plays per (keys, name): ``total = count(name)``."""
    return plays.groupBy(*keys, name).agg(F.count(name).alias("total"))


def leaderboard_order(name: str) -> list:
    return [F.col("total").desc(), F.col(name).asc_nulls_last()]


def top_k(counts: DataFrame, name: str, k: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """Up to ``k`` rows per key: rank (int), name, total."""
    order = leaderboard_order(name)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (
            counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*keys, "rank", name, "total")
        )
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", name, "total")
