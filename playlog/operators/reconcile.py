"""Comparing two copies of the play history.

Instead of a full outer join, both sides are tagged and unioned, then grouped
once on the play key: a key seen on one side only is a difference.  Rows are
dealt out by the whole key (listener, names and instant) before they are
grouped, so a heavy listener spreads over all tasks and no task groups all
rows of a large input file.  Null names match each other, as grouping treats
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_KEY = ("user_id", "song_name", "artist_name", "play_time")


def one_sided(
    left: DataFrame,
    right: DataFrame,
    left_label: str,
    right_label: str,
    key: Sequence[str] = PLAY_KEY,
) -> DataFrame:
    """Keys present in exactly one of the inputs, with ``side`` naming it."""
    key = list(key)
    sides = [side.select(*key).repartition(*key).withColumn("_src", F.lit(n)) for n, side in enumerate((left, right), 1)]
    tagged = sides[0].unionByName(sides[1])
    grouped = tagged.groupBy(*key).agg(F.min("_src").alias("_lo"), F.max("_src").alias("_hi"))
    side = F.when(F.col("_lo") == 1, F.lit(left_label)).otherwise(F.lit(right_label))
    return grouped.where(F.col("_lo") == F.col("_hi")).select(*key, side.alias("side"))
