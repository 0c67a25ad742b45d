"""Ranks of rows within their groups, however many rows one group holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.components import stored


def ranked(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Adds ``rank``, counted from 0 in each group, and ``size``, the rows of the group.

    Inside every partition of ``rows`` the rows of a group must lie side by
    side; ranks follow partitions, then rows.  The rows are written once with
    their places, so a repeated task cannot change them.  No group is gathered:
    windows see one narrow row for each partition and group.
    """
    placed = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)  # the upper bits of a place are the partition
    runs = placed.groupBy(part.alias("_part"), *groups).agg(F.min("_place").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_part",
        *[F.col(c).alias(f"_{c}") for c in groups],
        (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_count").over(whole).alias("size"),
    )
    same = [F.shiftright("_place", 33) == F.col("_part"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]]
    return placed.join(runs, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size")
