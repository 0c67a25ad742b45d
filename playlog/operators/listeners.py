"""Keeping or dropping the rows of given listeners.

A join on the listener alone sorts all rows of a heavy listener in one task.
Here every listener's rows are dealt over slices by their contents, and the
narrow list of listeners is repeated once for each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 32


def _joined(rows: DataFrame, listeners: DataFrame, how: str) -> DataFrame:
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    listed = listeners.select("user_id").distinct().withColumn("_slice", slices)
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).cast("int"))
    return dealt.join(listed, ["user_id", "_slice"], how).select(*rows.columns)


def of_listeners(rows: DataFrame, listeners: DataFrame) -> DataFrame:
    """Rows whose ``user_id`` is among those of ``listeners``."""
    return _joined(rows, listeners, "left_semi")


def without_listeners(rows: DataFrame, listeners: DataFrame) -> DataFrame:
    """Rows whose ``user_id`` is null or not among those of ``listeners``."""
    return _joined(rows, listeners, "left_anti")
