"""Numbering rows within a key without sending the whole key to one task.

``row_number()`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task; a heavy listener then makes one straggler task.  Here the order's
leading column is coarsened into buckets (for a time order: hours), rows are
numbered inside each (key, bucket), and the bucket sizes -- a small table --
are turned into offsets with a window over the buckets of a key.  The result
equals a plain ``row_number``; the heavy key is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool,
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1-based row number within ``keys`` in ``order``.

    ``bucket`` must be monotone in the first ordering column (non-increasing
    when ``bucket_descending``), so that the bucket order agrees with ``order``,
    and must not be null.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(local))
    bucket_order = F.col("_bucket").desc_nulls_last() if bucket_descending else F.col("_bucket").asc_nulls_last()
    sizes = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = staged.join(offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )
