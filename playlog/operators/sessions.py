"""Listening sessions: runs of plays with no gap longer than a threshold.

Sessionising needs each play's predecessor, which a window over the whole
listener would find by sorting all of the listener's plays in one task.
Here a listener's plays are split by UTC day instead:

1. per (listener, day), the last play -- a small table -- gives every day the
   last play of the listener's previous active day;
2. a window over (listener, day) finds each play's predecessor (the carried
   one for a day's first play) and marks session starts;
3. per (listener, day) start counts, turned into offsets over the days,
   number the sessions across days;
4. one aggregation per (listener, session) gives start, end and plays.

Only the day-level tables are ordered per listener; plays are ordered per
listener-day, so a heavy listener is spread over their days.  The marked
plays are checkpointed (the session must have a checkpoint folder) because
two branches read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.functions.times import utc_date
from playlog.session import checkpointed


def sessions(plays: DataFrame, gap_minutes: int = 30, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """(keys, session_no, session_start, session_end, plays) of plays with a ``play_time``.

    A play opens a new session when more than ``gap_minutes`` passed since
    the listener's previous play; ``session_no`` counts sessions from 1.
    """
    keys = list(keys)
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    timed = plays.where(F.col("play_time").isNotNull()).select(*keys, "play_time")
    timed = timed.withColumn("_day", utc_date("play_time"))

    days = Window.partitionBy(*keys).orderBy("_day")
    last = timed.groupBy(*keys, "_day").agg(F.max("play_time").alias("_last"))
    carried = last.select(*keys, "_day", F.lag("_last").over(days).alias("_carried"))

    in_day = Window.partitionBy(*keys, "_day").orderBy("play_time")
    prev = F.coalesce(F.lag("play_time").over(in_day), F.col("_carried"))
    starts = (
        timed.join(carried, [*keys, "_day"])
        .withColumn("_prev", prev)
        .withColumn(
            "_start",
            (F.col("_prev").isNull() | ((F.unix_micros("play_time") - F.unix_micros("_prev")) > gap)).cast("int"),
        )
        .withColumn("_local", F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Both the per-day counts and the numbering read the marked plays: write
    # them once to the checkpoint folder instead of recomputing them.
    starts = checkpointed(starts)

    per_day = starts.groupBy(*keys, "_day").agg(F.sum("_start").alias("_n"))
    offsets = per_day.select(
        *keys,
        "_day",
        F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = starts.join(offsets, [*keys, "_day"]).withColumn(
        "session_no", (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("play_time").alias("session_start"),
        F.max("play_time").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
    )
