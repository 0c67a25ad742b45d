"""Audience and popularity estimates.

Where an exact answer costs no more than an estimate at scale, the job is
exact: a title's reach is counted with two aggregations (distinct
(title, listener) pairs, then pairs per title), which needs no per-group
sketch memory however many titles there are.  Daily listeners use
HyperLogLog (``approx_count_distinct``) because there are few days and each
sketch is small; activity quantiles use ``percentile_approx``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators import plays as P
from playlog.operators.ranking import play_counts, top_k
from playlog.plans import defaults as D
from playlog.plans.sql import PLAYS, play_time
from playlog.sources import tables

# Relative standard deviation of the daily-listener sketch: 0.5%, so the 3% bound is about six
# deviations away; there are few days, so the larger sketches cost little.
DAILY_RSD = 0.005
# Quantiles of weekly plays per listener, and the accuracy of their estimate.
ACTIVITY_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Length of the all-time title leaderboard.
TOP_TITLES = 100


def approx_global_top_songs(spark: SparkSession, tables_dir: str, n: int = TOP_TITLES) -> DataFrame:
    """The ``n`` most played titles of all history, with their totals (exact counts)."""
    plays = P.distinct_plays(tables.play_history(spark, tables_dir)).where(F.col("song_name").isNotNull())
    top = top_k(play_counts(plays, "song_name", ()), "song_name", n)
    return top.select("song_name", F.col("total").cast("double").alias("est_total"))


APPROX_GLOBAL_TOP_SONGS_SQL = f"""WITH {PLAYS}
SELECT song_name, CAST(count(*) AS DOUBLE) AS est_total FROM plays WHERE song_name IS NOT NULL
GROUP BY song_name ORDER BY count(*) DESC, song_name LIMIT {TOP_TITLES}"""


def approx_song_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per title over all history."""
    rows = tables.play_history(spark, tables_dir).where(F.col("song_name").isNotNull())
    pairs = rows.select("song_name", "user_id").distinct()
    return pairs.groupBy("song_name").agg(F.count(F.lit(1)).cast("double").alias("est_listeners"))


APPROX_SONG_REACH_SQL = """
SELECT song_name, CAST(count(DISTINCT user_id) AS DOUBLE) AS est_listeners
FROM play_history WHERE song_name IS NOT NULL GROUP BY song_name"""


def approx_daily_listeners(spark: SparkSession, tables_dir: str, rsd: float = DAILY_RSD) -> DataFrame:
    """Estimated distinct active listeners per UTC day."""
    rows = P.with_play_time(tables.play_history(spark, tables_dir).select("user_id", "played_at"))
    rows = rows.where(F.col("play_time").isNotNull()).select("user_id", tf.utc_date("play_time").alias("play_date"))
    return rows.groupBy("play_date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_listeners"))


def listener_activity_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Approximate quantiles of distinct week plays per listener."""
    week = P.trailing_plays(tables.play_history(spark, tables_dir), as_of)
    per_listener = week.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    qs = list(ACTIVITY_QUANTILES)
    est = per_listener.agg(F.percentile_approx("plays", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("p"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("p").cast("double").alias("plays")
    )


# Exact daily listener counts, the quantity the daily estimate approximates.
EXACT_DAILY_LISTENERS_SQL = f"""
SELECT CAST({play_time()} AS DATE) AS play_date, count(DISTINCT user_id) AS listeners
FROM play_history WHERE {play_time()} IS NOT NULL GROUP BY 1"""

# Exact distinct week plays per listener, the values the quantiles summarise.
WEEK_PLAYS_PER_LISTENER_SQL = f"""WITH {PLAYS}
SELECT user_id, count(*) AS plays FROM plays
WHERE play_time >= TIMESTAMP '{(D.AS_OF - dt.timedelta(days=D.DAYS)).isoformat()} 00:00:00' GROUP BY user_id"""
