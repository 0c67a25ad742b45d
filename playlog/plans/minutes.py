"""Listening time, from the track lengths kept with stored plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators.plays import with_play_time
from playlog.plans.sql import play_time
from playlog.sources import tables

MS_PER_MINUTE = 60_000


def timed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays with their greatest known length in ``ms``, null if none is known."""
    timed = with_play_time(tables.read_table(spark, tables_dir, tables.TIMED_PLAYS)).where("play_time is not null")
    return timed.groupBy("user_id", "song_name", "artist_name", "play_time").agg(F.max("duration_ms").alias("ms"))


def time_by_week(plays: DataFrame, *keys: str) -> DataFrame:
    """Milliseconds per (keys, week_start), summed per date before dates meet their report weeks.

    A report covers the eight dates up to its Monday, so a Monday counts in two weeks.
    """
    days = plays.groupBy(*keys, tf.utc_date("play_time").alias("day")).agg(F.sum(F.coalesce("ms", F.lit(0))).alias("ms"))
    monday = F.date_add("day", F.pmod(-F.weekday("day"), F.lit(7)))
    weeks = F.when(F.weekday("day") == 0, F.array("day", F.date_add("day", 7))).otherwise(F.array(monday))
    by_week = days.select(*keys, F.explode(weeks).alias("week_start"), "ms")
    return by_week.groupBy(*keys, "week_start").agg(F.sum("ms").alias("ms"))


def weekly_listening_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each listener listened in each report week, named by the Monday on which it ends."""
    weeks = time_by_week(timed_plays(spark, tables_dir), "user_id")
    return weeks.select("user_id", "week_start", (F.col("ms") / MS_PER_MINUTE).alias("minutes"))


def listening_time_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's artists of each report week, ranked by minutes; plays without an artist come last."""
    weeks = time_by_week(timed_plays(spark, tables_dir), "user_id", "artist_name")
    order = [F.col("artist_name").isNull(), F.col("ms").desc(), F.col("artist_name")]
    rank = F.row_number().over(Window.partitionBy("user_id", "week_start").orderBy(*order))
    return weeks.select("user_id", "week_start", rank.alias("rank"), "artist_name", (F.col("ms") / MS_PER_MINUTE).alias("minutes"))


def skipped_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each song was played with a known length, and how often the next play came before its end.

    A listener's plays are ordered by UTC day, and the last start of a day is
    followed by the first of the next active day, so a heavy listener is spread
    over their days.  Plays that start at one instant do not skip each other.
    """
    starts = timed_plays(spark, tables_dir).groupBy("user_id", "play_time").agg(
        F.collect_list(F.struct("song_name", "artist_name", "ms")).alias("plays")
    )
    starts = starts.withColumn("day", tf.utc_date("play_time"))
    first = starts.groupBy("user_id", "day").agg(F.min("play_time").alias("first"))
    days = Window.partitionBy("user_id").orderBy("day")
    following = first.select("user_id", "day", F.lead("first").over(days).alias("next_day"))
    after = F.lead("play_time").over(Window.partitionBy("user_id", "day").orderBy("play_time"))
    paired = starts.withColumn("after", after).join(following, ["user_id", "day"])
    left = F.unix_micros(F.coalesce("after", "next_day")) - F.unix_micros("play_time")
    plays = paired.select(left.alias("left"), F.inline("plays")).where("ms is not null")
    return plays.groupBy("song_name", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("left") < F.col("ms") * 1000).alias("skips")
    )


WEEKLY_LISTENING_MINUTES_SQL = f"""
WITH plays AS (SELECT user_id, {play_time()} AS play_time, coalesce(max(duration_ms), 0) AS ms
               FROM timed_plays WHERE {play_time()} IS NOT NULL GROUP BY user_id, song_name, artist_name, {play_time()}),
mondays AS (SELECT CAST(d AS DATE) AS week_start
            FROM generate_series((SELECT min(play_time) FROM plays)::DATE::TIMESTAMP,
                                 (SELECT max(play_time) FROM plays)::DATE::TIMESTAMP + INTERVAL 7 DAY, INTERVAL 1 DAY) t(d)
            WHERE isodow(d) = 1)
SELECT user_id, week_start, CAST(sum(ms) AS DOUBLE) / 60000 AS minutes
FROM plays JOIN mondays ON CAST(play_time AS DATE) BETWEEN week_start - 7 AND week_start
GROUP BY user_id, week_start"""

_TIMED = f"""plays AS (
    SELECT user_id, song_name, artist_name, {play_time()} AS play_time, max(duration_ms) AS ms
    FROM timed_plays WHERE {play_time()} IS NOT NULL GROUP BY ALL)"""
LISTENING_TIME_BY_ARTIST_SQL = f"""WITH {_TIMED},
mondays AS (SELECT DISTINCT date_trunc('week', play_time)::DATE + 7 * k AS week_start FROM plays, (VALUES (0), (1)) t(k)),
weeks AS (SELECT user_id, week_start, artist_name, sum(coalesce(ms, 0)) AS ms
          FROM plays JOIN mondays ON CAST(play_time AS DATE) BETWEEN week_start - 7 AND week_start GROUP BY ALL)
SELECT user_id, week_start, CAST(row_number() OVER (PARTITION BY user_id, week_start
       ORDER BY artist_name IS NULL, ms DESC, artist_name) AS INTEGER) AS rank, artist_name, CAST(ms AS DOUBLE) / 60000 AS minutes
FROM weeks"""
SKIPPED_SONGS_SQL = f"""WITH {_TIMED},
starts AS (SELECT user_id, play_time, lead(play_time) OVER (PARTITION BY user_id ORDER BY play_time) AS after
           FROM (SELECT DISTINCT user_id, play_time FROM plays))
SELECT song_name, artist_name, count(*) AS plays,
       count(*) FILTER (WHERE epoch_us(after) - epoch_us(play_time) < ms * 1000) AS skips
FROM plays JOIN starts USING (user_id, play_time) WHERE ms IS NOT NULL GROUP BY ALL"""
