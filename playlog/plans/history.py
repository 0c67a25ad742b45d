"""Jobs over the stored play history.

Every job takes the session and the folder holding the stored tables, reads
what it needs, and returns a DataFrame; nothing is collected.  Jobs that
compare times parse the stored text once and compare instants.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators import plays as P
from playlog.operators.marks import high_water_mark as hwm_of
from playlog.operators.numbering import bucketed_row_number
from playlog.operators.quality import repeated_keys
from playlog.operators.ranking import play_counts, top_k as top_k_of
from playlog.operators.sessions import sessions
from playlog.plans import defaults as D
from playlog.plans.sql import PLAYS, date, play_time, ts, week_plays
from playlog.sources import tables

KEY = ("user_id",)
MICROS = 1_000_000


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.play_history(spark, tables_dir)


def _whole_seconds(later, earlier):
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS)).cast("bigint")


# -- deduplication ---------------------------------------------------------


def distinct_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History without repeated plays: one row per (user_id, song_name, artist_name, play_time)."""
    return P.distinct_plays(_history(spark, tables_dir))


DISTINCT_PLAYS_SQL = f"WITH {PLAYS} SELECT user_id, song_name, artist_name, play_time FROM plays"


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History without whole-row repeats, comparing the time text as written."""
    return P.distinct_rows(_history(spark, tables_dir))


DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, song_name, artist_name, played_at FROM play_history"


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, played_at) keys stored more than once, with their row count ``n``."""
    return repeated_keys(_history(spark, tables_dir), ("user_id", "played_at"))


CHECK_UNIQUE_KEY_SQL = """
SELECT user_id, played_at, count(*) AS n FROM play_history
GROUP BY user_id, played_at HAVING count(*) > 1"""


def time_variant_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays stored under two or more spellings of the same instant.

    Two aggregations instead of ``count(DISTINCT played_at)``: the first
    collapses repeated texts (with partial aggregation), the second counts
    texts and rows per play.
    """
    rows = P.with_play_time(_history(spark, tables_dir))
    key = ["user_id", "song_name", "artist_name", "play_time"]
    per_text = rows.groupBy(*key, "played_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_play = per_text.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_texts"), F.sum("_rows").cast("bigint").alias("n_rows")
    )
    return per_play.where(F.col("n_texts") >= 2)


TIME_VARIANT_DUPLICATES_SQL = f"""
SELECT user_id, song_name, artist_name, {play_time()} AS play_time,
       count(DISTINCT played_at) AS n_texts, count(*) AS n_rows
FROM play_history GROUP BY ALL HAVING count(DISTINCT played_at) >= 2"""


# -- counts ------------------------------------------------------------------


def count_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per listener and title over the whole history (null title: 0)."""
    return play_counts(P.distinct_plays(_history(spark, tables_dir)), "song_name", KEY)


COUNT_BY_SONG_SQL = f"""WITH {PLAYS}
SELECT user_id, song_name, count(song_name) AS total FROM plays GROUP BY ALL"""


def count_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per listener and first-listed artist over the whole history (null artist: 0)."""
    return play_counts(P.distinct_plays(_history(spark, tables_dir)), "artist_name", KEY)


COUNT_BY_ARTIST_SQL = f"""WITH {PLAYS}
SELECT user_id, artist_name, count(artist_name) AS total FROM plays GROUP BY ALL"""


def rank_top_k(spark: SparkSession, tables_dir: str, k: int = D.K) -> DataFrame:
    """Each listener's all-time top-k artists."""
    return top_k_of(count_by_artist(spark, tables_dir), "artist_name", k, KEY)


RANK_TOP_K_SQL = f"""WITH {PLAYS},
counts AS (SELECT user_id, artist_name, count(artist_name) AS total FROM plays GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY total DESC, artist_name ASC NULLS LAST) AS rank FROM counts)
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist_name, total FROM ranked WHERE rank <= {D.K}"""


def top_k(spark: SparkSession, tables_dir: str, k: int = D.K) -> DataFrame:
    """The k most played titles over all listeners and the whole history."""
    return top_k_of(play_counts(P.distinct_plays(_history(spark, tables_dir)), "song_name", ()), "song_name", k)


TOP_K_SQL = f"""WITH {PLAYS},
counts AS (SELECT song_name, count(song_name) AS total FROM plays GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, song_name ASC NULLS LAST) AS INTEGER) AS rank,
       song_name, total
FROM counts ORDER BY total DESC, song_name ASC NULLS LAST LIMIT {D.K}"""


def daily_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct titles per listener per UTC day."""
    plays = P.with_play_date(P.distinct_plays(_history(spark, tables_dir)))
    return plays.groupBy("user_id", "play_date").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("song_name").alias("songs")
    )


DAILY_PLAY_COUNTS_SQL = f"""WITH {PLAYS}
SELECT user_id, CAST(play_time AS DATE) AS play_date, count(*) AS plays, count(DISTINCT song_name) AS songs
FROM plays GROUP BY ALL"""


def song_title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles played under two or more artists, which the song leaderboards merge."""
    plays = P.distinct_plays(_history(spark, tables_dir)).where(F.col("song_name").isNotNull())
    per_title = plays.groupBy("song_name").agg(
        F.countDistinct("artist_name").alias("n_artists"), F.count(F.lit(1)).alias("plays")
    )
    return per_title.where(F.col("n_artists") >= 2)


SONG_TITLE_COLLISIONS_SQL = f"""WITH {PLAYS}
SELECT song_name, count(DISTINCT artist_name) AS n_artists, count(*) AS plays
FROM plays WHERE song_name IS NOT NULL GROUP BY song_name HAVING count(DISTINCT artist_name) >= 2"""


def known_zones(profiles: DataFrame) -> DataFrame:
    """Profiles with ``time_zone`` set to null where it is neither a known zone nor an offset like ``+05:30``.

    A name the time-zone database does not know would fail the whole job; it
    is read as UTC instead, like a missing zone.  The list of zone names is
    taken from the zone database at run time (a few hundred rows).
    """
    is_offset = F.col("time_zone").rlike("^[+-](0[0-9]|1[0-7]):(00|15|30|45)$")
    spark = profiles.sparkSession
    names = spark.createDataFrame([(z,) for z in sorted(zoneinfo.available_timezones())], "time_zone string")
    checked = profiles.join(names.withColumn("_known", F.lit(True)), "time_zone", "left")
    return checked.select("user_id", F.when(F.col("_known") | is_offset, F.col("time_zone")).alias("time_zone"))


def hourly_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per listener and local hour of day, in the listener's profile time zone.

    Plays are first counted per listener and 15-minute UTC slot.  Every
    current zone offset is a multiple of 15 minutes, so a slot lies in one
    local hour; the join with the profiles then handles at most 96 rows per
    listener and day, however much the listener plays.
    """
    plays = P.distinct_plays(_history(spark, tables_dir)).where(F.col("play_time").isNotNull())
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("play_time") / 900) * 900)
    slots = plays.groupBy("user_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    zones = known_zones(tables.listeners(spark, tables_dir).select("user_id", "time_zone"))
    local = F.from_utc_timestamp("slot", F.coalesce(F.col("time_zone"), F.lit("UTC")))
    joined = slots.join(zones, "user_id", "left")
    return joined.groupBy("user_id", F.hour(local).alias("hour")).agg(F.sum("n").cast("bigint").alias("plays"))


HOURLY_LISTENING_PROFILE_SQL = f"""WITH {PLAYS}
SELECT p.user_id,
       CAST(hour((p.play_time AT TIME ZONE 'UTC') AT TIME ZONE coalesce(l.time_zone, 'UTC')) AS INTEGER) AS hour,
       count(*) AS plays
FROM plays p LEFT JOIN listeners l ON p.user_id = l.user_id
WHERE p.play_time IS NOT NULL GROUP BY ALL"""


# -- time windows ----------------------------------------------------------


def filter_lookback(
    spark: SparkSession, tables_dir: str, now: dt.datetime = D.NOW, hours: int = D.LOOKBACK_HOURS
) -> DataFrame:
    """Stored rows played strictly after ``now - hours`` (no upper bound)."""
    rows = P.recent_rows(_history(spark, tables_dir), now, hours)
    return rows.select("user_id", "song_name", "artist_name", "played_at", "play_time")


FILTER_LOOKBACK_SQL = f"""
SELECT * FROM (SELECT user_id, song_name, artist_name, played_at, {play_time()} AS play_time FROM play_history)
WHERE play_time > {ts(D.NOW)} - INTERVAL {D.LOOKBACK_HOURS} HOUR"""


def filter_trailing_days(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, days: int = D.DAYS
) -> DataFrame:
    """Stored rows from midnight UTC of ``as_of - days`` onward (no upper bound)."""
    rows = P.trailing_rows(_history(spark, tables_dir), as_of, days)
    return rows.select("user_id", "song_name", "artist_name", "played_at", "play_time")


FILTER_TRAILING_DAYS_SQL = f"""
SELECT * FROM (SELECT user_id, song_name, artist_name, played_at, {play_time()} AS play_time FROM play_history)
WHERE play_time >= {ts(D.AS_OF - dt.timedelta(days=D.DAYS))}"""


def order_newest_first(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Each listener's week plays numbered from the newest.

    Numbering is bucketed by hour so that a heavy listener's week is spread
    over many tasks (see :mod:`playlog.operators.numbering`).
    """
    week = P.trailing_plays(_history(spark, tables_dir), as_of)
    order = [F.col("play_time").desc(), F.col("song_name").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    numbered = bucketed_row_number(
        week, KEY, order, F.date_trunc("hour", "play_time"), bucket_descending=True, name="position"
    )
    return numbered.select("user_id", "position", "song_name", "artist_name", "play_time")


ORDER_NEWEST_FIRST_SQL = f"""WITH {week_plays(D.AS_OF, D.DAYS)}
SELECT user_id, row_number() OVER (PARTITION BY user_id
         ORDER BY play_time DESC, song_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS position,
       song_name, artist_name, play_time
FROM week"""


def listener_week_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Per listener with week plays: plays, distinct songs and artists, first and last play."""
    week = P.trailing_plays(_history(spark, tables_dir), as_of)
    return week.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song_name").alias("songs"),
        F.countDistinct("artist_name").alias("artists"),
        F.min("play_time").alias("first_play"),
        F.max("play_time").alias("last_play"),
    )


LISTENER_WEEK_SUMMARY_SQL = f"""WITH {week_plays(D.AS_OF, D.DAYS)}
SELECT user_id, count(*) AS plays, count(DISTINCT song_name) AS songs, count(DISTINCT artist_name) AS artists,
       min(play_time) AS first_play, max(play_time) AS last_play
FROM week GROUP BY user_id"""


# -- marks and timing ------------------------------------------------------


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's newest stored play time (future-dated plays included)."""
    return hwm_of(P.with_play_time(_history(spark, tables_dir).select("user_id", "played_at")))


HIGH_WATER_MARK_SQL = f"SELECT user_id, max({play_time()}) AS hwm FROM play_history GROUP BY user_id"


def stale_marks(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, days: int = D.STALE_DAYS
) -> DataFrame:
    """Listener profiles whose newest stored play is missing or older than ``as_of - days``."""
    marks = high_water_mark(spark, tables_dir)
    profiles = tables.listeners(spark, tables_dir).select("user_id")
    joined = profiles.join(marks, "user_id", "left")
    cutoff = tf.utc_midnight(as_of - dt.timedelta(days=days))
    stale = joined.where(F.col("hwm").isNull() | (F.col("hwm") < cutoff))
    idle = F.datediff(F.lit(as_of), tf.utc_date("hwm")).cast("int")
    return stale.select("user_id", "hwm", idle.alias("idle_days"))


STALE_MARKS_SQL = f"""
WITH marks AS (SELECT user_id, max({play_time()}) AS hwm FROM play_history GROUP BY user_id)
SELECT l.user_id, m.hwm, CAST({date(D.AS_OF)} - CAST(m.hwm AS DATE) AS INTEGER) AS idle_days
FROM listeners l LEFT JOIN marks m ON l.user_id = m.user_id
WHERE m.hwm IS NULL OR m.hwm < {ts(D.AS_OF - dt.timedelta(days=D.STALE_DAYS))}"""


def future_dated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose play time lies after the moment they were stored."""
    rows = P.with_play_time(_history(spark, tables_dir)).where(F.col("play_time") > F.col("loaded_at"))
    return rows.select(
        "user_id",
        "song_name",
        "artist_name",
        "played_at",
        "loaded_at",
        _whole_seconds(F.col("play_time"), F.col("loaded_at")).alias("ahead"),
    )


FUTURE_DATED_PLAYS_SQL = f"""
SELECT user_id, song_name, artist_name, played_at, loaded_at,
       CAST(floor((epoch_us(play_time) - epoch_us(loaded_at)) / 1000000) AS BIGINT) AS ahead
FROM (SELECT *, {play_time()} AS play_time FROM play_history) WHERE play_time > loaded_at"""


def late_stored_plays(spark: SparkSession, tables_dir: str, hours: int = D.LATE_HOURS) -> DataFrame:
    """Plays first stored more than ``hours`` after they were played."""
    rows = P.with_play_time(_history(spark, tables_dir))
    first = rows.groupBy("user_id", "song_name", "artist_name", "play_time").agg(
        F.min("loaded_at").alias("stored_at")
    )
    gap = F.unix_micros("stored_at") - F.unix_micros("play_time")
    return first.where(gap > F.lit(hours * 3600 * MICROS)).withColumn(
        "delay", _whole_seconds(F.col("stored_at"), F.col("play_time"))
    )


LATE_STORED_PLAYS_SQL = f"""
WITH firsts AS (SELECT user_id, song_name, artist_name, {play_time()} AS play_time, min(loaded_at) AS stored_at
                FROM play_history GROUP BY ALL)
SELECT *, CAST(floor((epoch_us(stored_at) - epoch_us(play_time)) / 1000000) AS BIGINT) AS delay
FROM firsts WHERE epoch_us(stored_at) - epoch_us(play_time) > CAST({D.LATE_HOURS} AS BIGINT) * 3600 * 1000000"""


# -- time columns ------------------------------------------------------------


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select("played_at").distinct()


def parse_play_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored time text with its UTC instant; a text that does not parse fails the job."""
    return _texts(spark, tables_dir).select("played_at", tf.parse_play_time_strict("played_at").alias("play_time"))


PARSE_PLAY_TIME_SQL = f"SELECT DISTINCT played_at, {play_time()} AS play_time FROM play_history"


def epoch_seconds_of_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored time text with its whole Unix seconds."""
    return _texts(spark, tables_dir).select(
        "played_at", tf.epoch_seconds(tf.parse_play_time("played_at")).alias("seconds")
    )


EPOCH_SECONDS_SQL = f"""SELECT DISTINCT played_at,
       CAST(floor(epoch_us({play_time()}) / 1000000) AS BIGINT) AS seconds FROM play_history"""


def play_date_of_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored time text with the UTC date of its instant."""
    return _texts(spark, tables_dir).select("played_at", tf.utc_date(tf.parse_play_time("played_at")).alias("play_date"))


PLAY_DATE_SQL = f"SELECT DISTINCT played_at, CAST({play_time()} AS DATE) AS play_date FROM play_history"


def week_start_by_date(spark: SparkSession, tables_dir: str, days: int = D.DAYS) -> DataFrame:
    """The report window (first date and cut-off instant) for every date holding plays."""
    timed = P.with_play_time(_texts(spark, tables_dir))
    dates = timed.where(F.col("play_time").isNotNull()).select(tf.utc_date("play_time").alias("as_of")).distinct()
    start = F.date_sub("as_of", days)
    cutoff = F.timestamp_seconds(F.unix_date(start).cast("bigint") * 86400)
    return dates.select("as_of", start.alias("week_start"), cutoff.alias("cutoff"))


WEEK_START_SQL = f"""
SELECT as_of, as_of - {D.DAYS} AS week_start, CAST(as_of - {D.DAYS} AS TIMESTAMP) AS cutoff
FROM (SELECT DISTINCT CAST({play_time()} AS DATE) AS as_of FROM play_history) WHERE as_of IS NOT NULL"""


# -- sessions ----------------------------------------------------------------

SESSION_GAP_MINUTES = 30


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each listener's listening sessions: plays with no gap longer than ``gap_minutes``."""
    return sessions(P.distinct_plays(_history(spark, tables_dir)), gap_minutes)


LISTENING_SESSIONS_SQL = f"""WITH {PLAYS},
p AS (SELECT user_id, play_time FROM plays WHERE play_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(play_time) OVER w IS NULL
                       OR epoch_us(play_time) - epoch_us(lag(play_time) OVER w) > {SESSION_GAP_MINUTES} * 60 * 1000000
                     THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY play_time)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY play_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(play_time) AS session_start,
       max(play_time) AS session_end, count(*) AS plays
FROM n GROUP BY user_id, session_no"""
