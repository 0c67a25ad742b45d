"""Weekly leaderboards: the most played songs and artists of the trailing week.

The week starts at midnight UTC seven days before the report date and has no
upper bound, so it spans eight calendar dates and keeps plays dated later.
Plays are deduplicated on the parsed instant before counting, so repeated
rows and re-spelled times count once.  Titles are counted alone: equal titles
by different artists merge, as the report has always shown them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators import plays as P
from playlog.operators.ranking import play_counts, top_k
from playlog.plans import defaults as D
from playlog.plans.sql import PLAYS, ts, week_plays
from playlog.sources import tables

KEY = ("user_id",)


def weekly_top(plays_week: DataFrame, name: str, k: int, keys=KEY) -> DataFrame:
    """Top-k ``name`` values of the week per key (or overall when ``keys`` is empty)."""
    return top_k(play_counts(plays_week, name, keys), name, k, keys)


def trailing_week(
    spark: SparkSession, tables_dir: str, as_of: dt.date, keys=KEY, history: DataFrame | None = None
) -> DataFrame:
    """Distinct plays from midnight UTC seven days before ``as_of`` on, with no upper bound.

    ``history`` can be any table with user_id, song_name, artist_name and
    played_at (text), such as one read from a relational database; without it
    the stored history is read.
    """
    if history is None:
        history = tables.play_history(spark, tables_dir)
    return P.trailing_plays(history, as_of, D.DAYS, keys)


def top_weekly_songs(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """Each listener's k most played titles of the trailing week."""
    return weekly_top(trailing_week(spark, tables_dir, as_of, history=history), "song_name", k)


def top_weekly_artists(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """Each listener's k most played artists of the trailing week."""
    return weekly_top(trailing_week(spark, tables_dir, as_of, history=history), "artist_name", k)


def global_top_weekly_songs(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """The k most played titles of the trailing week over all listeners together."""
    return weekly_top(trailing_week(spark, tables_dir, as_of, history=history), "song_name", k, ())


def global_top_weekly_artists(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """The k most played artists of the trailing week over all listeners together."""
    return weekly_top(trailing_week(spark, tables_dir, as_of, history=history), "artist_name", k, ())


def label_leaderboard(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K) -> DataFrame:
    """The all-listener weekly song leaderboard under the report labels Song and Song Count."""
    top = global_top_weekly_songs(spark, tables_dir, as_of, k)
    return top.select("rank", F.col("song_name").alias("song"), F.col("total").alias("song_count"))


def _per_listener_sql(name: str, where: str = "") -> str:
    return f"""WITH {week_plays(D.AS_OF, D.DAYS)},
counts AS (SELECT user_id, {name}, count({name}) AS total FROM week GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, {name} ASC NULLS LAST) AS rank
           FROM counts)
SELECT user_id, CAST(rank AS INTEGER) AS rank, {name}, total FROM ranked WHERE rank <= {D.K}"""


def _global_sql(name: str) -> str:
    return f"""WITH {week_plays(D.AS_OF, D.DAYS)},
counts AS (SELECT {name}, count({name}) AS total FROM week GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, {name} ASC NULLS LAST) AS INTEGER) AS rank, {name}, total
FROM counts ORDER BY total DESC, {name} ASC NULLS LAST LIMIT {D.K}"""


TOP_WEEKLY_SONGS_SQL = _per_listener_sql("song_name")
TOP_WEEKLY_ARTISTS_SQL = _per_listener_sql("artist_name")
GLOBAL_TOP_WEEKLY_SONGS_SQL = _global_sql("song_name")
GLOBAL_TOP_WEEKLY_ARTISTS_SQL = _global_sql("artist_name")
LABEL_LEADERBOARD_SQL = f"SELECT rank, song_name AS song, total AS song_count FROM ({GLOBAL_TOP_WEEKLY_SONGS_SQL})"


# -- the typed warehouse table -------------------------------------------


def _warehouse_week(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """Warehouse rows of the trailing week, made distinct on all columns.

    The bound is applied to the stored timestamp column, so it reaches the
    Parquet scan as a pushed filter.
    """
    rows = tables.warehouse_plays(spark, tables_dir)
    return rows.where(F.col("played_at") >= tf.week_cutoff(as_of, D.DAYS)).distinct()


def _labelled(week: DataFrame, name: str, k: int, label: str, count_label: str) -> DataFrame:
    top = top_k(play_counts(week, name, KEY), name, k, KEY)
    return top.select("user_id", "rank", F.col(name).alias(label), F.col("total").alias(count_label))


def top_weekly_songs_labelled(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K
) -> DataFrame:
    """Each listener's weekly top titles from the typed warehouse table, as Song / Song Count."""
    return _labelled(_warehouse_week(spark, tables_dir, as_of), "song_name", k, "song", "song_count")


def top_weekly_artists_labelled(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K
) -> DataFrame:
    """Each listener's weekly top artists from the typed warehouse table, as Artist / Artist Song Count."""
    return _labelled(_warehouse_week(spark, tables_dir, as_of), "artist_name", k, "artist", "artist_song_count")


def _labelled_sql(name: str, label: str, count_label: str) -> str:
    cutoff = ts(D.AS_OF - dt.timedelta(days=D.DAYS))
    return f"""WITH week AS (SELECT DISTINCT * FROM warehouse_plays WHERE played_at >= {cutoff}),
counts AS (SELECT user_id, {name}, count({name}) AS total FROM week GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, {name} ASC NULLS LAST) AS rank
           FROM counts)
SELECT user_id, CAST(rank AS INTEGER) AS rank, {name} AS {label}, total AS {count_label}
FROM ranked WHERE rank <= {D.K}"""


TOP_WEEKLY_SONGS_LABELLED_SQL = _labelled_sql("song_name", "song", "song_count")
TOP_WEEKLY_ARTISTS_LABELLED_SQL = _labelled_sql("artist_name", "artist", "artist_song_count")


# -- every past week -------------------------------------------------------


def report_weeks(play_date) -> F.Column:
    """The report Mondays whose window holds ``play_date``.

    The report of Monday W covers dates W - 7 .. W, so a date belongs to the
    first Monday on or after it and, when it is itself a Monday, also to the
    next one.
    """
    first = F.next_day(F.date_sub(play_date, 1), "Mon")
    return F.when(first == play_date, F.array(first, F.date_add(first, 7))).otherwise(F.array(first))


def every_week(plays: DataFrame, last_day: F.Column) -> DataFrame:
    """Plays repeated once per report week that holds them, as ``week_start``.

    Weeks run from the Monday on or before the first play date through the
    Monday on or before ``last_day``, the latest play date; a report Monday W
    is in range exactly when W <= ``last_day``.
    """
    dated = P.with_play_date(plays).where(F.col("play_date").isNotNull())
    weeks = dated.select("*", F.explode(report_weeks(F.col("play_date"))).alias("week_start"))
    return weeks.where(F.col("week_start") <= last_day)


def latest_play_date(history: DataFrame) -> F.Column:
    """The latest UTC play date of a text-timed history, as a scalar subquery.

    Repeated rows do not change a maximum, so it is taken over the stored
    rows directly: a narrow scan with a partial maximum, no shuffle of plays.
    """
    return P.with_play_time(history.select("played_at")).select(tf.utc_date(F.max("play_time"))).scalar()


def _every_week_top(spark: SparkSession, tables_dir: str, name: str, k: int) -> DataFrame:
    history = tables.play_history(spark, tables_dir)
    weeks = every_week(P.distinct_plays(history), latest_play_date(history))
    top = top_k(play_counts(weeks, name, ("user_id", "week_start")), name, k, ("user_id", "week_start"))
    return top.select("user_id", "week_start", "rank", name, "total")


def weekly_charts_every_week(spark: SparkSession, tables_dir: str, k: int = D.K) -> DataFrame:
    """Every listener's top-k titles for each past report week."""
    return _every_week_top(spark, tables_dir, "song_name", k)


def weekly_artist_charts_every_week(spark: SparkSession, tables_dir: str, k: int = D.K) -> DataFrame:
    """Every listener's top-k artists for each past report week."""
    return _every_week_top(spark, tables_dir, "artist_name", k)


def _every_week_sql(name: str) -> str:
    return f"""WITH {PLAYS},
dated AS (SELECT *, CAST(play_time AS DATE) AS play_date FROM plays WHERE play_time IS NOT NULL),
bounds AS (SELECT max(play_date) - CAST(isodow(max(play_date)) - 1 AS INTEGER) AS last_monday FROM dated),
weeks AS (SELECT d.*, unnest(CASE WHEN isodow(play_date) = 1 THEN [play_date, play_date + 7]
                          ELSE [play_date + CAST((8 - isodow(play_date)) % 7 AS INTEGER)] END) AS week_start FROM dated d),
counts AS (SELECT user_id, week_start, {name}, count({name}) AS total
           FROM weeks, bounds WHERE week_start <= last_monday GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, week_start
           ORDER BY total DESC, {name} ASC NULLS LAST) AS rank FROM counts)
SELECT user_id, CAST(week_start AS DATE) AS week_start, CAST(rank AS INTEGER) AS rank, {name}, total
FROM ranked WHERE rank <= {D.K}"""


WEEKLY_CHARTS_EVERY_WEEK_SQL = _every_week_sql("song_name")
WEEKLY_ARTIST_CHARTS_EVERY_WEEK_SQL = _every_week_sql("artist_name")


# -- discoveries -------------------------------------------------------------


def new_artists_of_week(plays: DataFrame, as_of: dt.date, days: int = D.DAYS) -> DataFrame:
    """Artists each listener first played in the report week, with their week plays.

    One aggregation per (listener, artist) gives both the first play ever and
    the plays in the week; it has a partial step, so a heavy listener or a
    popular artist never gathers in one task.
    """
    cutoff = tf.week_cutoff(as_of, days)
    known = plays.where(F.col("artist_name").isNotNull() & F.col("play_time").isNotNull())
    firsts = known.groupBy("user_id", "artist_name").agg(
        F.min("play_time").alias("first_play"),
        F.count_if(F.col("play_time") >= cutoff).alias("week_plays"),
    )
    return firsts.where(F.col("first_play") >= cutoff)


def listener_new_artists(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Per listener, the artists played in the trailing week for the first time in their history."""
    plays = P.distinct_plays(tables.play_history(spark, tables_dir))
    return new_artists_of_week(plays, as_of).select("user_id", "artist_name", "first_play", "week_plays")


LISTENER_NEW_ARTISTS_SQL = f"""WITH {PLAYS}
SELECT user_id, artist_name, min(play_time) AS first_play,
       count(*) FILTER (WHERE play_time >= {ts(D.AS_OF - dt.timedelta(days=D.DAYS))}) AS week_plays
FROM plays WHERE artist_name IS NOT NULL AND play_time IS NOT NULL
GROUP BY user_id, artist_name
HAVING min(play_time) >= {ts(D.AS_OF - dt.timedelta(days=D.DAYS))}"""
