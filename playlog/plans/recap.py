"""A listener's year in music."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.plays import distinct_plays, with_play_date
from playlog.plans.sql import PLAYS
from playlog.sources import tables

YEAR = ("user_id", "year")


def longest_run(days: Column) -> Column:
    """The most consecutive dates in an array of distinct dates."""
    start = F.struct(F.lit(None).cast("date").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def extend(state: Column, day: Column) -> Column:
        run = F.when(F.date_add(state["last"], 1) == day, state["run"] + 1).otherwise(F.lit(1))
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(F.array_sort(days), start, extend, lambda state: state["best"])


def recap(plays: DataFrame) -> DataFrame:
    """One row per listener and calendar year of distinct plays with a ``play_date``.

    Plays are counted by artist, title and date in one aggregation with three
    grouping sets, and the favourites are minima over these counts, so a heavy
    listener's plays never gather in one task.  Only the dates of a year do.
    """
    dated = plays.where("play_date is not null").withColumn("year", F.year("play_date"))
    parts = ["artist_name", "song_name", "play_date"]
    counts = dated.groupingSets([[*YEAR, part] for part in parts], *YEAR, *parts).agg(
        F.count("*").alias("n"), *[F.grouping(part).alias(f"_{part}") for part in parts]
    )

    def most(part: str) -> Column:
        """The value with most plays, the first of equals; null values do not count."""
        counted = (F.col(f"_{part}") == 0) & F.col(part).isNotNull()
        return F.min(F.when(counted, F.struct((-F.col("n")).alias("minus"), F.col(part).alias("value"))))

    of_day = F.col("_play_date") == 0
    years = counts.groupBy(*YEAR).agg(
        F.sum(F.when(of_day, F.col("n"))).alias("plays"),
        most("artist_name").alias("artist"),
        most("song_name").alias("song"),
        most("play_date").alias("day"),
        F.collect_list(F.when(of_day, F.col("play_date"))).alias("days"),
    )
    return years.select(
        *YEAR,
        "plays",
        F.col("artist.value").alias("top_artist"),
        F.coalesce(-F.col("artist.minus"), F.lit(0)).alias("top_artist_plays"),
        F.col("song.value").alias("top_song"),
        F.coalesce(-F.col("song.minus"), F.lit(0)).alias("top_song_plays"),
        F.col("day.value").alias("busiest_day"),
        longest_run(F.col("days")).alias("longest_streak"),
    )


def yearly_recap(spark: SparkSession, tables_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Every listener's years: plays, favourite artist and song, busiest day, longest run of days with music."""
    if history is None:
        history = tables.play_history(spark, tables_dir)
    return recap(with_play_date(distinct_plays(history)))


def _favourite_sql(name: str, column: str) -> str:
    return f"""{name} AS (SELECT user_id, year, {column} AS value, count(*) AS n FROM dated WHERE {column} IS NOT NULL
GROUP BY user_id, year, {column} QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, value) = 1)"""


YEARLY_RECAP_SQL = f"""WITH {PLAYS},
dated AS (SELECT *, CAST(play_time AS DATE) AS day, CAST(year(play_time) AS INTEGER) AS year FROM plays
          WHERE play_time IS NOT NULL),
{_favourite_sql("artist", "artist_name")},
{_favourite_sql("song", "song_name")},
busiest AS (SELECT user_id, year, day, count(*) AS n FROM dated GROUP BY user_id, year, day
            QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, day) = 1),
runs AS (SELECT user_id, year, count(*) AS n
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY day) AS INTEGER) AS run
               FROM (SELECT DISTINCT user_id, year, day FROM dated))
         GROUP BY user_id, year, run),
streaks AS (SELECT user_id, year, CAST(max(n) AS INTEGER) AS longest_streak FROM runs GROUP BY ALL),
years AS (SELECT user_id, year, count(*) AS plays FROM dated GROUP BY ALL)
SELECT y.user_id, y.year, y.plays, a.value AS top_artist, coalesce(a.n, 0) AS top_artist_plays,
       s.value AS top_song, coalesce(s.n, 0) AS top_song_plays, b.day AS busiest_day, longest_streak
FROM years y JOIN busiest b USING (user_id, year) JOIN streaks USING (user_id, year)
LEFT JOIN artist a USING (user_id, year) LEFT JOIN song s USING (user_id, year)"""
