"""How many listeners stay, by the week in which they began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators.plays import with_play_time
from playlog.plans.sql import play_time
from playlog.sources import tables


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who began in one calendar week, and how many of them played in that and each later week.

    Plays dated after the moment they were stored come from wrong clocks and
    are left out.  Plays shrink to one row per listener and week before anything
    else, so repeated rows change nothing and a heavy listener weighs no more.
    """
    history = tables.play_history(spark, tables_dir).select("user_id", "played_at", "loaded_at")
    timed = with_play_time(history).where(F.col("play_time") <= F.col("loaded_at"))
    week = F.trunc(tf.utc_date("play_time"), "week")
    weeks = timed.select("user_id", week.alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("first_week"), F.collect_list("week").alias("weeks"))
    active = first.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", "week").agg(
        F.count(F.lit(1)).alias("active")
    )
    # All listeners of a week are active in it.
    began = active.where(F.col("week") == F.col("first_week")).select("first_week", F.col("active").alias("began"))
    later = (F.datediff("week", "first_week") / 7).cast("int")
    return active.join(began, "first_week").select("first_week", later.alias("weeks_later"), "began", "active")


LISTENER_RETENTION_SQL = f"""WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', {play_time()})::DATE AS week
    FROM play_history WHERE {play_time()} <= loaded_at),
cohorts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id),
began AS (SELECT first_week, count(*) AS began FROM cohorts GROUP BY first_week)
SELECT first_week, CAST(datediff('day', first_week, week) // 7 AS INTEGER) AS weeks_later, any_value(began) AS began,
       count(*) AS active
FROM weeks JOIN cohorts USING (user_id) JOIN began USING (first_week) GROUP BY first_week, week"""
