"""Typed copies of the history: loading, compaction and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.listeners import of_listeners
from playlog.operators.plays import distinct_plays, with_play_date, with_play_time
from playlog.operators.reconcile import one_sided
from playlog.plans.sql import PLAYS, play_time
from playlog.session import fresh_dir
from playlog.sources import history_store, tables, versions

TYPED = ("user_id", "song_name", "artist_name", "played_at", "play_time", "play_date", "loaded_at")
TYPED_SCHEMA = (
    "user_id bigint, song_name string, artist_name string, played_at string, play_time timestamp, "
    "play_date date, loaded_at timestamp"
)
COMPACTED_SCHEMA = (
    "user_id bigint, song_name string, artist_name string, play_time timestamp, played_at string, "
    "loaded_at timestamp, play_date date"
)


def reconcile_history_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays present in only one of the text-timed history and the typed warehouse copy.

    Only listeners present in the warehouse take part.
    """
    warehouse = tables.warehouse_plays(spark, tables_dir)
    history = tables.play_history(spark, tables_dir).select("user_id", "song_name", "artist_name", "played_at")
    history = of_listeners(history, warehouse)
    copied = warehouse.select("user_id", "song_name", "artist_name", F.col("played_at").alias("play_time"))
    return one_sided(distinct_plays(history), copied, "history_only", "warehouse_only")


RECONCILE_HISTORY_WAREHOUSE_SQL = f"""WITH {PLAYS},
h AS (SELECT * FROM plays WHERE user_id IN (SELECT user_id FROM warehouse_plays)),
w AS (SELECT DISTINCT user_id, song_name, artist_name, played_at AS play_time FROM warehouse_plays),
both_sides AS (SELECT *, 1 AS src FROM h UNION ALL SELECT *, 2 FROM w)
SELECT user_id, song_name, artist_name, play_time,
       CASE WHEN min(src) = 1 THEN 'history_only' ELSE 'warehouse_only' END AS side
FROM both_sides GROUP BY user_id, song_name, artist_name, play_time HAVING min(src) = max(src)"""


def typed_history(history: DataFrame) -> DataFrame:
    """History rows with ``play_time`` and ``play_date``; rows whose time does not parse have nulls."""
    return with_play_date(with_play_time(history)).select(*TYPED)


def load_typed(history: DataFrame, path: str) -> None:
    """Write typed rows below ``path``, in one pass and one commit.

    ``readable=true`` is the date-partitioned table; ``readable=false`` sets
    aside the rows whose time does not parse.
    """
    typed = typed_history(history).withColumn("readable", F.col("play_time").isNotNull())
    rows = history_store.clustered_for_write(typed)
    rows.write.mode("errorifexists").partitionBy("readable", "play_date").parquet(path)


def load_warehouse_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the text-timed history into a typed table partitioned by play_date."""
    path = fresh_dir(spark, "typed_history")
    load_typed(tables.play_history(spark, tables_dir), path)
    return history_store.read_back(spark, f"{path}/readable=true", TYPED_SCHEMA)


LOAD_WAREHOUSE_FROM_HISTORY_SQL = f"""
SELECT user_id, song_name, artist_name, played_at, play_time, CAST(play_time AS DATE) AS play_date, loaded_at
FROM (SELECT *, {play_time()} AS play_time FROM play_history) WHERE play_time IS NOT NULL"""


def compacted(history: DataFrame) -> DataFrame:
    """One row per distinct play, keeping the first stored row's text and load time.

    ``min_by`` keeps the text of the row with the smallest (loaded_at,
    played_at) without a window, so the grouping keeps its partial step.
    """
    rows = with_play_time(history)
    key = ["user_id", "song_name", "artist_name", "play_time"]
    first = rows.groupBy(*key).agg(
        F.min_by("played_at", F.struct("loaded_at", "played_at")).alias("played_at"),
        F.min("loaded_at").alias("loaded_at"),
    )
    return with_play_date(first).select(*key, "played_at", "loaded_at", "play_date")


def compact_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the history without repeated plays as the next version of the date-partitioned ``table``.

    Readers of :func:`compacted_history` keep the previous version until the
    new one is complete, and from then on see only the new one.  Without
    ``table`` a new table is made.
    """
    table = table or fresh_dir(spark, "compacted_history")
    version = versions.next_version(spark, table)
    history_store.replace(compacted(tables.play_history(spark, tables_dir)), versions.version_path(table, version))
    return compacted_history(spark, table)


def compacted_history(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a compacted history table."""
    return versions.current(spark, table, COMPACTED_SCHEMA)


COMPACT_HISTORY_SQL = f"""
SELECT user_id, song_name, artist_name, play_time,
       arg_min(played_at, (loaded_at, played_at)) AS played_at, min(loaded_at) AS loaded_at,
       CAST(play_time AS DATE) AS play_date
FROM (SELECT *, {play_time()} AS play_time FROM play_history)
GROUP BY user_id, song_name, artist_name, play_time"""


def append_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append all plays of ``tables_dir`` to the date-partitioned history table ``store`` and return that table.

    A time that does not parse fails the job before anything is stored.
    Without ``store`` a new table is made.
    """
    store = store or fresh_dir(spark, "history")
    plays = tables.play_history(spark, tables_dir).select("user_id", "song_name", "artist_name", "played_at")
    history_store.append(history_store.with_time(plays, strict=True), store)
    return scan_history(spark, store)


def scan_history(
    spark: SparkSession,
    store: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """Rows of a stored history table whose play_date lies in an inclusive range.

    The range is a predicate on the partition column, so only the folders
    of the dates in range are listed and read.
    """
    rows = history_store.read(spark, store, from_date, to_date)
    return rows.select("user_id", "song_name", "artist_name", "played_at", "play_time", "play_date")
