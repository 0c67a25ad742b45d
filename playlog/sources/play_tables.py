"""The lasting tables that loads extend: the history, the typed warehouse table and the CSV logs.

Each keeps, per listener, the time that the next load compares new plays with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.keyed_table import KeyedTable
from playlog.sources.loaded_table import LoadedTable

# Buckets of listeners in which marks are kept; a load reads those of its own listeners.
BUCKETS = 32

STORED_SCHEMA = (
    "user_id bigint, page_id bigint, seq int, song_name string, artist_name string, "
    "played_at string, play_time timestamp, play_date date"
)
TYPED_SCHEMA = "user_id bigint, page_id bigint, seq int, song_name string, artist_name string, played_at timestamp"
CHUNK_SCHEMA = "batch_id bigint, user_id bigint, written_at timestamp, body string, last_time timestamp"


def _merge(column: str) -> Column:
    """Row counts of all loads add up; the newest play is the greatest."""
    return F.sum(column).cast("bigint") if column == "n_plays" else F.max(column)


def mark_table(path: str) -> KeyedTable:
    """Newest play and number of stored rows of every listener."""
    return KeyedTable(path, ["user_id"], "user_id bigint, hwm timestamp, n_plays bigint", merge=_merge, buckets=BUCKETS)


def mark_rows(rows: DataFrame, time: str = "play_time") -> DataFrame:
    """(user_id, hwm, n_plays) of stored rows whose instants are in column ``time``."""
    return rows.groupBy("user_id").agg(F.max(time).alias("hwm"), F.count(F.lit(1)).alias("n_plays"))


def tail_table(path: str) -> KeyedTable:
    """Time of the last record of every listener's log, which need not be its newest."""
    return KeyedTable(path, ["user_id"], "user_id bigint, hwm timestamp", buckets=BUCKETS)


def tail_rows(chunks: DataFrame) -> DataFrame:
    """(user_id, hwm) of the last of each listener's chunks."""
    last = F.max_by("last_time", F.struct("written_at", "batch_id"))
    return chunks.groupBy("user_id").agg(last.alias("hwm"))


def history_table(path: str) -> LoadedTable:
    return LoadedTable(path, STORED_SCHEMA, mark_table, mark_rows, dated=True)


def warehouse_table(path: str) -> LoadedTable:
    return LoadedTable(path, TYPED_SCHEMA, mark_table, lambda rows: mark_rows(rows, "played_at"))


def log_table(path: str) -> LoadedTable:
    return LoadedTable(path, CHUNK_SCHEMA, tail_table, tail_rows)
