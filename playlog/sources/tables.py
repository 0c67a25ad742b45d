"""Readers for the stored tables, one Parquet dataset per table.

A folder whose tables were cleaned or rewritten in versions is read like any
other: every job sees the newest complete version of each table.

Timestamps stored without a zone are read as UTC instants, so that every
time column in the model has Spark's ``timestamp`` type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.session import use_utc
from playlog.sources.versions import current_path

PLAY_HISTORY = "play_history"
PLAY_PAGES = "play_pages"
WAREHOUSE_PLAYS = "warehouse_plays"
CSV_BATCHES = "csv_batches"
LISTENERS = "listeners"
TIMED_PLAYS = "timed_plays"
ALL_TABLES = (PLAY_HISTORY, PLAY_PAGES, WAREHOUSE_PLAYS, CSV_BATCHES, LISTENERS, TIMED_PLAYS)

# Declared schemas of the tables that can be read as streams.
SCHEMAS = {
    PLAY_HISTORY: "user_id bigint, song_name string, artist_name string, played_at string, loaded_at timestamp",
    PLAY_PAGES: "page_id bigint, user_id bigint, polled_at timestamp, landed_at timestamp, body string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a table's rows are: the newest version below ``<name>/``, if versions are kept there, or its own file or folder."""
    return current_path(spark, f"{tables_dir.rstrip('/')}/{name}") or table_path(tables_dir, name)


def as_utc_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to instants, reading the wall clock as UTC."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; the session zone is pinned to UTC first."""
    use_utc(spark)
    return as_utc_instants(spark.read.parquet(stored_path(spark, tables_dir, name)))


def play_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plays: user_id, song_name, artist_name, played_at (text), loaded_at."""
    return read_table(spark, tables_dir, PLAY_HISTORY)


def play_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages: page_id, user_id, polled_at, landed_at, body (JSON text)."""
    return read_table(spark, tables_dir, PLAY_PAGES)


def warehouse_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed warehouse copy: user_id, song_name, artist_name, played_at (timestamp)."""
    return read_table(spark, tables_dir, WAREHOUSE_PLAYS)


def csv_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended CSV log chunks: batch_id, user_id, written_at, body."""
    return read_table(spark, tables_dir, CSV_BATCHES)


def listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener profiles, one row per user_id."""
    return read_table(spark, tables_dir, LISTENERS)
