"""Structured Streaming jobs: continuous ingest and continuously maintained aggregates.

Every job reads a table as a file stream, keeps its progress and state in a
checkpoint folder, and writes to a sink that tolerates a replayed
micro-batch: the file sink's own commit log, a per-batch folder overwritten
on retry, or a keyed table updated by key.  The ``start_*`` functions return
the running query; the functions named after the jobs run them to the end of
the available input (``availableNow``) and return the sink's content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.functions import times as tf
from playlog.operators.flatten import flatten
from playlog.operators.marks import high_water_mark
from playlog.operators.plays import trailing_rows, with_play_time
from playlog.operators.quality import QUARANTINE_SCHEMA, quarantine, quarantine_parsed
from playlog.plans import defaults as D
from playlog.plans.history import HIGH_WATER_MARK_SQL
from playlog.plans.ingest import INGEST_PLAYS_SQL, STORED, STORED_SCHEMA, history_marks, new_page_items, parsed_once
from playlog.plans.pages import QUARANTINE_BAD_ITEMS_SQL, timed_items_sql
from playlog.plans.sql import PLAYS, week_plays
from playlog.session import fresh_dir
from playlog.sources import history_store, tables
from playlog.sources.keyed_table import KeyedTable
from playlog.sources.pages import valid_pages
from playlog.sources.play_tables import BUCKETS
from playlog.streaming.sources import run_to_end, table_stream

PLAY_KEY = ["user_id", "song_name", "artist_name", "play_time"]
# Files that one micro-batch may add to the folder of a date.
FILES_PER_DATE = 8
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB rather than on the JVM heap, unless a provider is chosen."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def _available_now(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = history_store.read_if_written(spark, path)
    return found if found is not None else spark.createDataFrame([], schema)


# -- continuous ingest ---------------------------------------------------------


def page_items(pages: DataFrame) -> DataFrame:
    """Every item with a readable time of every valid page row, as stored history rows."""
    items = with_play_time(flatten(valid_pages(pages)))
    items = items.where(F.col("play_time").isNotNull()).withColumn("play_date", tf.utc_date("play_time"))
    return items.select(*STORED)


def start_quarantine(pages: DataFrame, path: str, checkpoint: str, writer_opts=_available_now) -> StreamingQuery:
    """Append unreadable pages and items to a quarantine table, each once.

    Only the quarantine rows are deduplicated, so the state holds bad rows,
    not every page ever seen.
    """
    bad = quarantine(pages, dedupe_pages=False).dropDuplicates(["page_id", "pos"])
    return writer_opts(bad.writeStream.format("parquet").outputMode("append"), checkpoint).start(path)


def start_ingest(
    pages: DataFrame, history: str, checkpoint: str, writer_opts=_available_now, files: int = FILES_PER_DATE
) -> StreamingQuery:
    """Append every page's items to a history folder partitioned by play_date, with no mark.

    The file sink's commit log makes the output exactly-once across restarts.
    A micro-batch adds at most ``files`` files to a date.
    """
    rows = history_store.few_files_per_date(page_items(pages), files)
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("play_date")
    return writer_opts(writer, checkpoint).start(history)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously flatten landed pages into a history folder (and a quarantine table)."""
    root = fresh_dir(spark, "stream_ingest")
    run_to_end(start_ingest(table_stream(spark, tables_dir, "play_pages"), f"{root}/history", f"{root}/ck/history"))
    run_to_end(
        start_quarantine(table_stream(spark, tables_dir, "play_pages"), f"{root}/quarantine", f"{root}/ck/quarantine")
    )
    return history_store.read_back(spark, f"{root}/history", STORED_SCHEMA)


class AfterMarkBatch:
    """The micro-batch step of the ingest that keeps only plays newer than the listener's mark.

    Sink layout below ``root``::

        marks/                  newest stored play per listener, one update for each batch
        history/batch_id=N/     appended rows of batch N, by play_date
        quarantine/batch_id=N/  unreadable pages and items of batch N

    Batch N compares its pages with the marks of everything stored before it
    and overwrites its own folders, so a replayed batch after a failure or
    restart gives exactly the same rows and never doubles them.  Marks are kept
    in buckets of listeners and a batch reads only those of its own listeners;
    all marks are merged every SNAPSHOT_EVERY batches.
    """

    SNAPSHOT_EVERY = 100

    def __init__(self, base_history: DataFrame, root: str):
        self.base_history = base_history
        self.root = root

    def marks(self) -> KeyedTable:
        schema = "user_id bigint, hwm timestamp"
        return KeyedTable(
            f"{self.root}/marks", ["user_id"], schema, merge=F.max, generation=self.SNAPSHOT_EVERY, buckets=BUCKETS
        )

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark, marks = pages.sparkSession, self.marks()
        if not marks.has_begun(spark):
            marks.begin(history_marks(self.base_history))
        batch_dir = f"{self.root}/history/batch_id={batch_id}"
        parsed = parsed_once(pages)
        try:
            valid = parsed.where("valid_json").drop("valid_json")
            rows = new_page_items(valid, marks.read(spark, before=batch_id, keys=pages), order="landed_at")
            rows = history_store.few_files_per_date(rows, FILES_PER_DATE)
            rows.write.mode("overwrite").partitionBy("play_date").parquet(batch_dir)
            quarantine_parsed(parsed).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()
        appended = history_store.read_if_written(spark, batch_dir)
        if appended is not None:
            marks.update(high_water_mark(appended), batch_id)


def start_ingest_after_mark(
    pages: DataFrame, base_history: DataFrame, root: str, checkpoint: str, writer_opts=_available_now
) -> StreamingQuery:
    """Continuously ingest pages keeping per listener only plays newer than everything stored.

    Pages count in the order in which they landed, within a micro-batch and
    from one to the next, so the result does not depend on where batches end.
    """
    writer = pages.writeStream.foreachBatch(AfterMarkBatch(base_history, root))
    return writer_opts(writer, checkpoint).start()


def appended_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended by the after-mark ingest under ``root``."""
    found = history_store.read_if_written(spark, f"{root}/history")
    return (found if found is not None else spark.createDataFrame([], STORED_SCHEMA)).select(*STORED)


def stream_ingest_after_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously ingest landed pages on top of the stored history with a carried-over mark."""
    root = fresh_dir(spark, "stream_after_mark")
    query = start_ingest_after_mark(
        table_stream(spark, tables_dir, "play_pages"), tables.play_history(spark, tables_dir), root, f"{root}/ck"
    )
    run_to_end(query)
    return appended_history(spark, root)


# -- continuously maintained aggregates -------------------------------------


def _start_updates(changed: DataFrame, table: KeyedTable, checkpoint: str, writer_opts) -> StreamingQuery:
    """Store the changed keys of every micro-batch as one update, numbered by the batch."""
    writer = changed.writeStream.outputMode("update").foreachBatch(table.update)
    return writer_opts(writer, checkpoint).start()


def weekly_song_counts(path: str) -> KeyedTable:
    return KeyedTable(path, ["user_id", "song_name"], "user_id bigint, song_name string, total bigint")


def start_weekly_song_counts(
    history: DataFrame, as_of: dt.date, table: KeyedTable, checkpoint: str, writer_opts=_available_now
) -> StreamingQuery:
    """Keep (user_id, song_name, total) of the report week up to date in a keyed table.

    Stored rows are reduced to week plays first, so the deduplication state
    is bounded by one week of plays; it is kept in RocksDB.
    """
    use_disk_state(history.sparkSession)
    week = trailing_rows(history, as_of).select(*PLAY_KEY).dropDuplicates(PLAY_KEY)
    counts = week.groupBy("user_id", "song_name").agg(F.count("song_name").alias("total"))
    return _start_updates(counts, table, checkpoint, writer_opts)


def stream_weekly_song_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Week song counts per listener, maintained from stored plays read as a stream."""
    root = fresh_dir(spark, "stream_week_counts")
    table = weekly_song_counts(f"{root}/t")
    run_to_end(start_weekly_song_counts(table_stream(spark, tables_dir, "play_history"), as_of, table, f"{root}/ck"))
    return table.read(spark)


def hourly_listener_counts(path: str) -> KeyedTable:
    schema = "window_start timestamp, user_id bigint, plays bigint"
    return KeyedTable(path, ["window_start", "user_id"], schema, merge=lambda plays: F.sum(plays).cast("bigint"))


class HourlyBatch:
    """The micro-batch step that counts plays not seen before per (hour of play time, listener).

    Plays are kept in a table by play date, so the query itself has no state
    and late plays, however late, still count in their hour.  A batch reads the
    dates of its own plays only.  It overwrites its own folder and its own
    update of the counts, so a replayed batch counts nothing twice.
    """

    def __init__(self, table: KeyedTable):
        self.table, self.seen = table, f"{table.path}/_plays"

    def __call__(self, history: DataFrame, batch_id: int) -> None:
        spark = history.sparkSession
        plays = with_play_time(history).where(F.col("play_time").isNotNull()).select(*PLAY_KEY).distinct()
        plays = plays.withColumn("play_date", tf.utc_date("play_time")).persist()
        try:
            dates = [r.play_date for r in plays.select("play_date").distinct().collect()]
            earlier = _read_or_empty(spark, self.seen, SEEN_SCHEMA)
            earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("play_date").isin(dates)).select(*PLAY_KEY)
            same = [plays[c].eqNullSafe(earlier[c]) for c in PLAY_KEY]
            folder = f"{self.seen}/batch_id={batch_id}"
            new = plays.join(earlier, same, "left_anti").repartition("play_date", F.pmod(F.hash("user_id", "play_time"), F.lit(FILES_PER_DATE)))
            new.write.mode("overwrite").partitionBy("play_date").parquet(folder)
        finally:
            plays.unpersist()
        stored = _read_or_empty(spark, folder, SEEN_SCHEMA)
        per_hour = stored.groupBy(F.date_trunc("hour", "play_time").alias("window_start"), "user_id")
        self.table.update(per_hour.agg(F.count(F.lit(1)).alias("plays")), batch_id)


SEEN_SCHEMA = "user_id bigint, song_name string, artist_name string, play_time timestamp, batch_id int, play_date date"


def start_hourly_listener_counts(
    history: DataFrame, table: KeyedTable, checkpoint: str, writer_opts=_available_now
) -> StreamingQuery:
    """Keep plays per (hour of play time, listener) in a keyed table.

    The hourly totals and listener counts are a cheap roll-up of this table
    (see :func:`hourly_totals`).
    """
    return writer_opts(history.writeStream.foreachBatch(HourlyBatch(table)), checkpoint).start()


def hourly_totals(per_listener_hour: DataFrame) -> DataFrame:
    """Plays and active listeners per hour from the per-(hour, listener) table."""
    return per_listener_hour.groupBy("window_start").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def stream_hourly_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and active listeners per hour of play time, maintained from stored plays read as a stream."""
    root = fresh_dir(spark, "stream_hourly")
    table = hourly_listener_counts(f"{root}/t")
    run_to_end(start_hourly_listener_counts(table_stream(spark, tables_dir, "play_history"), table, f"{root}/ck"))
    return hourly_totals(table.read(spark))


def listener_marks(path: str) -> KeyedTable:
    return KeyedTable(path, ["user_id"], "user_id bigint, hwm timestamp", merge=F.max)


def start_listener_marks(
    history: DataFrame, table: KeyedTable, checkpoint: str, writer_opts=_available_now
) -> StreamingQuery:
    """Upsert each listener's newest stored play into a mark table per micro-batch.

    The table keeps the greatest of a listener's marks, so a replayed batch or
    a restart can never move a mark backwards.
    """
    marks = high_water_mark(with_play_time(history.select("user_id", "played_at")))
    return _start_updates(marks, table, checkpoint, writer_opts)


def stream_listener_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's newest stored play time, maintained from history rows read as a stream."""
    root = fresh_dir(spark, "stream_marks")
    table = listener_marks(f"{root}/t")
    run_to_end(start_listener_marks(table_stream(spark, tables_dir, "play_history"), table, f"{root}/ck"))
    return table.read(spark)


def stream_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable pages and items, quarantined continuously as pages land."""
    root = fresh_dir(spark, "stream_quarantine")
    run_to_end(start_quarantine(table_stream(spark, tables_dir, "play_pages"), f"{root}/q", f"{root}/ck"))
    return history_store.read_back(spark, f"{root}/q", QUARANTINE_SCHEMA)


# -- reference SQL: the batch result each stream converges to ------------------

STREAM_INGEST_SQL = f"""WITH {timed_items_sql(False)}
SELECT user_id, page_id, seq, song_name, artist_name, played_at, play_time, CAST(play_time AS DATE) AS play_date
FROM ti WHERE play_time IS NOT NULL"""
STREAM_INGEST_AFTER_MARK_SQL = INGEST_PLAYS_SQL.replace("polled_at", "landed_at")
STREAM_WEEKLY_SONG_COUNTS_SQL = f"""WITH {week_plays(D.AS_OF, D.DAYS)}
SELECT user_id, song_name, count(song_name) AS total FROM week GROUP BY ALL"""
STREAM_HOURLY_PLAY_COUNTS_SQL = f"""WITH {PLAYS}
SELECT date_trunc('hour', play_time) AS window_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays WHERE play_time IS NOT NULL GROUP BY 1"""
STREAM_LISTENER_MARKS_SQL = HIGH_WATER_MARK_SQL
STREAM_PAGE_QUARANTINE_SQL = QUARANTINE_BAD_ITEMS_SQL
