"""Incremental loads: from landed pages to the stored history.

A load keeps, per listener, only the items newer than the listener's mark.
Pages are taken in ``polled_at`` order (ties by page_id) and each page is
compared with the mark as it stood after the earlier pages, so overlapping
polls store each play once; duplicates inside one page stay, and late plays
(older than a play already stored) are dropped.  A page delivered twice
counts once, pages that are not valid JSON and items whose time does not
parse are quarantined instead of stored.

All marks are computed on page-level rows that carry their items as an
array; items are exploded only after their page's mark is known, so the
item rows are never shuffled for the comparison.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.operators import marks as M
from playlog.operators.flatten import flatten, item_times
from playlog.operators.plays import with_play_time
from playlog.operators.quality import quarantine_parsed
from playlog.plans.logs import LOG_RECORDS_CTE
from playlog.plans.pages import timed_items_sql
from playlog.plans.sql import play_time as play_time_sql
from playlog.session import checkpointed, fresh_dir
from playlog.sources import csv_log, csv_store, history_store, jdbc, play_tables, tables
from playlog.sources.pages import parse_pages, valid_pages
from playlog.sources.play_tables import STORED_SCHEMA

STORED = ("user_id", "page_id", "seq", "song_name", "artist_name", "played_at", "play_time", "play_date")
BATCH = ("user_id", "page_id", "seq", "song_name", "artist_name", "played_at", "play_time")


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages with the columns loads need: page_id, user_id, polled_at, body."""
    return tables.play_pages(spark, tables_dir).select("page_id", "user_id", "polled_at", "body")


def history_marks(history: DataFrame) -> DataFrame:
    """(user_id, hwm) of a text-timed history table."""
    return M.high_water_mark(with_play_time(history.select("user_id", "played_at")))


def kept_items(marked_pages: DataFrame, inclusive: bool = False) -> DataFrame:
    """Explode pages that carry a ``mark`` and keep the items that pass it."""
    items = flatten(marked_pages, carry=("user_id", "page_id", "polled_at", "mark"))
    timed = with_play_time(items)
    kept = timed.where(M.passes(F.col("play_time"), F.col("mark"), inclusive))
    return kept.withColumn("play_date", tf.utc_date("play_time"))


def new_items(raw_pages: DataFrame, start_marks: DataFrame, inclusive: bool = False) -> DataFrame:
    """Items of the distinct valid pages that pass their running mark (see module doc)."""
    return new_page_items(valid_pages(raw_pages), start_marks, inclusive)


def new_page_items(
    pages: DataFrame, start_marks: DataFrame, inclusive: bool = False, order: str = "polled_at"
) -> DataFrame:
    """As :func:`new_items`, for pages already parsed and checked."""
    marked = M.running_marks(pages, start_marks, order=order)
    return kept_items(marked, inclusive).select(*STORED)


def parsed_once(raw_pages: DataFrame) -> DataFrame:
    """Parse pages and keep the result for a job that writes several outputs from it.

    Persisted blocks that are lost with an executor are recomputed from the
    scan, so this only saves work.
    """
    return parse_pages(raw_pages).persist(StorageLevel.MEMORY_AND_DISK)


def _batch_pages(raw_pages: DataFrame, marks: DataFrame, inclusive: bool, only_marked: bool = False) -> DataFrame:
    """Every item of every valid page row against one fixed mark per listener."""
    pages = valid_pages(raw_pages)
    how = "inner" if only_marked else "left"
    marked = pages.join(marks.withColumnRenamed("hwm", "mark"), "user_id", how)
    return kept_items(marked, inclusive).select(*BATCH)


# -- batch filters against a fixed mark -----------------------------------


def new_plays_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page items strictly newer than the listener's newest stored play (no running mark)."""
    marks = history_marks(tables.play_history(spark, tables_dir))
    return _batch_pages(landed_pages(spark, tables_dir), marks, inclusive=False)


def warehouse_marks(warehouse: DataFrame) -> DataFrame:
    """(user_id, hwm) of the typed warehouse table."""
    return warehouse.groupBy("user_id").agg(F.max("played_at").alias("hwm"))


def new_plays_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page items at or after the listener's newest warehouse play (no running mark)."""
    marks = warehouse_marks(tables.warehouse_plays(spark, tables_dir))
    return _batch_pages(landed_pages(spark, tables_dir), marks, inclusive=True)


def log_tail_marks(batches: DataFrame) -> DataFrame:
    """(user_id, hwm) per listener with a log: parsed time of the log's last record.

    A log holding only its header has no record, hence a null mark.
    """
    last = csv_log.last_records(batches).select("user_id", tf.parse_play_time("played_at").alias("hwm"))
    return batches.select("user_id").distinct().join(last, "user_id", "left")


def new_plays_after_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page items newer than the last record of the listener's CSV log; only listeners with a log."""
    marks = log_tail_marks(tables.csv_batches(spark, tables_dir))
    return _batch_pages(landed_pages(spark, tables_dir), marks, inclusive=False, only_marked=True)


# -- loads with a running mark ----------------------------------------------


def ingest(
    spark: SparkSession,
    raw_pages: DataFrame,
    history: DataFrame | None,
    store: str,
    quarantine_store: str | None = None,
    marks: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Append new plays from ``raw_pages`` to the history table at ``store``.

    ``history`` is the text-timed history the store extends.  It is read once,
    by the first load, to find every listener's mark; from then on the marks
    are kept with the store, so later loads read neither and running the same
    load again appends nothing.  Known marks (user_id, hwm, perhaps n_plays)
    can be passed as ``marks`` in place of the history.  A load with a ``name``
    that is already stored returns its rows.  Returns the rows this run appended.
    """

    def first_marks() -> DataFrame:
        if marks is not None:
            known = marks if "n_plays" in marks.columns else marks.withColumn("n_plays", F.lit(0).cast("bigint"))
            return known.select("user_id", "hwm", "n_plays")
        if history is None:
            raise ValueError("a new store needs the stored history or its marks")
        return play_tables.mark_rows(with_play_time(history.select("user_id", "played_at")))

    table = play_tables.history_table(store)
    earlier = table.stored_as(spark, name)
    if earlier is not None:
        return earlier
    state = table.current_state(spark, first_marks)
    parsed = parsed_once(raw_pages)
    try:
        pages = parsed.where("valid_json").drop("valid_json")
        # The new rows are written once to the checkpoint folder; the append and
        # the returned result both read that copy, never the whole store.
        rows = checkpointed(new_page_items(pages, state.read(spark, keys=raw_pages).select("user_id", "hwm")))
        table.append(rows, name)
        if quarantine_store is not None:
            append_quarantine(spark, quarantine_parsed(parsed), quarantine_store)
    finally:
        parsed.unpersist()
    return rows


def append_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Append quarantine rows not yet recorded at ``path`` (by page_id and position).

    The quarantine table holds only unreadable input, so checking against it
    is cheap, and rerunning a load over the same pages records nothing twice.
    """
    recorded = history_store.read_if_written(spark, path)
    if recorded is not None:
        seen = recorded.select("page_id", "pos")
        same = [bad["page_id"] == seen["page_id"], bad["pos"].eqNullSafe(seen["pos"])]
        bad = bad.join(seen, same, "left_anti")
    bad.write.mode("append").parquet(path)


def ingest_plays(
    spark: SparkSession, tables_dir: str, store: str | None = None, name: str | None = None
) -> DataFrame:
    """Load the landed pages into a history table that extends the stored history.

    ``store`` names the table; loading the same pages into it again appends
    nothing.  Without it a new table is made.  A load with a stored ``name``
    returns the rows it stored.
    """
    return ingest(
        spark,
        landed_pages(spark, tables_dir),
        tables.play_history(spark, tables_dir),
        store or fresh_dir(spark, "history"),
        f"{store.rstrip('/')}_quarantine" if store else fresh_dir(spark, "quarantine"),
        name=name,
    )


def ingest_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid page: items appended, dropped as already covered, unreadable; and its mark."""
    marks = history_marks(tables.play_history(spark, tables_dir))
    marked = M.running_marks(valid_pages(landed_pages(spark, tables_dir)), marks)
    n = F.size("items").cast("bigint")
    appended = M.count_passing(F.col("items"), F.col("mark")).cast("bigint")
    bad = M.count_bad_times(F.col("items")).cast("bigint")
    return marked.select(
        "page_id",
        "user_id",
        n.alias("n_items"),
        appended.alias("appended"),
        (n - appended - bad).alias("dropped"),
        bad.alias("bad_times"),
        "mark",
    )


def backfill_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a new history table from all landed pages alone, each play once."""
    parsed = parsed_once(landed_pages(spark, tables_dir))
    no_marks = spark.createDataFrame([], "user_id bigint, hwm timestamp")
    path = fresh_dir(spark, "history")
    try:
        rows = new_page_items(parsed.where("valid_json").drop("valid_json"), no_marks)
        history_store.replace(rows, path)
        quarantine_parsed(parsed).write.mode("errorifexists").parquet(fresh_dir(spark, "quarantine"))
    finally:
        parsed.unpersist()
    return history_store.read_back(spark, path, STORED_SCHEMA)


def late_plays(spark: SparkSession, tables_dir: str, marks: DataFrame | None = None) -> DataFrame:
    """Plays seen in landed pages but never stored, because newer plays were stored first.

    The marks of the stored history (user_id, hwm) are computed unless they are given.

    A page play can only match a stored play with the same instant, so the
    history is read from the day before the oldest page item on: one scalar,
    fetched first so that the string bound on the time text reaches the
    Parquet scan as a pushed filter.  The parsed pages feed that scalar and
    the comparison, so they are checkpointed once.
    """
    pages = checkpointed(valid_pages(landed_pages(spark, tables_dir)))
    history = tables.play_history(spark, tables_dir)
    seen = with_play_time(flatten(pages, carry=("user_id", "page_id", "polled_at")))
    seen = seen.where(F.col("play_time").isNotNull())
    oldest = seen.agg(F.min("play_time")).first()[0]
    if oldest is not None:
        history = history.where(tf.text_may_reach("played_at", oldest.date()))
    recent = with_play_time(history)
    if marks is None:
        marks = history_marks(tables.play_history(spark, tables_dir))
    appended = new_page_items(pages, marks.select("user_id", "hwm"))
    key = ["user_id", "song_name", "artist_name", "play_time"]
    tagged = (
        seen.select(*key, F.col("polled_at"), F.lit(1).alias("_src"))
        .unionByName(recent.select(*key, F.lit(None).cast("timestamp").alias("polled_at"), F.lit(2).alias("_src")))
        .unionByName(appended.select(*key, F.lit(None).cast("timestamp").alias("polled_at"), F.lit(3).alias("_src")))
    )
    grouped = tagged.groupBy(*key).agg(
        F.min("_src").alias("_lo"), F.max("_src").alias("_hi"), F.min("polled_at").alias("first_seen")
    )
    return grouped.where((F.col("_lo") == 1) & (F.col("_hi") == 1)).select(*key, "first_seen")


# -- the typed warehouse table ---------------------------------------------


def bulk_append(rows: DataFrame, path: str) -> int:
    """Append rows to a typed table and return the row count, observed during the write."""
    seen = Observation("bulk_load")
    rows.observe(seen, F.count(F.lit(1)).alias("rows_loaded")).write.mode("append").parquet(path)
    return int(seen.get["rows_loaded"])


def bulk_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append all warehouse plays of ``tables_dir`` to the typed table ``store``; returns the number of rows loaded.

    Without ``store`` a new table is made.
    """
    loaded = bulk_append(tables.warehouse_plays(spark, tables_dir), store or fresh_dir(spark, "warehouse"))
    return spark.createDataFrame([(loaded, True)], "rows_loaded bigint, success boolean")


def ingest_inclusive(
    spark: SparkSession, tables_dir: str, store: str | None = None, name: str | None = None
) -> DataFrame:
    """Bulk-load page items at or after the listener's newest warehouse play (running mark).

    ``store`` names the typed table that extends the warehouse plays; each load
    into it starts from the marks of the one before.  The newest stored play is
    loaded again, as the inclusive mark implies, so a load that may have to be
    repeated after a crash needs a ``name``: once stored, it is not stored
    again.  The table records the number of rows of each load.  Without
    ``store`` a new table is made.  Returns the rows of this load.
    """
    table = play_tables.warehouse_table(store or fresh_dir(spark, "warehouse"))
    earlier = table.stored_as(spark, name)
    if earlier is not None:
        return earlier
    raw = landed_pages(spark, tables_dir)
    state = table.current_state(spark, lambda: play_tables.mark_rows(tables.warehouse_plays(spark, tables_dir), "played_at"))
    parsed = parsed_once(raw)
    try:
        marks = state.read(spark, keys=raw).select("user_id", "hwm")
        rows = new_page_items(parsed.where("valid_json").drop("valid_json"), marks, inclusive=True).select(
            "user_id", "page_id", "seq", "song_name", "artist_name", F.col("play_time").alias("played_at")
        )
        rows = checkpointed(rows)
        table.append(rows, name)
        append_quarantine(spark, quarantine_parsed(parsed), f"{table.path}_quarantine")
    finally:
        parsed.unpersist()
    return rows


# -- the CSV log -------------------------------------------------------------

LOG_MARK_SCHEMA = "user_id bigint, page_id bigint, page_no int, mark_micros bigint"


def log_fold():
    """The per-listener fold that gives each page the log's tail mark as it stood before that page.

    A page adds its items newer than the mark; the mark then becomes the time
    of the last record written -- the new item delivered first -- which need
    not be the newest, so this is a sequential fold.  It is built as a closure
    so that Spark ships it to the Python workers by value.
    """

    def fold(pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values(["polled_at", "page_id"], na_position="first")
        start = pages["start_micros"].iloc[0]
        mark = None if pd.isna(start) else int(start)
        marks = []
        for times in pages["times"]:
            marks.append(mark)
            new = times if mark is None else times[times > mark]
            if len(new):
                mark = int(new[0])
        return pages[["user_id", "page_id"]].assign(page_no=range(len(pages)), mark_micros=pd.array(marks, dtype="Int64"))

    return fold


def new_log_records(raw_pages: DataFrame, tails: DataFrame) -> DataFrame:
    """New records for the CSV logs from landed pages, given the time of each log's last record.

    Only listeners with a log, hence with a row in ``tails`` (user_id, hwm),
    take part.  The fold runs per listener over one narrow row per page, with
    the item times alone; page texts and names meet their mark by page.
    ``page_no`` is the page's place among those of this load.
    """
    starts = tails.select("user_id", F.unix_micros("hwm").alias("start_micros"))
    pages = valid_pages(raw_pages).dropDuplicates(["page_id"])
    times = F.transform(F.filter(item_times(F.col("items")), lambda t: t.isNotNull()), F.unix_micros)
    narrow = pages.select("user_id", "page_id", "polled_at", times.alias("times")).join(starts, "user_id")
    marks = narrow.groupBy("user_id").applyInPandas(log_fold(), LOG_MARK_SCHEMA)
    marks = marks.select("user_id", "page_id", "page_no", F.timestamp_micros("mark_micros").alias("mark"))
    marked = pages.join(marks, ["user_id", "page_id"])
    items = with_play_time(flatten(marked, carry=("user_id", "page_id", "page_no", "mark")))
    kept = items.where(M.passes(F.col("play_time"), F.col("mark")))
    return kept.select(
        "user_id", "page_id", "page_no", F.col("seq").alias("row_index"), "song_name", "artist_name", "played_at"
    )


def csv_log_items(raw_pages: DataFrame, batches: DataFrame) -> DataFrame:
    """New records for every listener's CSV log from the landed pages."""
    return new_log_records(raw_pages, log_tail_marks(batches)).drop("page_no")


def ingest_csv(spark: SparkSession, tables_dir: str, store: str | None = None, name: str | None = None) -> DataFrame:
    """Append new page items to each listener's CSV log, one headerless chunk per page.

    ``store`` names the table of chunks that extends the stored logs.  It keeps
    the time of every log's last record, so a later load parses no older
    record and loading the same pages again appends nothing.  Without ``store``
    a new table is made.  A stored ``name`` is not loaded again.  Returns the
    records of this load, read back from their chunks.
    """
    table = play_tables.log_table(store or fresh_dir(spark, "csv_log"))
    chunks = table.stored_as(spark, name)
    if chunks is None:
        raw = landed_pages(spark, tables_dir)
        state = table.current_state(spark, lambda: log_tail_marks(tables.csv_batches(spark, tables_dir)))
        records = new_log_records(raw, state.read(spark, keys=raw)).withColumn("batch_id", F.col("page_id"))
        # Chunks follow the pages in the order of their writing times, a microsecond apart.
        now = F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).cast("timestamp")
        written = F.timestamp_micros(F.unix_micros(now) + F.col("page_no"))
        chunks = checkpointed(csv_store.chunk_bodies(records.withColumn("written_at", written), "row_index"))
        table.append(chunks, name)
    back = csv_log.headerless_records(chunks)
    return back.select(
        "user_id",
        F.col("batch_id").alias("page_id"),
        F.col("row_index").cast("int").alias("row_index"),
        "song_name",
        "artist_name",
        "played_at",
    )


# -- reference SQL -------------------------------------------------------------


def _marked_items_sql(marks: str, distinct: bool, running: bool) -> str:
    """CTEs ``ti`` (timed items), ``marks`` and ``pm`` (page marks) for the DuckDB references."""
    earlier = "max(p.page_max) OVER (PARTITION BY p.user_id ORDER BY p.polled_at, p.page_id " \
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    mark = f"greatest(m.hwm, {earlier})" if running else "m.hwm"
    return f"""{timed_items_sql(distinct)},
marks AS ({marks}),
pmax AS (SELECT pg.page_id, pg.user_id, pg.polled_at, max(ti.play_time) AS page_max
         FROM pg LEFT JOIN ti ON pg.page_id = ti.page_id GROUP BY ALL),
pm AS (SELECT p.page_id, {mark} AS mark FROM pmax p LEFT JOIN marks m ON p.user_id = m.user_id)"""


def _history_marks_sql() -> str:
    return f"SELECT user_id, max({play_time_sql()}) AS hwm FROM play_history GROUP BY user_id"


_WAREHOUSE_MARKS = "SELECT user_id, max(played_at) AS hwm FROM warehouse_plays GROUP BY user_id"
_NO_MARKS = "SELECT CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS TIMESTAMP) AS hwm WHERE false"
_KEPT = "ti.play_time IS NOT NULL AND (pm.mark IS NULL OR ti.play_time {op} pm.mark)"
_STORED_COLS = ("ti.user_id, ti.page_id, ti.seq, ti.song_name, ti.artist_name, ti.played_at, ti.play_time, "
                "CAST(ti.play_time AS DATE) AS play_date")
_BATCH_COLS = "ti.user_id, ti.page_id, ti.seq, ti.song_name, ti.artist_name, ti.played_at, ti.play_time"


def _running_sql(marks: str, op: str, cols: str = _STORED_COLS) -> str:
    return f"""WITH {_marked_items_sql(marks, True, True)}
SELECT {cols} FROM ti JOIN pm ON ti.page_id = pm.page_id WHERE {_KEPT.format(op=op)}"""


def _fixed_sql(marks: str, op: str) -> str:
    return f"""WITH {_marked_items_sql(marks, False, False)}
SELECT {_BATCH_COLS} FROM ti JOIN (SELECT DISTINCT * FROM pm) pm ON ti.page_id = pm.page_id
WHERE {_KEPT.format(op=op)}"""


NEW_PLAYS_STRICT_SQL = _fixed_sql(_history_marks_sql(), ">")
NEW_PLAYS_INCLUSIVE_SQL = _fixed_sql(_WAREHOUSE_MARKS, ">=")
INGEST_PLAYS_SQL = _running_sql(_history_marks_sql(), ">")
BACKFILL_FROM_PAGES_SQL = _running_sql(_NO_MARKS, ">")
INGEST_INCLUSIVE_SQL = _running_sql(
    _WAREHOUSE_MARKS,
    ">=",
    "ti.user_id, ti.page_id, ti.seq, ti.song_name, ti.artist_name, ti.play_time AS played_at",
)
INGEST_PAGE_AUDIT_SQL = f"""WITH {_marked_items_sql(_history_marks_sql(), True, True)},
counts AS (SELECT ti.page_id, count(*) FILTER (WHERE {_KEPT.format(op=">")}) AS appended,
                  count(*) FILTER (WHERE ti.play_time IS NULL) AS bad_times
           FROM ti JOIN pm ON ti.page_id = pm.page_id GROUP BY ti.page_id)
SELECT pg.page_id, pg.user_id, CAST(len(pg.items) AS BIGINT) AS n_items,
       coalesce(c.appended, 0) AS appended,
       len(pg.items) - coalesce(c.appended, 0) - coalesce(c.bad_times, 0) AS dropped,
       coalesce(c.bad_times, 0) AS bad_times, pm.mark
FROM pg JOIN pm ON pg.page_id = pm.page_id LEFT JOIN counts c ON pg.page_id = c.page_id"""
LATE_PLAYS_SQL = f"""WITH {_marked_items_sql(_history_marks_sql(), True, True)},
appended AS (SELECT ti.* FROM ti JOIN pm ON ti.page_id = pm.page_id WHERE {_KEPT.format(op=">")}),
seen AS (SELECT user_id, song_name, artist_name, play_time, min(polled_at) AS first_seen
         FROM ti WHERE play_time IS NOT NULL GROUP BY ALL),
stored AS (SELECT DISTINCT user_id, song_name, artist_name, {play_time_sql()} AS play_time FROM play_history)
SELECT * FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM stored h WHERE h.user_id = s.user_id AND h.song_name IS NOT DISTINCT FROM s.song_name
                  AND h.artist_name IS NOT DISTINCT FROM s.artist_name AND h.play_time = s.play_time)
  AND NOT EXISTS (SELECT 1 FROM appended a WHERE a.user_id = s.user_id AND a.song_name IS NOT DISTINCT FROM s.song_name
                  AND a.artist_name IS NOT DISTINCT FROM s.artist_name AND a.play_time = s.play_time)"""


# -- a relational history table over JDBC -----------------------------------


def ingest_jdbc(
    spark: SparkSession,
    raw_pages: DataFrame,
    url: str,
    table: str,
    driver: str | None = None,
    column_types: str = jdbc.HISTORY_COLUMN_TYPES,
) -> DataFrame:
    """Append new plays from ``raw_pages`` to a JDBC history table in one commit.

    Marks are read from the table itself, over parallel connections, so a
    rerun appends nothing.  The new rows are checkpointed before the write:
    the table is then no longer being read while it is appended to.  Returns
    the rows appended.
    """
    readers = spark.sparkContext.defaultParallelism
    stored = jdbc.read_table(spark, url, table, driver, partitions=readers).select("user_id", "played_at")
    rows = new_items(raw_pages, history_marks(stored)).select("user_id", "song_name", "artist_name", "played_at")
    rows = checkpointed(rows)
    jdbc.append(rows, url, table, driver, column_types, single_commit=True)
    return rows
NEW_PLAYS_AFTER_TAIL_SQL = f"""WITH {LOG_RECORDS_CTE},
tail AS (SELECT user_id, {play_time_sql()} AS hwm FROM logrec
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ordinal DESC) = 1),
tail_marks AS (SELECT DISTINCT c.user_id, t.hwm FROM csv_batches c LEFT JOIN tail t ON c.user_id = t.user_id),
{timed_items_sql(False)}
SELECT {_BATCH_COLS} FROM ti JOIN tail_marks m ON ti.user_id = m.user_id
WHERE ti.play_time IS NOT NULL AND (m.hwm IS NULL OR ti.play_time > m.hwm)"""
