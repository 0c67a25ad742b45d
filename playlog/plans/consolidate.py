"""One history out of every place that holds plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.flatten import flatten
from playlog.operators.plays import NAMES, with_play_date, with_play_time
from playlog.plans.logs import LOG_RECORDS_CTE
from playlog.plans.pages import timed_items_sql
from playlog.plans.sql import play_time
from playlog.session import fresh_dir
from playlog.sources import csv_log, history_store, tables, versions
from playlog.sources.pages import parse_pages

PLAY = ("user_id", *NAMES, "play_time")
TABLE_SCHEMA = (
    "user_id bigint, song_name string, artist_name string, play_time timestamp, sources string, problem string, "
    "readable boolean, play_date date"
)


def text_timed(rows: DataFrame, source: str) -> DataFrame:
    """Rows with a time text as (play, problem, source); ``problem`` says why a row has no play time."""
    bad_time = F.concat(F.lit("time: "), F.coalesce("played_at", F.lit("missing")))
    given = F.col("problem") if "problem" in rows.columns else F.lit(None).cast("string")
    problem = F.when(F.col("play_time").isNull(), F.coalesce(given, bad_time))
    return with_play_time(rows).select(*PLAY, problem.alias("problem"), F.lit(source).alias("source"))


def page_items(raw_pages: DataFrame) -> DataFrame:
    """Items of all pages; a page that is not valid JSON gives one row that says so."""
    pages = parse_pages(raw_pages)
    no_item = F.array(F.lit(None)).cast(pages.schema["items"].dataType)
    pages = pages.withColumn("items", F.when(F.col("valid_json"), F.col("items")).otherwise(no_item))
    items = flatten(pages, carry=("user_id", "page_id", "valid_json"))
    broken = F.concat(F.lit("invalid JSON: page "), F.col("page_id").cast("string"))
    return items.withColumn("problem", F.when(~F.col("valid_json"), broken))


def merged(parts: list[DataFrame]) -> DataFrame:
    """One row per distinct play or unreadable row, with the names of the sources that hold it."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    found = rows.groupBy(*PLAY, "problem").agg(F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"))
    return with_play_date(found).withColumn("readable", F.col("problem").isNull())


def log_file_records(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Records of one listener's log kept as a plain CSV file with its header."""
    return csv_log.read_log_files(spark, path).withColumn("user_id", F.lit(user_id).cast("bigint"))


def consolidate_history(
    spark: SparkSession, tables_dir: str, table: str | None = None, log_files: dict[int, str] | None = None
) -> DataFrame:
    """Merge the plays of all stored tables into the next version of the history ``table``.

    ``log_files`` adds logs kept as plain CSV files, by listener.  Plays and
    unreadable rows are written in one pass, in separate folders of the
    version; :func:`unreadable_rows` returns the latter with their sources.
    Without ``table`` a new table is made.
    """
    table = table or fresh_dir(spark, "consolidated_history")
    warehouse = tables.warehouse_plays(spark, tables_dir).withColumnRenamed("played_at", "play_time")
    no_problem = F.when(F.col("play_time").isNull(), F.lit("time: missing")).alias("problem")
    logs = [csv_log.scan_logs(tables.csv_batches(spark, tables_dir))]
    logs += [log_file_records(spark, path, user_id) for user_id, path in (log_files or {}).items()]
    found = merged(
        [
            text_timed(tables.play_history(spark, tables_dir), tables.PLAY_HISTORY),
            text_timed(tables.read_table(spark, tables_dir, tables.TIMED_PLAYS), tables.TIMED_PLAYS),
            warehouse.select(*PLAY, no_problem, F.lit(tables.WAREHOUSE_PLAYS).alias("source")),
            *[text_timed(log, tables.CSV_BATCHES) for log in logs],
            text_timed(page_items(tables.play_pages(spark, tables_dir)), tables.PLAY_PAGES),
        ]
    )
    path = versions.version_path(table, versions.next_version(spark, table))
    rows = history_store.clustered_for_write(found)
    rows.write.mode("errorifexists").partitionBy("readable", "play_date").parquet(path)
    return versions.current(spark, table, TABLE_SCHEMA).where("readable").select(*PLAY, "sources")


def unreadable_rows(spark: SparkSession, table: str) -> DataFrame:
    """What the newest version of a consolidated history could not read: the row, the problem and its sources."""
    return versions.current(spark, table, TABLE_SCHEMA).where("not readable").select("user_id", *NAMES, "problem", "sources")


CONSOLIDATE_HISTORY_SQL = f"""WITH {LOG_RECORDS_CTE}, {timed_items_sql(False)},
found AS (
  SELECT user_id, song_name, artist_name, {play_time()} AS play_time, 'play_history' AS source FROM play_history
  UNION ALL SELECT user_id, song_name, artist_name, {play_time()}, 'timed_plays' FROM timed_plays
  UNION ALL SELECT user_id, song_name, artist_name, played_at, 'warehouse_plays' FROM warehouse_plays
  UNION ALL SELECT user_id, song_name, artist_name, {play_time()}, 'csv_batches' FROM logrec
  UNION ALL SELECT user_id, song_name, artist_name, play_time, 'play_pages' FROM ti)
SELECT user_id, song_name, artist_name, play_time, string_agg(DISTINCT source, ',' ORDER BY source) AS sources
FROM found WHERE play_time IS NOT NULL GROUP BY user_id, song_name, artist_name, play_time"""
