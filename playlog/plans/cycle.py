"""The weekly cycle on one lasting history: store new plays, then report from what is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.listeners import of_listeners
from playlog.plans import charts, ingest, report
from playlog.plans import defaults as D
from playlog.plans.sql import week_plays
from playlog.session import fresh_dir
from playlog.sources import history_store, play_tables, tables, versions
from playlog.sources.loaded_table import LoadedTable

TEXT_TIMED = ("user_id", "song_name", "artist_name", "played_at")


def reports_with_news(stored: DataFrame, appended: DataFrame, as_of: dt.date, k: int) -> DataFrame:
    """Every listener's report from the ``stored`` history, and how many plays this run ``appended`` for them.

    Both can come from any history table, such as one in a relational database.
    """
    lines = report.week_lines(charts.trailing_week(stored.sparkSession, "", as_of, history=stored), k)
    bodies = report.render(lines, D.SUBJECT).select("user_id", "body")
    news = appended.groupBy("user_id").agg(F.count("*").alias("new_plays"))
    joined = bodies.join(news, "user_id", "left")
    return joined.select("user_id", "body", F.coalesce("new_plays", F.lit(0)).alias("new_plays"))


def ingest_and_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, store: str | None = None
) -> DataFrame:
    """Load the landed pages into the history that ``store`` extends, then write one report row per listener.

    A second run on the same ``store`` appends nothing and gives the same
    reports.  Unreadable pages and items go to a quarantine table beside the
    store.  Without ``store`` a new table is made.
    """
    store = store or fresh_dir(spark, "history")
    appended = ingest.ingest_plays(spark, tables_dir, store)
    older = tables.play_history(spark, tables_dir).select(*TEXT_TIMED)
    stored = older.unionByName(play_tables.history_table(store).read(spark).select(*TEXT_TIMED))
    return report.write_table(reports_with_news(stored, appended, as_of, k), fresh_dir(spark, "weekly_report"))


def kept_history(spark: SparkSession, tables_dir: str, store: str) -> LoadedTable:
    """The history below ``store`` without listeners who have no profile.

    Its first version is a copy of the stored history.  Only when rows of
    deleted listeners turn up is a new version written, which readers see once
    it is complete; new plays are added to the newest one.  The data is gone
    for good when the older versions are deleted.
    """
    profiles = tables.listeners(spark, tables_dir).select("user_id")
    numbers = versions.numbered_folders(spark, store)
    finished = [n for n in numbers if versions.is_complete(spark, f"{versions.version_path(store, n)}/load=0")]
    current = play_tables.history_table(versions.version_path(store, finished[-1])) if finished else None
    if current is not None:
        rows = current.read(spark)
        if rows.select("user_id").distinct().join(profiles, "user_id", "left_anti").isEmpty():
            return current
    else:
        rows = history_store.with_time(tables.play_history(spark, tables_dir))
        rows = rows.withColumns({"page_id": F.lit(None).cast("bigint"), "seq": F.lit(None).cast("int")})
    cleaned = play_tables.history_table(versions.version_path(store, max(numbers, default=-1) + 1))
    cleaned.current_state(spark, lambda: spark.createDataFrame([], "user_id bigint, hwm timestamp, n_plays bigint"))
    cleaned.append(of_listeners(rows, profiles))
    return cleaned


def erase_and_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, store: str | None = None
) -> DataFrame:
    """Erase deleted listeners from the history at ``store``, add the others' new plays, and chart the week over all.

    Pages of deleted listeners are not loaded, so they cannot bring anything
    back.  A second run changes nothing and gives the same charts.  Without
    ``store`` a new history is made.
    """
    store = (store or fresh_dir(spark, "kept_history")).rstrip("/")
    table = kept_history(spark, tables_dir, store)
    profiles = tables.listeners(spark, tables_dir).select("user_id")
    pages = of_listeners(ingest.landed_pages(spark, tables_dir), profiles)
    ingest.ingest(spark, pages, None, table.path, f"{store}/_quarantine")
    history = table.read(spark)
    found = []
    for chart, name, top in (
        ("songs", "song_name", charts.global_top_weekly_songs), ("artists", "artist_name", charts.global_top_weekly_artists)
    ):
        rows = top(spark, tables_dir, as_of, k, history=history)
        found.append(rows.select(F.lit(chart).alias("chart"), "rank", F.col(name).alias("name"), "total"))
    return found[0].unionByName(found[1])


INGEST_AND_REPORT_SQL = f"""WITH appended AS MATERIALIZED ({ingest.INGEST_PLAYS_SQL}),
stored AS (SELECT user_id, song_name, artist_name, played_at FROM play_history
           UNION ALL SELECT user_id, song_name, artist_name, played_at FROM appended),
reports AS ({report.report_sql(week_plays(D.AS_OF, D.DAYS).replace("FROM play_history", "FROM stored"))}),
news AS (SELECT user_id, count(*) AS new_plays FROM appended GROUP BY user_id)
SELECT user_id, body, coalesce(new_plays, 0) AS new_plays FROM reports LEFT JOIN news USING (user_id)"""


def _chart_sql(chart: str, name: str, sql: str) -> str:
    rows = sql.replace("FROM play_history", "FROM kept")
    return f"SELECT '{chart}' AS chart, rank, {name} AS name, total FROM ({rows})"


ERASE_AND_REPORT_SQL = f"""WITH appended AS MATERIALIZED ({ingest.INGEST_PLAYS_SQL}),
kept AS (SELECT * FROM (SELECT user_id, song_name, artist_name, played_at FROM play_history
                        UNION ALL SELECT user_id, song_name, artist_name, played_at FROM appended)
         WHERE user_id IN (SELECT user_id FROM listeners))
{_chart_sql("songs", "song_name", charts.GLOBAL_TOP_WEEKLY_SONGS_SQL)}
UNION ALL {_chart_sql("artists", "artist_name", charts.GLOBAL_TOP_WEEKLY_ARTISTS_SQL)}"""
