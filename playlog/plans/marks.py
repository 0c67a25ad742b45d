"""A small per-listener mark table, kept up to date by every load.

Computing marks from the whole history means scanning it on every load.  The
mark table holds one row per listener -- newest stored play and number of
stored rows -- so later loads read only that.  A load writes one small row for
each listener with new plays and leaves all others as they are.  Updates are
numbered by their load: repeating one changes nothing, and one that a crash
cut off is made up by the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.ingest import INGEST_PLAYS_SQL, ingest_plays
from playlog.plans.sql import play_time
from playlog.session import fresh_dir
from playlog.sources.play_tables import history_table


def refresh_listener_marks(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the landed pages into the history table ``store`` and return the marks kept with it.

    Without ``store`` a new table is made.
    """
    store = store or fresh_dir(spark, "history")
    ingest_plays(spark, tables_dir, store)
    return history_table(store).state.read(spark)


REFRESH_LISTENER_MARKS_SQL = f"""WITH appended AS ({INGEST_PLAYS_SQL}),
stored AS (SELECT user_id, {play_time()} AS play_time FROM play_history
           UNION ALL SELECT user_id, play_time FROM appended)
SELECT user_id, max(play_time) AS hwm, count(*) AS n_plays FROM stored GROUP BY user_id"""
