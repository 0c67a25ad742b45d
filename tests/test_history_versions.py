import os

from fixtures import EDGE_AS_OF, EDGE_HISTORY, HISTORY_SCHEMA, history_rows, write_tables
from playlog.__main__ import main
from playlog.plans import charts, report, warehouse
from playlog.sources import versions


def test_compaction_replaces_the_table_only_when_complete(spark, tmp_path):
    rows = spark.createDataFrame(history_rows(EDGE_HISTORY), HISTORY_SCHEMA)
    folder, table = write_tables(spark, str(tmp_path / "in"), play_history=rows), str(tmp_path / "compacted")
    first = warehouse.compact_history(spark, folder, table)
    n = first.count()
    assert n == len(EDGE_HISTORY) - 2
    more = spark.createDataFrame(history_rows([("More", "Ana", "2024-01-29T10:00:00Z")]), HISTORY_SCHEMA)
    more.write.mode("append").parquet(os.path.join(folder, "play_history.parquet"))
    assert warehouse.compact_history(spark, folder, table).count() == n + 1
    assert first.count() == n  # readers of the earlier version are not disturbed
    # Made-up crash: without the marker of a finished write, the version before stays current.
    os.remove(os.path.join(versions.version_path(table, 1), "_SUCCESS"))
    assert warehouse.compacted_history(spark, table).count() == n
    assert warehouse.compact_history(spark, folder, table).count() == n + 1


def test_charts_and_report_take_any_history(spark, tmp_path):
    history = spark.createDataFrame(history_rows(EDGE_HISTORY), HISTORY_SCHEMA)
    folder = write_tables(spark, str(tmp_path), play_history=history)
    # A relational table names its columns in its own case and has no load time.
    other = history.selectExpr("user_id AS USER_ID", "song_name AS SONG_NAME", "artist_name AS ARTIST_NAME", "played_at AS PLAYED_AT")
    for job in (charts.top_weekly_songs, charts.global_top_weekly_artists, report.weekly_report):
        want = job(spark, folder, as_of=EDGE_AS_OF).collect()
        assert want and job(spark, "unused", as_of=EDGE_AS_OF, history=other).collect() == want


def test_command_line_compacts_into_a_named_table(spark, tmp_path):
    rows = spark.createDataFrame(history_rows(EDGE_HISTORY), HISTORY_SCHEMA)
    folder, table = write_tables(spark, str(tmp_path / "in"), play_history=rows), str(tmp_path / "compacted")
    for run in ("first", "second"):
        main(["compact_history", folder, str(tmp_path / run), "--table", table])
    assert versions.complete_versions(spark, table) == [0, 1]
    assert warehouse.compacted_history(spark, table).count() == len(EDGE_HISTORY) - 2
