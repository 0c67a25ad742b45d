"""Jobs over all stored plays: consolidation, erasure, corrections, recaps and the weekly cycle.

All plays, pages and logs here are made up for the tests.
"""

import datetime as dt

import pytest

from fixtures import (
    CSV_SCHEMA, HISTORY_SCHEMA, LISTENERS_SCHEMA, LOADED, PAGES_SCHEMA, WAREHOUSE_SCHEMA, history_rows, item, page_row,
    write_tables,
)
from playlog.plans import charts, consolidate, cycle, enrich, erasure, minutes, recap, report, retention, warehouse
from playlog.sources import play_tables, versions

TIMED_SCHEMA = HISTORY_SCHEMA.replace("played_at", "duration_ms bigint, played_at")
NOON = "2024-02-27T12:00:00Z"
PLAY = ("A", "Ana", NOON)


@pytest.fixture()
def folder(spark, tmp_path):
    """Listener 1 has a profile, listener 2 has none; everything holds the same play but the warehouse."""
    history = history_rows([PLAY, PLAY, ("Bad", "Ana", "junk")]) + history_rows([PLAY], 2)
    pages = [
        page_row(1, 1, LOADED, {"items": [item("2024-02-27T12:00:00.000Z", "A", ["Ana"]), item("2024-02-27T13:00:00Z", "B", ["Bo"])]}),
        page_row(2, 2, LOADED, '{"items": ['),
    ]
    return write_tables(
        spark,
        str(tmp_path / "tables"),
        play_history=spark.createDataFrame(history, HISTORY_SCHEMA),
        timed_plays=spark.createDataFrame([(1, "A", "Ana", 1000, NOON, LOADED)], TIMED_SCHEMA),
        warehouse_plays=spark.createDataFrame([(1, None, None, dt.datetime(2024, 2, 27, 12))], WAREHOUSE_SCHEMA),
        csv_batches=spark.createDataFrame(
            [(1, 1, LOADED, f",SONG_NAME,ARTIST_NAME,PLAYED_AT\n0,A,Ana,{NOON}\n")], CSV_SCHEMA
        ),
        play_pages=spark.createDataFrame(pages, PAGES_SCHEMA),
        listeners=spark.createDataFrame([(1, "One", None, None, None, True, LOADED)], LISTENERS_SCHEMA),
    )


def test_consolidation_names_sources_and_keeps_unreadable_rows(spark, folder, tmp_path):
    log, table = tmp_path / "log.csv", str(tmp_path / "merged")
    log.write_text(f',SONG_NAME,ARTIST_NAME,PLAYED_AT\n0,"From, ""file""",Cy,{NOON}\n')
    found = consolidate.consolidate_history(spark, folder, table, {7: str(log)}).collect()
    assert {(r.user_id, r.song_name, r.sources) for r in found} == {
        (1, "A", "csv_batches,play_history,play_pages,timed_plays"),
        (1, "B", "play_pages"),
        (1, None, "warehouse_plays"),
        (2, "A", "play_history"),
        (7, 'From, "file"', "csv_batches"),
    }
    assert len(found) == 5
    bad = {(r.user_id, r.problem, r.sources) for r in consolidate.unreadable_rows(spark, table).collect()}
    assert bad == {(1, "time: junk", "play_history"), (2, "invalid JSON: page 2", "play_pages")}


def test_erasure_removes_only_deleted_listeners_and_only_once(spark, folder, tmp_path):
    store = str(tmp_path / "kept")
    removed = {tuple(r) for r in erasure.erase_deleted_listeners(spark, folder, store).collect()}
    assert removed == {(2, "play_history", 1), (2, "play_pages", 1)}
    for name in erasure.PLAY_TABLES:
        before = spark.read.parquet(f"{folder}/{name}.parquet").where("user_id <> 2")
        after = erasure.stored_table(spark, folder, store, name)
        assert after.schema == before.schema and sorted(after.collect(), key=str) == sorted(before.collect(), key=str)
    assert erasure.erase_deleted_listeners(spark, folder, store).count() == 0
    # Any job runs on the cleaned tables.
    assert {r.user_id for r in charts.top_weekly_songs(spark, store).collect()} == {1}
    assert report.weekly_report_recipients(spark, store).columns and erasure.erase_deleted_listeners(spark, store).count() == 0
    assert all(versions.complete_versions(spark, f"{store}/{name}") == [0] for name in erasure.PLAY_TABLES)


def test_second_cycle_on_one_store_repeats_the_reports(spark, folder, tmp_path):
    store = str(tmp_path / "history")
    first, second = (cycle.ingest_and_report(spark, folder, store=store).orderBy("user_id").collect() for _ in range(2))
    assert [(r.user_id, r.new_plays) for r in first] == [(1, 1), (2, 0)]
    assert "2. B with 1 listens" in first[0].body
    assert [(r.user_id, r.body, r.new_plays) for r in second] == [(r.user_id, r.body, 0) for r in first]


def test_corrections_list_changed_reports_only(spark, tmp_path):
    sent = dt.date(2024, 2, 26)
    late = dt.datetime(2024, 2, 26, 5)
    rows = history_rows([("A", "Ana", "2024-02-20T00:00:00Z")], 1) + history_rows([("B", "Ana", "2024-02-25T23:59:59Z")], 1, late)
    rows += history_rows([("A", "Ana", "2024-02-20T00:00:00Z")], 2) + history_rows([("A", "Ana", "2024-02-20T00:00:00.0Z")], 2, late)
    rows += history_rows([("A", "Ana", "2024-02-19T00:00:00Z")], 3, late)
    rows += history_rows([("A", "Ana", "2024-02-26T00:00:00Z")], 4, late)  # the next week
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    found = {r.user_id: r for r in report.report_corrections(spark, "unused", sent, history=history).collect()}
    assert set(found) == {1, 3}
    assert "Ana with 1 songs" in found[1].sent_body and "Ana with 2 songs" in found[1].corrected_body
    assert found[3].sent_body is None


def test_recap_breaks_ties_and_counts_runs_within_a_year(spark):
    days = ["2023-12-31", "2024-01-01", "2024-01-02", "2024-01-04", "2024-01-05", "2024-01-06"]
    rows = history_rows([("b" if k % 2 else "a", None, f"{day}T10:00:00Z") for k, day in enumerate(days)])
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    old, new = recap.yearly_recap(spark, "unused", history).orderBy("year").collect()
    assert (old.year, old.plays, old.top_song, old.longest_streak) == (2023, 1, "a", 1)
    assert (new.plays, new.top_artist, new.top_artist_plays, new.top_song, new.top_song_plays) == (5, None, 0, "b", 3)
    assert (new.busiest_day, new.longest_streak) == (dt.date(2024, 1, 1), 3)


def test_typed_load_sets_unreadable_times_aside(spark, tmp_path):
    rows = history_rows([PLAY, PLAY, ("Bad", "Ana", "junk"), ("Bad", "Ana", "")])
    warehouse.load_typed(spark.createDataFrame(rows, HISTORY_SCHEMA), str(tmp_path / "typed"))
    assert spark.read.parquet(str(tmp_path / "typed/readable=true")).count() == 2
    bad = spark.read.parquet(str(tmp_path / "typed/readable=false")).collect()
    assert sorted(r.played_at for r in bad) == ["", "junk"]


def test_erased_listeners_stay_away_from_the_charts(spark, folder, tmp_path):
    store = str(tmp_path / "kept")
    first, second = (sorted(map(tuple, cycle.erase_and_report(spark, folder, store=store).collect())) for _ in range(2))
    assert first == second == [("artists", 1, "Ana", 1), ("artists", 2, "Bo", 1), ("songs", 1, "A", 1), ("songs", 2, "B", 1)]
    # Listener 1 deletes the profile; listener 2 is back with one.
    back = spark.createDataFrame([(2, "Two", None, None, None, True, LOADED)], LISTENERS_SCHEMA)
    later = write_tables(
        spark, str(tmp_path / "later"), listeners=back,
        play_pages=spark.createDataFrame([page_row(3, 2, LOADED, {"items": [item("2024-02-28T12:00:00Z", "C", ["Cy"])]})], PAGES_SCHEMA),
    )
    found = sorted(map(tuple, cycle.erase_and_report(spark, later, store=store).collect()))
    assert found == [("artists", 1, "Cy", 1), ("songs", 1, "C", 1)]
    assert {r.user_id for r in play_tables.history_table(f"{store}/version=1").read(spark).collect()} == {2}


def test_skips_need_a_later_start_before_the_end(spark, tmp_path):
    minute = 60_000
    plays = [("a", 3 * minute, "23:58:00"), ("b", None, "23:59:00"), ("c", 5 * minute, "23:59:00"), ("d", minute, "23:59:30")]
    rows = [(1, song, "Ana", ms, f"2024-02-01T{at}Z", LOADED) for song, ms, at in plays]
    rows += [(1, "e", None, minute, "2024-02-02T00:00:30Z", LOADED), (2, "f", "Bo", minute, "2024-02-01T23:58:30Z", LOADED)]
    tables_dir = write_tables(spark, str(tmp_path), timed_plays=spark.createDataFrame(rows + rows[:1], TIMED_SCHEMA))
    found = {r.song_name: (r.plays, r.skips) for r in minutes.skipped_songs(spark, tables_dir).collect()}
    assert found == {"a": (1, 1), "c": (1, 1), "d": (1, 0), "e": (1, 0), "f": (1, 0)}  # d ends just as e starts


def test_listening_time_ranks_named_artists_first(spark, tmp_path):
    rows = [(1, "x", artist, ms, f"2024-02-05T10:00:0{k}Z", LOADED) for k, (artist, ms) in enumerate([(None, 9), ("b", 5), ("a", 5), ("c", None)])]
    tables_dir = write_tables(spark, str(tmp_path), timed_plays=spark.createDataFrame(rows, TIMED_SCHEMA))
    found = minutes.listening_time_by_artist(spark, tables_dir).collect()
    assert {(r.week_start, r.rank, r.artist_name) for r in found} == {
        (dt.date(2024, 2, day), rank, name) for day in (5, 12) for rank, name in enumerate(["a", "b", "c", None], 1)
    }


def test_retention_counts_listeners_by_their_first_week(spark, tmp_path):
    days = {1: ["2024-01-07", "2024-01-08", "2024-01-22"], 2: ["2024-01-01", "2024-01-07"], 3: ["2024-01-10", "2024-02-09"]}
    rows = [row for user, found in days.items() for row in history_rows([("a", "b", f"{d}T23:59:59Z") for d in found], user)]
    tables_dir = write_tables(spark, str(tmp_path), play_history=spark.createDataFrame(rows + rows, HISTORY_SCHEMA))
    found = {tuple(r) for r in retention.listener_retention(spark, tables_dir).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert found == {(first, 0, 2, 2), (first, 1, 2, 1), (first, 3, 2, 1), (second, 0, 1, 1)}  # 9 February was after the load


def test_details_come_from_the_page_polled_last(spark, tmp_path):
    def track(track_id, **more):
        return {"played_at": "x", "track": {"id": track_id, "name": "A", "artists": [{"name": "Ana"}, {"name": None}]} | more}

    pages = [
        page_row(2, 1, LOADED, {"items": [track("new", album={"name": "Z"}), track("second")]}),
        page_row(1, 1, LOADED, {"items": [track("older", duration_ms=5)]}),
    ]
    tables_dir = write_tables(
        spark, str(tmp_path), play_pages=spark.createDataFrame(pages, PAGES_SCHEMA),
        play_history=spark.createDataFrame(history_rows([PLAY, ("A", None, NOON)]), HISTORY_SCHEMA),
    )
    found = {r.artist_name: tuple(r)[4:] for r in enrich.enrich_history(spark, tables_dir).collect()}
    assert found == {"Ana": ("new", "Z", None, ["Ana", None]), None: (None, None, None, None)}
