"""Jobs on a few rows whose results can be worked out by hand.

All listeners, plays and pages here are made up for the tests.
"""

import datetime as dt

from fixtures import HISTORY_SCHEMA, LISTENERS_SCHEMA, PAGES_SCHEMA, history_rows, item, page_row, write_tables
from playlog.plans import history, ingest, minutes, pages

NOON = dt.datetime(2024, 2, 10, 12)


def stored(spark, folder, rows, **others):
    return write_tables(spark, str(folder), play_history=spark.createDataFrame(rows, HISTORY_SCHEMA), **others)


def test_late_plays_are_those_behind_newer_stored_ones(spark, tmp_path):
    # Stored up to 10:00. The first page brings 11:00 and the unknown 09:00, the second 10:30 behind 11:00.
    first = {"items": [item("2024-02-10T11:00:00Z", "new", ["a"]), item("2024-02-10T09:00:00Z", "late", [])]}
    second = {"items": [item("2024-02-10T10:30:00Z", "behind", ["a"]), item("2024-02-10T10:00:00.000Z", "known", ["a"]), item("junk", "x", ["a"])]}
    rows = [page_row(1, 1, NOON, first), page_row(2, 1, NOON + dt.timedelta(hours=3), second), page_row(3, 1, NOON + dt.timedelta(hours=6), first)]
    folder = stored(
        spark, tmp_path, history_rows([("known", "a", "2024-02-10T10:00:00Z")]), play_pages=spark.createDataFrame(rows, PAGES_SCHEMA)
    )
    found = {(r.song_name, r.artist_name, r.play_time.hour, r.first_seen) for r in ingest.late_plays(spark, folder).collect()}
    assert found == {("late", None, 9, NOON), ("behind", "a", 10, NOON + dt.timedelta(hours=3))}


def test_a_day_of_plays_from_overlapping_pages(spark, tmp_path):
    at = ["2024-02-10T23:59:59.999Z", "2024-02-11T01:00:00+02:00", "2024-02-11T00:00:00Z", "2024-02-09T23:59:59Z"]
    body = {"items": [item(t, str(k), ["a"]) for k, t in enumerate(at)]}
    rows = [page_row(1, 1, NOON, body), page_row(2, 1, NOON, body), page_row(3, 2, NOON, "{")]
    folder = write_tables(spark, str(tmp_path), play_pages=spark.createDataFrame(rows, PAGES_SCHEMA))
    found = sorted((r.song_name, r.play_time) for r in pages.plays_for_day(spark, folder, dt.date(2024, 2, 10)).collect())
    assert found == [("0", dt.datetime(2024, 2, 10, 23, 59, 59, 999000)), ("1", dt.datetime(2024, 2, 10, 23))]


def test_late_stored_plays_count_from_their_first_row(spark, tmp_path):
    def play(song, text, loaded):
        return history_rows([(song, "a", text)], loaded_at=loaded)

    rows = play("late", "2024-02-10T05:59:58.5Z", NOON) + play("late", "2024-02-10T05:59:58.500Z", NOON + dt.timedelta(days=1))
    rows += play("just in time", "2024-02-10T06:00:00Z", NOON) + play("once in time", "2024-02-10T01:00:00Z", NOON)
    rows += play("once in time", "2024-02-10T01:00:00Z", dt.datetime(2024, 2, 10, 2))
    (late,) = history.late_stored_plays(spark, stored(spark, tmp_path, rows)).collect()
    assert (late.song_name, late.stored_at, late.delay) == ("late", NOON, 6 * 3600 + 1)


def test_stale_listeners_have_a_profile_and_no_recent_play(spark, tmp_path):
    profile = [(k, None, None, None, None, True, NOON) for k in (1, 2, 3)]
    rows = history_rows([("s", "a", "2024-02-25T23:59:59Z")], 1) + history_rows([("s", "a", "2024-02-26T00:00:00Z")], 2)
    rows += history_rows([("s", "a", "2024-01-01T00:00:00Z")], 4)
    folder = stored(spark, tmp_path, rows, listeners=spark.createDataFrame(profile, LISTENERS_SCHEMA))
    found = {(r.user_id, r.idle_days) for r in history.stale_marks(spark, folder, dt.date(2024, 2, 29), 3).collect()}
    assert found == {(1, 4), (3, None)}


def test_titles_collide_only_if_spelled_alike(spark, tmp_path):
    names = [("Home", "a"), ("Home", "b"), ("Home", None), ("home", "c"), ("One", "a"), ("One", None), (None, "a"), (None, "b")]
    rows = history_rows([(s, a, f"2024-02-10T10:00:0{k}Z") for k, (s, a) in enumerate(names)])
    found = [tuple(r) for r in history.song_title_collisions(spark, stored(spark, tmp_path, rows + rows)).collect()]
    assert found == [("Home", 2, 3)]


def test_monday_minutes_count_in_two_weeks(spark, tmp_path):
    # Monday the 5th and Tuesday the 6th; one play is stored with three lengths.
    rows = [(1, "s", "a", ms, "2024-02-05T10:00:00Z", NOON) for ms in (60_000, None, 90_000)]
    rows += [(1, "s", "a", 30_000, "2024-02-06T10:00:00Z", NOON), (2, "s", "a", None, "2024-02-06T10:00:00Z", NOON)]
    schema = HISTORY_SCHEMA.replace("played_at", "duration_ms bigint, played_at")
    folder = write_tables(spark, str(tmp_path), timed_plays=spark.createDataFrame(rows, schema))
    found = {tuple(r) for r in minutes.weekly_listening_minutes(spark, folder).collect()}
    assert found == {(1, dt.date(2024, 2, 5), 1.5), (1, dt.date(2024, 2, 12), 2.0), (2, dt.date(2024, 2, 12), 0.0)}
