import datetime as dt

import pytest

from fixtures import EDGE_AS_OF, EDGE_HISTORY, HISTORY_SCHEMA, LISTENERS_SCHEMA, history_rows, write_tables
from playlog.operators import plays as P
from playlog.operators.quality import repeated_keys
from playlog.plans import charts, report
from playlog.plans import history as history_jobs


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge_history"))
    history = spark.createDataFrame(history_rows(EDGE_HISTORY), HISTORY_SCHEMA)
    return write_tables(spark, folder, play_history=history)


@pytest.fixture(scope="module")
def history(spark, edge_dir):
    return spark.read.parquet(f"{edge_dir}/play_history.parquet")


def test_week_holds_seven_distinct_plays(history):
    assert P.trailing_plays(history, EDGE_AS_OF).count() == 7


def test_distinct_rows_keep_text_variants(history):
    assert P.distinct_rows(history).count() == 9


def test_one_repeated_key(history):
    assert repeated_keys(history).count() == 1


def test_song_leaderboard(spark, edge_dir):
    rows = charts.top_weekly_songs(spark, edge_dir, EDGE_AS_OF, k=6).orderBy("rank").collect()
    assert [(r.rank, r.song_name, r.total) for r in rows] == [
        (1, "Home", 2),
        (2, "Edge", 1),
        (3, "Next", 1),
        (4, 'Say "Hi", Zoë', 1),
        (5, "home", 1),
        (6, None, 0),
    ]


def test_artist_leaderboard(spark, edge_dir):
    rows = charts.top_weekly_artists(spark, edge_dir, EDGE_AS_OF).orderBy("rank").collect()
    assert [(r.artist_name, r.total) for r in rows] == [("Bo", 3), ("Ana", 2), ("Cy", 2)]


def test_global_top_cuts_ties_by_name(spark, edge_dir):
    rows = charts.global_top_weekly_songs(spark, edge_dir, EDGE_AS_OF, k=2).orderBy("rank").collect()
    assert [(r.rank, r.song_name) for r in rows] == [(1, "Home"), (2, "Edge")]


def test_report_body(spark, edge_dir):
    (row,) = report.weekly_reports(spark, edge_dir, EDGE_AS_OF, subject="Weekly").collect()
    assert row.subject == "Weekly"
    assert row.body == "\n".join(
        [
            "ARTISTS",
            "1. Bo with 3 songs played",
            "2. Ana with 2 songs played",
            "3. Cy with 2 songs played",
            "",
            "SONGS",
            "1. Home with 2 listens",
            "2. Edge with 1 listens",
            "3. Next with 1 listens",
            '4. Say "Hi", Zoë with 1 listens',
            "5. home with 1 listens",
        ]
    )


def test_null_name_prints_unknown(spark, tmp_path):
    # Only a null-titled play in the week: the song list shows it as unknown.
    rows = history_rows([(None, "Bo", "2024-01-27T10:00:00.000Z")])
    folder = write_tables(spark, str(tmp_path), play_history=spark.createDataFrame(rows, HISTORY_SCHEMA))
    (row,) = report.weekly_reports(spark, folder, EDGE_AS_OF).collect()
    assert row.body.endswith("SONGS\n1. (unknown) with 0 listens")


def test_keyed_equals_separate_runs(spark, tmp_path):
    # Two listeners with the same history get the same leaderboard as one listener alone.
    rows = history_rows(EDGE_HISTORY, user_id=1) + history_rows(EDGE_HISTORY[:5], user_id=2)
    folder = write_tables(spark, str(tmp_path), play_history=spark.createDataFrame(rows, HISTORY_SCHEMA))
    both = charts.top_weekly_songs(spark, folder, EDGE_AS_OF)
    for user, subset in ((1, EDGE_HISTORY), (2, EDGE_HISTORY[:5])):
        alone_dir = write_tables(
            spark, str(tmp_path / f"u{user}"),
            play_history=spark.createDataFrame(history_rows(subset, user_id=user), HISTORY_SCHEMA),
        )
        alone = charts.top_weekly_songs(spark, alone_dir, EDGE_AS_OF)
        assert sorted(both.where(f"user_id = {user}").collect()) == sorted(alone.collect())


def test_unknown_time_zone_reads_as_utc(spark, tmp_path):
    # Made-up profiles: one with a zone name that does not exist.
    rows = history_rows([("A", "x", "2024-01-24T10:20:00Z")], user_id=1) + history_rows(
        [("B", "y", "2024-01-24T10:20:00Z")], user_id=2
    )
    signed = dt.datetime(2023, 1, 1)
    profiles = spark.createDataFrame(
        [(1, None, None, None, "Not/AZone", True, signed), (2, None, None, None, "Asia/Kolkata", True, signed)],
        LISTENERS_SCHEMA,
    )
    folder = write_tables(
        spark, str(tmp_path), play_history=spark.createDataFrame(rows, HISTORY_SCHEMA), listeners=profiles
    )
    got = sorted((r.user_id, r.hour, r.plays) for r in history_jobs.hourly_listening_profile(spark, folder).collect())
    assert got == [(1, 10, 1), (2, 15, 1)]


def test_report_weeks_around_mondays(spark):
    # 2024-02-19 and 2024-02-26 are Mondays; a Monday date belongs to two report weeks.
    days = [dt.date(2024, 2, 19), dt.date(2024, 2, 20), dt.date(2024, 2, 25), dt.date(2024, 2, 26)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", charts.report_weeks(df["d"]).alias("w")).collect()}
    assert got == {
        dt.date(2024, 2, 19): [dt.date(2024, 2, 19), dt.date(2024, 2, 26)],
        dt.date(2024, 2, 20): [dt.date(2024, 2, 26)],
        dt.date(2024, 2, 25): [dt.date(2024, 2, 26)],
        dt.date(2024, 2, 26): [dt.date(2024, 2, 26), dt.date(2024, 3, 4)],
    }
