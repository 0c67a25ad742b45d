import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import (
    CSV_SCHEMA,
    EDGE_PAGE,
    EDGE_STORED,
    HISTORY_SCHEMA,
    PAGES_SCHEMA,
    history_rows,
    item,
    page_row,
    write_tables,
)
from playlog.operators.quality import ValidationError, quarantine, validate
from playlog.plans import ingest, pages
from playlog.sources.pages import ITEMS_TYPE, valid_pages

POLL = dt.datetime(2024, 1, 24, 12, 0, 0)


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


@pytest.fixture()
def edge_dir(spark, tmp_path):
    folder = str(tmp_path)
    stored = spark.createDataFrame(history_rows(EDGE_STORED), HISTORY_SCHEMA)
    warehouse = stored.select(
        "user_id", "song_name", "artist_name", F.col("played_at").cast("timestamp").alias("played_at")
    )
    # The CSV log's last record is A, written after C, so the tail mark is older than the newest record.
    log = spark.createDataFrame(
        [(1, 1, POLL, ",SONG_NAME,ARTIST_NAME,PLAYED_AT\n0,C,Bo,2024-01-24T10:03:00.000Z\n1,A,Ana,2024-01-24T10:00:00.000Z\n")],
        CSV_SCHEMA,
    )
    return write_tables(
        spark,
        folder,
        play_history=stored,
        play_pages=_pages_df(spark, [page_row(10, 1, POLL, EDGE_PAGE)]),
        warehouse_plays=warehouse,
        csv_batches=log,
    )


def _names(df, order="seq"):
    return [r.song_name for r in df.orderBy(order).collect()]


def test_flatten_reverses_page_order(spark, edge_dir):
    rows = pages.flatten_plays(spark, edge_dir).orderBy("seq").collect()
    assert [r.song_name for r in rows] == ["A", "B", "C", "D", "D"]
    assert [r.seq for r in rows] == [0, 1, 2, 3, 4]
    assert rows[-1].artist_name == "Cy"


def test_strict_inclusive_and_tail_marks_differ(spark, edge_dir):
    assert _names(ingest.new_plays_strict(spark, edge_dir)) == ["D", "D"]
    assert _names(ingest.new_plays_inclusive(spark, edge_dir)) == ["C", "D", "D"]
    assert _names(ingest.new_plays_after_tail(spark, edge_dir)) == ["B", "C", "D", "D"]


def test_empty_sink_keeps_everything(spark, edge_dir):
    raw = spark.read.parquet(f"{edge_dir}/play_pages.parquet")
    none = spark.createDataFrame([], "user_id bigint, hwm timestamp")
    assert _names(ingest.new_items(raw, none)) == ["A", "B", "C", "D", "D"]


def test_page_cursor(spark, edge_dir):
    (row,) = pages.page_cursor(spark, edge_dir).collect()
    assert row.cursor == 1706090400


def test_ingest_is_idempotent(spark, edge_dir, tmp_path):
    raw = spark.read.parquet(f"{edge_dir}/play_pages.parquet")
    history = spark.read.parquet(f"{edge_dir}/play_history.parquet")
    store = str(tmp_path / "store")
    first = ingest.ingest(spark, raw, history, store)
    assert _names(first) == ["D", "D"]
    again = ingest.ingest(spark, raw, history, store)
    assert again.count() == 0
    assert spark.read.parquet(store).count() == 2


def test_running_mark_across_overlapping_pages(spark, tmp_path):
    # Three overlapping polls; loading them together equals loading them one at a time.
    p1 = {"items": [item("2024-01-24T10:02:00Z", "B", ["x"]), item("2024-01-24T10:00:00Z", "A", ["x"])]}
    p2 = {"items": [item("2024-01-24T10:04:00Z", "C", ["x"]), item("2024-01-24T10:02:00Z", "B", ["x"])]}
    p3 = {"items": [item("2024-01-24T10:06:00Z", "E", ["x"]), item("2024-01-24T10:03:00Z", "L", ["x"]),
                    item("2024-01-24T10:04:00Z", "C", ["x"])]}
    rows = [page_row(1, 7, POLL, p1), page_row(2, 7, POLL + dt.timedelta(hours=3), p2),
            page_row(3, 7, POLL + dt.timedelta(hours=6), p3), page_row(3, 7, POLL + dt.timedelta(hours=6), p3)]
    raw = _pages_df(spark, rows)
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    together = ingest.ingest(spark, raw, empty, str(tmp_path / "together"))
    store = str(tmp_path / "one_by_one")
    for r in rows:
        ingest.ingest(spark, _pages_df(spark, [r]), empty, store)
    one_by_one = spark.read.parquet(store)
    assert sorted(_names(together, ["page_id", "seq"])) == ["A", "B", "C", "E"]
    assert sorted(_names(one_by_one, ["page_id", "seq"])) == ["A", "B", "C", "E"]


def test_degenerate_pages(spark, tmp_path):
    # Made-up pages, including a deliberately truncated body and an unreadable time.
    rows = [
        page_row(1, 1, POLL, {"items": []}),
        page_row(2, 1, POLL, "{broken"),
        page_row(3, 1, POLL, {"items": [item("2024-01-24T10:00:00Z", "S", [])]}),
        page_row(4, 1, POLL, {"items": [item("junk", "T", ["a"]), item("2024-01-24T10:00:00.123456Z", "U", ["b"])]}),
        page_row(5, 1, POLL, {"next": None}),
    ]
    folder = write_tables(spark, str(tmp_path), play_pages=_pages_df(spark, rows))
    checks = {r.page_id: (r.n_rows, r.ok) for r in pages.check_not_empty(spark, folder).collect()}
    assert checks == {1: (0, False), 3: (1, True), 4: (2, True), 5: (0, False)}
    flat = {r.song_name: r.artist_name for r in pages.flatten_plays(spark, folder).collect()}
    assert flat == {"S": None, "T": "a", "U": "b"}
    bad = sorted((r.page_id, r.pos, r.reason, r.played_at) for r in quarantine(_pages_df(spark, rows)).collect())
    assert bad == [(2, None, "invalid_json", None), (4, 0, "bad_time", "junk")]
    outcomes = {r.page_id: r.valid for r in pages.validate_batch(spark, folder).collect()}
    assert outcomes == {1: False, 3: True, 4: False, 5: False}


def test_every_rejected_page_is_set_aside_with_its_reasons(spark, tmp_path, monkeypatch):
    # Made-up pages: truncated, empty, and one with a repeated and an unreadable time.
    twice = item("2024-01-24T10:00:00Z", "S", [])
    rows = [
        page_row(1, 1, POLL, "{broken"), page_row(1, 1, POLL, "{broken"), page_row(2, 1, POLL, {"items": []}),
        page_row(3, 1, POLL, {"items": [twice, twice, item("junk", "T", [])]}), page_row(4, 1, POLL, {"items": [twice]}),
    ]
    folder = write_tables(spark, str(tmp_path), play_pages=_pages_df(spark, rows))
    written = []
    monkeypatch.setattr(pages, "write_table", lambda df, path: written.append({r.page_id: r.reason for r in df.collect()}))
    assert {r.page_id for r in pages.scan_pages(spark, folder).collect()} == {2, 3, 4}
    assert {r.page_id for r in pages.validate_batch(spark, folder).collect()} == {2, 3, 4}
    assert written == [
        {1: "invalid_json"}, {1: "invalid_json", 2: "no_items", 3: "repeated_times, bad_times"},
    ]


def test_scanned_pages_keep_repeats_and_the_declared_shape(spark, edge_dir, tmp_path):
    row = page_row(10, 1, POLL, EDGE_PAGE)
    folder = write_tables(spark, str(tmp_path / "twice"), play_pages=_pages_df(spark, [row, row]))
    found = pages.scan_pages(spark, folder)
    assert found.schema["items"].dataType == ITEMS_TYPE
    assert [[i.track.name for i in r["items"]] for r in found.collect()] == [["D", "D", "C", "B", "A"]] * 2


def test_valid_pages_parse_json_once(spark, capsys):
    raw = _pages_df(spark, [page_row(1, 1, POLL, EDGE_PAGE)])
    valid_pages(raw).where(F.size("items") > 0).explain("extended")
    plan = capsys.readouterr().out
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parse_json") + optimized.count("parseJson") == 1


def test_validate_batch_outcomes(spark):
    schema = "user_id bigint, song_name string, artist_name string, played_at string"
    assert validate(spark.createDataFrame([], schema)) is False
    ok = spark.createDataFrame([(1, "a", "b", "2024-01-24T10:00:00Z"), (2, "a", "b", "2024-01-24T10:00:00Z")], schema)
    assert validate(ok) is True
    with pytest.raises(ValidationError):
        validate(ok.unionByName(ok))


def test_rerun_records_quarantine_once(spark, tmp_path):
    # Made-up pages: one truncated body and one unreadable time.
    rows = [page_row(1, 1, POLL, "{broken"), page_row(2, 1, POLL, {"items": [item("junk", "T", ["a"])]})]
    raw = _pages_df(spark, rows)
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    store, bad = str(tmp_path / "store"), str(tmp_path / "quarantine")
    ingest.ingest(spark, raw, empty, store, bad)
    ingest.ingest(spark, raw, empty, store, bad)
    assert spark.read.parquet(bad).count() == 2


def test_jobs_that_store_nothing_return_empty_tables(spark, tmp_path):
    # Made-up page set with no readable play at all.
    rows = [page_row(1, 1, POLL, "{broken"), page_row(2, 1, POLL, {"items": []})]
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    folder = write_tables(spark, str(tmp_path), play_pages=_pages_df(spark, rows), play_history=history)
    assert ingest.backfill_from_pages(spark, folder).count() == 0
    assert ingest.ingest_plays(spark, folder).count() == 0


def test_validate_rejects_a_missing_time(spark):
    schema = "user_id bigint, song_name string, artist_name string, played_at string"
    with pytest.raises(ValidationError):
        validate(spark.createDataFrame([(1, "a", "b", None)], schema))
