import csv
import datetime as dt
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fixtures import CSV_SCHEMA, PAGES_SCHEMA, item, page_row, write_tables
from playlog.plans import ingest
from playlog.sources import csv_store, tables


def brute_force_logs(batches: pd.DataFrame) -> list[tuple]:
    """Concatenate each listener's chunks and parse the whole file with Python's csv module."""
    out = []
    for user_id, chunks in batches.groupby("user_id"):
        text = "".join(chunks.sort_values(["written_at", "batch_id"])["body"])
        rows = list(csv.reader(io.StringIO(text, newline="")))[1:]
        for ordinal, (row_index, song, artist, played_at) in enumerate(rows):
            def value(v):
                return v if v != "" else None

            out.append((int(user_id), ordinal, int(row_index) if row_index else None,
                        value(song), value(artist), value(played_at)))
    return sorted(out, key=repr)


# Made-up records with every awkward field the log format allows.
AWKWARD = [
    (0, ' lead and trail ', 'Cy', '2024-01-24T10:00:00.000Z'),
    (1, 'comma, inside', 'say "hi"', '2024-01-24T10:01:00.000Z'),
    (2, 'two\nlines', 'crlf\r\nline', '2024-01-24T10:02:00.000Z'),
    (3, None, 'Zoë 🎵 東京', '2024-01-24T10:03:00.000Z'),
    (4, '"', ',', '2024-01-24T10:04:00.000Z'),
]


def test_chunk_round_trip(spark, tmp_path):
    records = spark.createDataFrame(
        [(9, 1, i, s, a, t) for i, s, a, t in AWKWARD],
        "user_id bigint, batch_id bigint, row_index bigint, song_name string, artist_name string, played_at string",
    )
    root = str(tmp_path / "log")
    csv_store.append_chunks(records, root, order="row_index")
    back = csv_store.read_records(spark, root).select("row_index", "song_name", "artist_name", "played_at")
    assert sorted(tuple(r) for r in back.collect()) == sorted(AWKWARD, key=lambda r: r[0])
    # The written text is standard CSV.
    (chunk,) = csv_store.read_chunks(spark, root).collect()
    parsed = list(csv.reader(io.StringIO(chunk.body, newline="")))
    assert [r[1] for r in parsed] == [s if s is not None else "" for _, s, _, _ in AWKWARD]


def test_header_only_log_has_no_mark(spark, tmp_path):
    # Made-up log chunks.
    when = dt.datetime(2024, 1, 1)
    batches = spark.createDataFrame(
        [(1, 5, when, ",SONG_NAME,ARTIST_NAME,PLAYED_AT\r\n"),
         (2, 6, when, ",SONG_NAME,ARTIST_NAME,PLAYED_AT\n0,A,B,2024-01-02T00:00:00.000Z\n")],
        CSV_SCHEMA,
    )
    marks = {r.user_id: r.hwm for r in ingest.log_tail_marks(batches).collect()}
    assert marks == {5: None, 6: dt.datetime(2024, 1, 2)}


def test_very_long_titles_survive_the_log(spark, scratch):
    title = 'a "b", ' * 30_000
    rows = [(1, 1, 0, title, "x", "2024-01-01T00:00:00Z")]
    records = spark.createDataFrame(
        rows, "user_id bigint, batch_id bigint, row_index bigint, song_name string, artist_name string, played_at string"
    )
    csv_store.append_chunks(records, scratch, order="row_index")
    assert csv_store.read_records(spark, scratch).first().song_name == title


def test_new_page_items_reach_the_log_as_one_chunk_per_page(spark, tmp_path):
    # Made-up pages: the second repeats an item of the first, and names hold quotes and line breaks.
    t = dt.datetime(2024, 1, 24, 12)
    first = {"items": [item("2024-01-24T11:00:00Z", 'say "b",\nagain', ["x, y"]), item("2024-01-24T10:00:00Z", "a", [])]}
    second = {"items": [item("2024-01-24T13:00:00Z", "c", ["z"]), item("2024-01-24T11:00:00Z", 'say "b",\nagain', ["x, y"])]}
    pages = [page_row(1, 5, t, first), page_row(2, 5, t + dt.timedelta(hours=2), second), page_row(3, 6, t, first)]
    log = [(1, 5, t - dt.timedelta(days=1), ",SONG_NAME,ARTIST_NAME,PLAYED_AT\n")]
    folder = write_tables(
        spark,
        str(tmp_path),
        play_pages=spark.createDataFrame(pages, PAGES_SCHEMA),
        csv_batches=spark.createDataFrame(log, CSV_SCHEMA),
    )
    got = sorted(tuple(r) for r in ingest.ingest_csv(spark, folder).collect())
    assert got == [
        (5, 1, 0, "a", None, "2024-01-24T10:00:00Z"),
        (5, 1, 1, 'say "b",\nagain', "x, y", "2024-01-24T11:00:00Z"),
        (5, 2, 1, "c", "z", "2024-01-24T13:00:00Z"),
    ]
    records = ingest.csv_log_items(*[tables.read_table(spark, folder, n) for n in ("play_pages", "csv_batches")])
    chunks = csv_store.chunk_bodies(records.withColumn("batch_id", F.col("page_id")), "row_index").collect()
    assert sorted((c.user_id, c.batch_id) for c in chunks) == [(5, 1), (5, 2)]
