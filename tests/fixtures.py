"""Small hand-written tables with the edge cases of the play model.

All names, times and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

HISTORY_SCHEMA = "user_id bigint, song_name string, artist_name string, played_at string, loaded_at timestamp"
PAGES_SCHEMA = "page_id bigint, user_id bigint, polled_at timestamp, landed_at timestamp, body string"
WAREHOUSE_SCHEMA = "user_id bigint, song_name string, artist_name string, played_at timestamp"
CSV_SCHEMA = "batch_id bigint, user_id bigint, written_at timestamp, body string"
LISTENERS_SCHEMA = (
    "user_id bigint, display_name string, email string, country string, time_zone string, "
    "report_opt_in boolean, signed_up_at timestamp"
)

LOADED = dt.datetime(2024, 2, 2, 0, 0, 0)

# One listener's history around the report week of 2024-01-30 (cut-off 2024-01-23T00:00Z).
EDGE_HISTORY = [
    ("Old", "Ana", "2024-01-22T23:59:59.999Z"),  # just before the cut-off: out
    ("Edge", "Ana", "2024-01-23T00:00:00.000Z"),  # on the cut-off: in
    ("Home", "Ana", "2024-01-24T10:00:00.000Z"),
    ("Home", "Ana", "2024-01-24T10:00:00.000Z"),  # exact repeat
    ("Home", "Ana", "2024-01-24T10:00:00.0Z"),  # same instant, other text
    ("Home", "Bo", "2024-01-25T10:00:00.000Z"),  # same title, other artist
    ("home", "Bo", "2024-01-26T10:00:00.000Z"),  # case matters
    (None, "Bo", "2024-01-27T10:00:00.000Z"),  # null title
    ('Say "Hi", Zoë', "Cy", "2024-01-28T10:00:00.000Z"),  # quoting, non-ASCII
    ("Next", "Cy", "2024-02-01T00:00:00.000Z"),  # after the report date: in
]
EDGE_AS_OF = dt.date(2024, 1, 30)


def item(played_at, name, artists):
    return {"played_at": played_at, "track": {"name": name, "artists": [{"name": a} for a in artists]}}


# A page delivered newest first; the stored history already holds A and C, so B is late.
EDGE_PAGE = {
    "items": [
        item("2024-01-24T10:06:00.000Z", "D", ["Cy", "Ana"]),
        item("2024-01-24T10:06:00.000Z", "D", ["Cy", "Ana"]),
        item("2024-01-24T10:03:00.000Z", "C", ["Bo"]),
        item("2024-01-24T10:01:30.000Z", "B", ["Ana"]),
        item("2024-01-24T10:00:00.000Z", "A", ["Ana"]),
    ]
}
EDGE_STORED = [("A", "Ana", "2024-01-24T10:00:00.000Z"), ("C", "Bo", "2024-01-24T10:03:00.000Z")]


def history_rows(rows, user_id=1, loaded_at=LOADED):
    return [(user_id, s, a, t, loaded_at) for s, a, t in rows]


def page_row(page_id, user_id, polled_at, doc):
    body = doc if isinstance(doc, str) else json.dumps(doc, ensure_ascii=False)
    return (page_id, user_id, polled_at, polled_at + dt.timedelta(minutes=1), body)


def write_tables(spark, folder: str, **tables) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` so that jobs can read them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
