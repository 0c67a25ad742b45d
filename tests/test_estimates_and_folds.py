import datetime as dt
import os

import pandas as pd

import compare
from fixtures import CSV_SCHEMA, PAGES_SCHEMA, item, page_row
from playlog.functions.times import parse_play_time
from playlog.plans import approx, ingest


def test_daily_listeners_within_three_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.play_date: r.est_listeners for r in approx.approx_daily_listeners(spark, folder).collect()}
    exact = compare.duck(folder).execute(approx.EXACT_DAILY_LISTENERS_SQL).fetchall()
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.03 * n


def test_activity_quantiles_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plays = sorted(n for _, n in compare.duck(folder).execute(approx.WEEK_PLAYS_PER_LISTENER_SQL).fetchall())
    n = len(plays)
    for row in approx.listener_activity_quantiles(spark, folder).collect():
        ranks = [i for i, v in enumerate(plays, start=1) if v == row.plays]
        assert ranks, row
        target = row.q * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def replay_log(items: pd.DataFrame, mark):
    """Brute-force replay of pages against a CSV log's tail mark, page by page."""
    kept = []
    for _, page in items.sort_values(["polled_at", "page_id", "seq"]).groupby(["polled_at", "page_id"], sort=True):
        new = page if mark is None else page[page["play_time"] > mark]
        kept.extend(new["song_name"])
        if len(new):
            mark = new["play_time"].iloc[-1]
    return kept


def test_csv_fold_follows_the_last_written_record(spark):
    # Made-up pages: the second page is out of order, so its last written record (L)
    # is older than its newest (E), and the third page's F still passes the mark.
    t = dt.datetime(2024, 1, 24, 12)
    p1 = {"items": [item("2024-01-24T10:05:00Z", "C", ["x"]), item("2024-01-24T10:01:00Z", "A", ["x"])]}
    p2 = {"items": [item("2024-01-24T10:06:00Z", "L", ["x"]), item("2024-01-24T10:09:00Z", "E", ["x"])]}
    p3 = {"items": [item("2024-01-24T10:08:00Z", "F", ["x"]), item("2024-01-24T10:02:00Z", "B", ["x"])]}
    raw = spark.createDataFrame(
        [page_row(1, 3, t, p1), page_row(2, 3, t + dt.timedelta(hours=3), p2),
         page_row(3, 3, t + dt.timedelta(hours=6), p3)],
        PAGES_SCHEMA,
    )
    log = spark.createDataFrame(
        [(1, 3, t, ",SONG_NAME,ARTIST_NAME,PLAYED_AT\n0,Z,x,2024-01-24T10:00:00.000Z\n")], CSV_SCHEMA
    )
    got = ingest.csv_log_items(raw, log).orderBy("page_id", "row_index").collect()
    flat = ingest.flatten(ingest.valid_pages(raw), carry=("user_id", "page_id", "polled_at"))
    items = flat.withColumn("play_time", parse_play_time("played_at")).toPandas()
    want = replay_log(items, pd.Timestamp("2024-01-24 10:00:00"))
    assert [r.song_name for r in got] == want
    assert want == ["A", "C", "E", "L", "F"]
