import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fixtures import HISTORY_SCHEMA, PAGES_SCHEMA, item
from playlog.operators import plays as P
from playlog.operators.quality import quarantine
from playlog.operators.ranking import play_counts
from playlog.plans import defaults as D
from playlog.plans import history, ingest
from playlog.sources import tables
from playlog.sources.keyed_table import KeyedTable
from playlog.streaming import jobs
from playlog.streaming.sources import file_stream, run_to_end, table_stream


def _split(df, folder: str, parts: int, order: str):
    """Land a table as ``parts`` files in ``order``, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return df.schema


def _stream(spark, folder, schema):
    return file_stream(spark, os.path.join(folder, "part*"), schema, base_path=folder, max_files=1)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_after_mark_stream_equals_batch_across_restarts(spark, small, tmp_path):
    raw = tables.play_pages(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(raw, landing, 6, "landed_at")
    root, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    base = tables.play_history(spark, small)
    # Run twice over the same landing folder: the second run resumes and adds nothing.
    for _ in range(2):
        run_to_end(jobs.start_ingest_after_mark(_stream(spark, landing, schema), base, root, ck))
    streamed = jobs.appended_history(spark, root)
    batch = ingest.new_items(raw.select("page_id", "user_id", "polled_at", "body"), ingest.history_marks(base))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_after_mark_takes_pages_as_they_landed(spark, tmp_path):
    # Made-up pages of one listener; the page polled first lands last.
    def page(page_id, polled, landed, *plays):
        body = json.dumps({"items": [item(f"2024-02-01T{hour:02}:00:00Z", str(hour), ["Ana"]) for hour in plays]})
        return page_id, 1, dt.datetime(2024, 2, 1, polled), dt.datetime(2024, 2, 1, landed), body

    rows = [page(1, 6, 12, 5, 4), page(2, 9, 10, 8, 3), page(3, 12, 13, 11, 5)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    base = spark.createDataFrame([], HISTORY_SCHEMA)
    for name, batches in (("one", [(1, 2, 3)]), ("each", [(2,), (1,), (3,)])):
        step = jobs.AfterMarkBatch(base, str(tmp_path / name))
        for number, ids in enumerate(batches):
            step(pages.where(F.col("page_id").isin(*ids)), number)
        stored = jobs.appended_history(spark, str(tmp_path / name)).collect()
        assert sorted((r.page_id, r.song_name) for r in stored) == [(2, "3"), (2, "8"), (3, "11")], name


def test_after_mark_replayed_batch_is_not_doubled(spark, small, tmp_path):
    raw = tables.play_pages(spark, small).select("page_id", "user_id", "polled_at", "landed_at", "body")
    base = tables.play_history(spark, small)
    step = jobs.AfterMarkBatch(base, str(tmp_path))
    step(raw, 0)
    first = jobs.appended_history(spark, str(tmp_path)).count()
    step(raw, 0)  # a retry of the same micro-batch
    assert jobs.appended_history(spark, str(tmp_path)).count() == first
    step(raw, 1)  # the same pages again in a later batch add nothing
    assert jobs.appended_history(spark, str(tmp_path)).count() == first


def test_stream_ingest_keeps_every_item(spark, small, tmp_path):
    raw = tables.play_pages(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(raw, landing, 4, "landed_at")
    out, ck = str(tmp_path / "history"), str(tmp_path / "ck")
    run_to_end(jobs.start_ingest(_stream(spark, landing, schema), out, ck))
    run_to_end(jobs.start_ingest(_stream(spark, landing, schema), out, ck))
    streamed = spark.read.parquet(out)
    assert streamed.count() == jobs.page_items(raw).count()


def test_batches_add_few_files_to_a_date(spark, small, tmp_path):
    raw = tables.play_pages(spark, small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "history")
    schema = _split(raw.repartition(8), landing, 2, "landed_at")
    run_to_end(jobs.start_ingest(_stream(spark, landing, schema), out, str(tmp_path / "ck"), files=2))
    step = jobs.AfterMarkBatch(spark.createDataFrame([], HISTORY_SCHEMA), str(tmp_path / "sink"))
    step(raw.repartition(8), 0)
    for folder, most in ((out, 2 * 2), (str(tmp_path / "sink/history/batch_id=0"), jobs.FILES_PER_DATE)):
        dates = [d for d in os.listdir(folder) if d.startswith("play_date=")]
        files = [sum(f.endswith(".parquet") for f in os.listdir(os.path.join(folder, d))) for d in dates]
        assert dates and max(files) <= most


def test_hourly_counts_hold_no_state_and_ignore_repeats(spark, small, tmp_path):
    rows = tables.play_history(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(rows.unionByName(rows), landing, 4, "loaded_at")
    table, ck = jobs.hourly_listener_counts(str(tmp_path / "hours")), str(tmp_path / "ck")
    query = jobs.start_hourly_listener_counts(_stream(spark, landing, schema), table, ck)
    run_to_end(query)
    assert all(not progress.stateOperators for progress in query.recentProgress)
    jobs.HourlyBatch(table)(rows, 3)  # a repeated last batch, and then one without news
    jobs.HourlyBatch(table)(rows, 4)
    plays = P.distinct_plays(rows).where("play_time is not null")
    want = plays.groupBy(F.date_trunc("hour", "play_time").alias("window_start"), "user_id").agg(F.count("*").alias("plays"))
    got = table.read(spark)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_listener_marks_survive_restart_and_never_regress(spark, small, tmp_path):
    rows = tables.play_history(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(rows, landing, 5, "loaded_at")
    table, ck = jobs.listener_marks(str(tmp_path / "marks")), str(tmp_path / "ck")
    run_to_end(jobs.start_listener_marks(_stream(spark, landing, schema), table, ck))
    run_to_end(jobs.start_listener_marks(_stream(spark, landing, schema), table, ck))
    got = table.read(spark)
    want = history.high_water_mark(spark, small)
    assert sorted(got.collect()) == sorted(want.collect())


def test_week_counts_ignore_repeats_arriving_later(spark, small, tmp_path):
    rows = tables.play_history(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(rows.unionByName(rows), landing, 4, "loaded_at")
    table, ck = jobs.weekly_song_counts(str(tmp_path / "counts")), str(tmp_path / "ck")
    run_to_end(jobs.start_weekly_song_counts(_stream(spark, landing, schema), D.AS_OF, table, ck))
    got = table.read(spark)
    want = play_counts(P.trailing_plays(rows, D.AS_OF), "song_name", ("user_id",))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_quarantine_stream_reports_each_bad_row_once(spark, small, tmp_path):
    raw = tables.play_pages(spark, small)
    landing = str(tmp_path / "landing")
    schema = _split(raw.unionByName(raw), landing, 3, "landed_at")
    out, ck = str(tmp_path / "q"), str(tmp_path / "ck")
    run_to_end(jobs.start_quarantine(_stream(spark, landing, schema), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == quarantine(raw).count()


def test_after_mark_snapshots_keep_results(spark, small, tmp_path):
    # Snapshot after every batch: the appended rows must not change.
    raw = tables.play_pages(spark, small).select("page_id", "user_id", "polled_at", "landed_at", "body")
    base = tables.play_history(spark, small)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    plain = jobs.AfterMarkBatch(base, str(tmp_path / "plain"))
    snap = jobs.AfterMarkBatch(base, str(tmp_path / "snap"))
    snap.SNAPSHOT_EVERY = 1
    for i, part in enumerate(parts):
        plain(part, i)
        snap(part, i)
    a = jobs.appended_history(spark, str(tmp_path / "plain"))
    b = jobs.appended_history(spark, str(tmp_path / "snap"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


class _FailsAfterHistory(jobs.AfterMarkBatch):
    """A batch step whose first attempt at batch 1 dies after writing its rows, before its marks."""

    failed = False

    def __call__(self, pages, batch_id):
        if batch_id == 1 and not self.failed:
            self.failed = True
            original = jobs.high_water_mark

            def boom(_):
                raise RuntimeError("made-up failure in the middle of a micro-batch")

            jobs.high_water_mark = boom
            try:
                return super().__call__(pages, batch_id)
            finally:
                jobs.high_water_mark = original
        return super().__call__(pages, batch_id)


def test_after_mark_batch_failing_midway_is_retried_cleanly(spark, small, tmp_path):
    raw = tables.play_pages(spark, small).select("page_id", "user_id", "polled_at", "landed_at", "body")
    base = tables.play_history(spark, small)
    first, second = raw.randomSplit([1.0, 1.0], seed=3)
    clean = jobs.AfterMarkBatch(base, str(tmp_path / "clean"))
    clean(first, 0)
    clean(second, 1)
    flaky = _FailsAfterHistory(base, str(tmp_path / "flaky"))
    flaky(first, 0)
    with pytest.raises(RuntimeError):
        flaky(second, 1)
    flaky(second, 1)
    a = jobs.appended_history(spark, str(tmp_path / "clean"))
    b = jobs.appended_history(spark, str(tmp_path / "flaky"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_stream_jobs_on_empty_tables(spark, small, tmp_path):
    # Empty copies of the tables: every stream job finishes and returns no rows.
    folder = str(tmp_path / "empty")
    for name in ("play_history", "play_pages"):
        source = tables.read_table(spark, small, name)
        source.where(F.lit(False)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job in (
        jobs.stream_ingest,
        jobs.stream_ingest_after_mark,
        jobs.stream_weekly_song_counts,
        jobs.stream_hourly_play_counts,
        jobs.stream_listener_marks,
        jobs.stream_page_quarantine,
    ):
        assert job(spark, folder).count() == 0, job.__name__


def test_stream_starts_before_any_page_has_landed(spark, small, tmp_path):
    folder, out, ck = str(tmp_path), str(tmp_path / "history"), str(tmp_path / "ck")
    landing = tables.table_path(folder, "play_pages")
    os.mkdir(landing)
    run_to_end(jobs.start_ingest(table_stream(spark, folder, "play_pages"), out, ck))
    raw = tables.play_pages(spark, small)
    raw.write.mode("append").parquet(landing)
    run_to_end(jobs.start_ingest(table_stream(spark, folder, "play_pages"), out, ck))
    assert spark.read.parquet(out).count() == jobs.page_items(raw).count()


def test_every_changed_key_is_computed_once_per_batch(spark, tmp_path):
    # Made-up rows that land in three files, one per micro-batch.
    landing, schema = str(tmp_path / "landing"), "user_id bigint, n bigint"
    for i in range(3):
        spark.range(50).selectExpr("id AS user_id", f"{i} AS n").coalesce(1).write.parquet(f"{landing}/part{i}")
    computed = spark.sparkContext.accumulator(0)

    def counted(n: int) -> int:
        computed.add(1)
        return n

    totals = _stream(spark, landing, schema).groupBy("user_id").agg(F.count("n").alias("n"))
    totals = totals.select("user_id", F.udf(counted, "bigint")("n").alias("n"))
    table = KeyedTable(str(tmp_path / "table"), ["user_id"], schema)
    run_to_end(jobs._start_updates(totals, table, str(tmp_path / "ck"), jobs._available_now))
    assert computed.value == 150
    assert {r.n for r in table.read(spark).collect()} == {3}
