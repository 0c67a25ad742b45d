"""Tables that loads extend: repeated loads, crashes, and what a later load has to read.

All plays, pages and logs here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import CSV_SCHEMA, HISTORY_SCHEMA, PAGES_SCHEMA, WAREHOUSE_SCHEMA, history_rows, item, page_row, write_tables
from playlog.plans import ingest, marks
from playlog.sources import history_store, play_tables
from playlog.sources.keyed_table import KeyedTable

DAY = dt.datetime(2024, 2, 1)
HEADER = ",SONG_NAME,ARTIST_NAME,PLAYED_AT\n"


def at(hour):
    return f"2024-02-01T{hour:02}:00:00Z"


def page(page_id, polled, *hours, user_id=1):
    items = [item(at(hour), f"s{hour}", ["Ana"]) for hour in hours]
    return page_row(page_id, user_id, DAY + dt.timedelta(hours=polled), {"items": items})


def pages_of(spark, *rows):
    return spark.createDataFrame(list(rows), PAGES_SCHEMA)


def tables_with(spark, folder, pages):
    """Listener 1 has stored 02:00 everywhere; listener 2 has a log without records."""
    history = spark.createDataFrame(history_rows([("s2", "Ana", at(2))]), HISTORY_SCHEMA)
    log = [(1, 1, DAY, f"{HEADER}0,s2,Ana,{at(2)}\n"), (2, 2, DAY, HEADER)]
    warehouse = [(1, "s2", "Ana", DAY + dt.timedelta(hours=2))]
    return write_tables(
        spark, folder, play_pages=pages, play_history=history, csv_batches=spark.createDataFrame(log, CSV_SCHEMA),
        warehouse_plays=spark.createDataFrame(warehouse, WAREHOUSE_SCHEMA),
    )


def songs(rows):
    return sorted((r.user_id, r.song_name) for r in rows.collect())


def test_typed_table_grows_by_what_the_inclusive_mark_asks_for(spark, tmp_path):
    store = str(tmp_path / "warehouse")
    folder = tables_with(spark, str(tmp_path / "a"), pages_of(spark, page(1, 5, 4, 2, 1)))
    assert songs(ingest.ingest_inclusive(spark, folder, store, name="morning")) == [(1, "s2"), (1, "s4")]
    assert songs(ingest.ingest_inclusive(spark, folder, store, name="morning")) == [(1, "s2"), (1, "s4")]
    table = play_tables.warehouse_table(store)
    assert table.read(spark).count() == 2  # the repeated load stored nothing
    assert songs(ingest.ingest_inclusive(spark, folder, store)) == [(1, "s4")]
    assert songs(table.read(spark)) == [(1, "s2"), (1, "s4"), (1, "s4")]
    assert sorted(r.rows_loaded for r in table.loads(spark).collect()) == [1, 2]


def test_later_loads_need_no_history_and_keep_counts(spark, tmp_path):
    store = str(tmp_path / "history")
    raw = pages_of(spark, page(1, 5, 4, 3, 2))
    history = spark.createDataFrame(history_rows([("s2", "Ana", at(2)), ("x", "Bo", "junk")]), HISTORY_SCHEMA)
    assert ingest.ingest(spark, raw, history, store).count() == 2
    assert ingest.ingest(spark, raw, None, store).count() == 0
    assert songs(ingest.ingest(spark, pages_of(spark, page(2, 8, 7, 4)), None, store)) == [(1, "s7")]
    (mark,) = play_tables.history_table(store).state.read(spark).collect()
    assert (mark.hwm, mark.n_plays) == (DAY + dt.timedelta(hours=7), 5)
    with pytest.raises(ValueError):
        ingest.ingest(spark, raw, None, str(tmp_path / "new"))


def test_refreshing_twice_counts_once(spark, tmp_path):
    folder = tables_with(spark, str(tmp_path / "a"), pages_of(spark, page(1, 5, 4, 3)))
    store = str(tmp_path / "history")
    once, twice = (marks.refresh_listener_marks(spark, folder, store).collect() for _ in range(2))
    assert once == twice and [r.n_plays for r in once] == [3]


def test_marks_of_a_load_that_died_after_its_rows_are_made_up(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "history")
    raw, none = pages_of(spark, page(1, 5, 4, 3)), spark.createDataFrame([], HISTORY_SCHEMA)
    update = KeyedTable.update

    def dies(self, rows, version):
        if self.path.endswith("_state"):
            raise RuntimeError("made-up crash")
        update(self, rows, version)

    monkeypatch.setattr(KeyedTable, "update", dies)
    with pytest.raises(RuntimeError):
        ingest.ingest(spark, raw, none, store)
    monkeypatch.undo()
    assert ingest.ingest(spark, raw, none, store).count() == 0
    (mark,) = play_tables.history_table(store).state.read(spark).collect()
    assert mark.n_plays == 2


def test_a_load_that_died_before_its_end_is_not_seen(spark, tmp_path):
    store = str(tmp_path / "history")
    raw, none = pages_of(spark, page(1, 5, 4, 3)), spark.createDataFrame([], HISTORY_SCHEMA)
    ingest.ingest(spark, raw, none, store, name="first")
    os.remove(os.path.join(store, "load=0", "_SUCCESS"))  # made-up crash before the end of the write
    os.remove(os.path.join(store, "_state/generation=0/changes/version=0/_SUCCESS"))
    assert play_tables.history_table(store).read(spark).count() == 0
    assert ingest.ingest(spark, raw, none, store, name="first").count() == 2
    assert play_tables.history_table(store).read(spark).count() == 2


def test_only_buckets_of_the_wanted_keys_are_read(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["user_id"], "user_id bigint, n bigint", merge=F.max, buckets=8)
    table.begin(spark.range(1000).select(F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("n")))
    table.update(spark.createDataFrame([(5, 2), (6, 2)], "user_id bigint, n bigint"), 0)
    found = table.read(spark, keys=spark.createDataFrame([(5,)], "user_id int"))
    assert found.where("user_id = 5").first().n == 2 and found.count() < 250
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert table.read(spark, before=0).where("user_id = 5").first().n == 1
    assert table.read(spark).count() == 1000


def test_a_damaged_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    assert history_store.read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    assert history_store.read_if_written(spark, str(tmp_path / "damaged")) is None
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|not a Parquet"):
        history_store.read_if_written(spark, str(tmp_path / "damaged"))
