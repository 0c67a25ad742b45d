"""The physical plans have the shape the jobs are designed for."""

import datetime as dt
import os

import pytest

from playlog.plans import charts, history, ingest, pages, report, warehouse
from playlog.sources import history_store, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_week_bound_reaches_the_scan(spark, small, capsys):
    plan = plan_of(charts.top_weekly_songs(spark, small), capsys)
    assert "GreaterThanOrEqual(played_at,2024-02-21)" in plan
    assert "ReadSchema: struct<user_id:bigint,song_name:string,artist_name:string,played_at:string>" in plan


def test_per_listener_top_k_limits_before_the_shuffle(spark, small, capsys):
    plan = plan_of(charts.top_weekly_songs(spark, small), capsys)
    assert "WindowGroupLimit" in plan


def test_global_top_k_is_take_ordered(spark, small, capsys):
    plan = plan_of(charts.global_top_weekly_songs(spark, small), capsys)
    assert "TakeOrderedAndProject" in plan


def test_warehouse_week_bound_is_pushed(spark, small, capsys):
    plan = plan_of(charts.top_weekly_songs_labelled(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(played_at), GreaterThanOrEqual(played_at," in plan


def test_date_range_prunes_partitions(spark, small, tmp_path, capsys):
    rows = tables.play_history(spark, small).select("user_id", "song_name", "artist_name", "played_at")
    store = str(tmp_path / "history")
    history_store.replace(history_store.with_time(rows, strict=True), store)
    df = warehouse.scan_history(spark, store, dt.date(2024, 2, 22), dt.date(2024, 2, 29))
    plan = plan_of(df, capsys)
    assert "PartitionFilters: [isnotnull(play_date" in plan
    assert "play_date#" in plan and ">= 2024-02-22" in plan


@pytest.mark.parametrize(
    "job",
    [
        charts.top_weekly_songs,
        report.weekly_reports,
        history.order_newest_first,
        history.hourly_listening_profile,
        ingest.new_plays_strict,
        ingest.ingest_page_audit,
        pages.validate_batch,
        pages.poll_gaps,
    ],
)
def test_no_python_in_the_plan(spark, small, capsys, job):
    plan = plan_of(job(spark, small), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def seq(items):
    return [items.apply(k) for k in range(items.size())]


def walk(node):
    yield node
    for child in seq(node.children()):
        yield from walk(child)


def test_report_lists_share_one_aggregation(spark, small, capsys):
    tree = plan_of(report.weekly_reports(spark, small), capsys).split("\n\n")[0]
    assert tree.count("Expand") == 1
    assert tree.count("Scan parquet") == 1


def test_hourly_profile_aggregates_before_joining_profiles(spark, small, capsys):
    plan = plan_of(history.hourly_listening_profile(spark, small), capsys)
    physical = plan.split("\n\n")[0]
    join_at = min(i for i, line in enumerate(physical.splitlines()) if "Join" in line)
    partial_at = max(i for i, line in enumerate(physical.splitlines()) if "HashAggregate" in line)
    assert partial_at > join_at  # printed below the join, so it runs before it


def test_date_range_bounds_are_optional(spark, small, tmp_path):
    rows = tables.play_history(spark, small).select("user_id", "song_name", "artist_name", "played_at")
    store = str(tmp_path / "history")
    history_store.replace(history_store.with_time(rows, strict=True), store)
    day = dt.date(2024, 2, 1)
    before = warehouse.scan_history(spark, store, to_date=day)
    after = warehouse.scan_history(spark, store, from_date=day + dt.timedelta(days=1))
    everything = warehouse.scan_history(spark, store)
    assert before.count() + after.count() == everything.count() == rows.count()
    assert before.agg({"play_date": "max"}).first()[0] <= day
