import inspect

from pyspark.sql import functions as F

from playlog.__main__ import main
from playlog.catalog import JOBS
from playlog.sources import tables


def test_every_job_takes_session_and_tables_dir():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_command_line_writes_a_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    main(["top_weekly_artists", sf_small, out, "--as-of", "2024-02-26"])
    result = spark.read.parquet(out)
    assert result.columns == ["user_id", "rank", "artist_name", "total"]
    assert result.count() > 0


def test_every_job_runs_on_empty_tables(spark, sf_small, tmp_path):
    # Empty copies of the stored tables: no job fails and none returns a row, but for the count of a bulk load.
    folder = str(tmp_path / "empty")
    for name in tables.ALL_TABLES:
        tables.read_table(spark, sf_small, name).where(F.lit(False)).write.parquet(tables.table_path(folder, name))
    for name, job in JOBS.items():
        if name == "bulk_load":
            assert job(spark, folder).first().rows_loaded == 0
        else:
            assert job(spark, folder).count() == 0, name


def test_appends_and_bulk_loads_extend_the_named_table(spark, sf_small, tmp_path):
    for name, table in (("append_history", tables.play_history), ("bulk_load", tables.warehouse_plays)):
        store, n = str(tmp_path / name), table(spark, sf_small).count()
        for run in (1, 2):
            main([name, sf_small, str(tmp_path / f"{name}-{run}"), "--store", store])
            assert spark.read.parquet(store).count() == run * n


def test_loading_twice_into_one_store_appends_nothing(spark, sf_small, tmp_path):
    store, counts = str(tmp_path / "history"), []
    for run in ("first", "second"):
        main(["ingest_plays", sf_small, str(tmp_path / run), "--store", store])
        counts.append(spark.read.parquet(str(tmp_path / run)).count())
    assert counts[0] > 0 and counts[1] == 0
