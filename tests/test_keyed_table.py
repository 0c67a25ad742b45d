import os

import pytest
from pyspark.sql import functions as F

from playlog.sources.keyed_table import KeyedTable

SCHEMA = "user_id bigint, song_name string, total bigint"


def rows_of(table, spark):
    return sorted((tuple(r) for r in table.read(spark).collect()), key=repr)


def test_updates_after_an_empty_one_and_with_null_keys(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["user_id", "song_name"], SCHEMA)
    assert rows_of(table, spark) == []
    for i, rows in enumerate([[], [(1, "a", 1), (1, None, 0)], [(1, "a", 3), (2, "b", 1)]]):
        table.update(spark.createDataFrame(rows, SCHEMA), i)
    assert rows_of(table, spark) == sorted([(1, "a", 3), (1, None, 0), (2, "b", 1)], key=repr)


def test_merged_updates_never_regress(spark, tmp_path):
    schema = "user_id bigint, hwm bigint"
    table = KeyedTable(str(tmp_path / "marks"), ["user_id"], schema, merge=F.max)
    table.update(spark.createDataFrame([(1, 10), (2, 5)], schema), table.next_version(spark))
    table.update(spark.createDataFrame([(1, 7), (2, 9)], schema), table.next_version(spark))
    assert rows_of(table, spark) == [(1, 10), (2, 9)]


def test_later_generations_hold_the_whole_table(spark, tmp_path):
    schema = "user_id bigint, n bigint"
    table = KeyedTable(str(tmp_path / "t"), ["user_id"], schema, generation=2)
    for version in range(5):
        table.update(spark.createDataFrame([(version, version), (9, version)], schema), version)
        table.update(spark.createDataFrame([(version, version), (9, version)], schema), version)  # repeated batch
    assert rows_of(table, spark) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (9, 4)]
    assert table.next_version(spark) == 5


@pytest.mark.parametrize("unfinished", ["generation=1/base", "generation=0/changes/version=1"])
def test_a_write_that_died_midway_loses_nothing(spark, tmp_path, unfinished):
    # Made-up crash: the folder holds data, but the marker of a finished write is missing.
    schema = "user_id bigint, n bigint"
    table = KeyedTable(str(tmp_path / "t"), ["user_id"], schema, generation=2)
    table.update(spark.createDataFrame([(1, 1), (2, 2)], schema), 0)
    broken = os.path.join(table.path, unfinished)
    spark.createDataFrame([(1, 100)], schema).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert rows_of(table, spark) == [(1, 1), (2, 2)]
    table.update(spark.createDataFrame([(1, 5)], schema), 1)
    table.update(spark.createDataFrame([(3, 3)], schema), 2)
    assert rows_of(table, spark) == [(1, 5), (2, 2), (3, 3)]
