"""Erasing the data of listeners who deleted their profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.listeners import without_listeners
from playlog.session import checkpointed, fresh_dir
from playlog.sources import tables, versions

PLAY_TABLES = (tables.PLAY_HISTORY, tables.TIMED_PLAYS, tables.WAREHOUSE_PLAYS, tables.CSV_BATCHES, tables.PLAY_PAGES)


def stored_table(spark: SparkSession, tables_dir: str, store: str, name: str) -> DataFrame:
    """A play table as the last erasure into ``store`` left it, or else as it is in ``tables_dir``."""
    erased = versions.current_path(spark, f"{store.rstrip('/')}/{name}")
    return spark.read.parquet(erased or tables.stored_path(spark, tables_dir, name))


def erase_deleted_listeners(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write every play table without the rows of listeners who have no profile, and count what was removed.

    Each table gets a new version below ``store``, which readers see only once
    it is complete, so a stopped run leaves a table either old or new.  A later
    run on the same ``store`` starts from there and rewrites only tables that
    hold rows to remove.  The profiles are copied too, so every other job can
    run on ``store`` as its folder of tables.  The data is gone for good when the
    older versions and the tables in ``tables_dir`` are deleted.  Without
    ``store`` a new folder is made.
    """
    store = store or fresh_dir(spark, "erased")
    profiles = tables.listeners(spark, tables_dir).select("user_id")
    found = {name: stored_table(spark, tables_dir, store, name) for name in PLAY_TABLES}
    counts = [
        rows.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("removed_rows")).select(
            "user_id", F.lit(name).alias("table_name"), "removed_rows"
        )
        for name, rows in found.items()
    ]
    removed = checkpointed(reduce(DataFrame.unionByName, counts).join(profiles, "user_id", "left_anti"))
    for name, rows in found.items():
        root = f"{store.rstrip('/')}/{name}"
        deleted = removed.where(F.col("table_name") == name).select("user_id")
        if versions.current_path(spark, root) is None or not deleted.isEmpty():
            kept = without_listeners(rows, deleted)
            kept.write.mode("errorifexists").parquet(versions.version_path(root, versions.next_version(spark, root)))
    root = f"{store.rstrip('/')}/{tables.LISTENERS}"
    listeners = spark.read.parquet(tables.stored_path(spark, tables_dir, tables.LISTENERS))
    listeners.write.mode("errorifexists").parquet(versions.version_path(root, versions.next_version(spark, root)))
    return removed


ERASE_DELETED_LISTENERS_SQL = " UNION ALL ".join(
    f"""SELECT user_id, '{name}' AS table_name, count(*) AS removed_rows FROM {name}
WHERE user_id NOT IN (SELECT user_id FROM listeners) GROUP BY user_id"""
    for name in PLAY_TABLES
)
