"""The stored play history as a Parquet table partitioned by ``play_date``.

Rows keep the time text as delivered (``played_at``) next to its parsed
instant (``play_time``) and UTC date (``play_date``).  Storing the typed time
is what lets a date-range read prune partitions and a time bound reach the
Parquet scan; a bound on parsed text reaches neither.

Appends go through Spark's file commit protocol: task output is staged and
only the job commit moves it into place, so a failed append leaves the table
as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.times import parse_play_time, parse_play_time_strict, utc_date
from playlog.session import use_utc

HISTORY_COLUMNS = ("user_id", "song_name", "artist_name", "played_at", "play_time", "play_date")
HISTORY_SCHEMA = (
    "user_id bigint, song_name string, artist_name string, played_at string, play_time timestamp, play_date date"
)


def with_time(df: DataFrame, strict: bool = False, text: str = "played_at") -> DataFrame:
    """Add ``play_time`` and ``play_date`` parsed from the time text."""
    parse = parse_play_time_strict if strict else parse_play_time
    return df.withColumn("play_time", parse(text)).withColumn("play_date", utc_date("play_time"))


def clustered_for_write(df: DataFrame) -> DataFrame:
    """Group rows by ``play_date`` before a partitioned write.

    The ``rebalance`` hint hash-partitions by date and lets adaptive execution
    split a large date over several tasks and merge small ones, so each task
    writes few date folders and no task holds an oversized date -- without
    the sampling pass a range partitioning needs.  Rows are sorted by
    listener within a date for tight row-group statistics.
    """
    return df.hint("rebalance", "play_date").sortWithinPartitions("play_date", "user_id")


def few_files_per_date(df: DataFrame, files: int) -> DataFrame:
    """Deal the rows of a micro-batch so that a partitioned write adds at most ``files`` files to each date.

    Micro-batches run without adaptive execution, so the split of a large
    date is fixed here; pages are dealt by their id.
    """
    return df.repartition("play_date", F.pmod(F.hash("page_id"), F.lit(files)))


def append(df: DataFrame, path: str) -> None:
    """Append rows to the history table at ``path``, partitioned by ``play_date``."""
    clustered_for_write(df).write.mode("append").partitionBy("play_date").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Write a complete history table at a new ``path``, partitioned by ``play_date``."""
    clustered_for_write(df).write.mode("errorifexists").partitionBy("play_date").parquet(path)


def read(
    spark: SparkSession,
    path: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """Read the history table, pruning partitions to an inclusive date range."""
    use_utc(spark)
    df = read_if_written(spark, path)
    if df is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    if from_date is not None:
        df = df.where(F.col("play_date") >= F.lit(from_date))
    if to_date is not None:
        df = df.where(F.col("play_date") <= F.lit(to_date))
    return df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A partitioned write of no rows leaves a folder without any schema.
        if error.getCondition() == "PATH_NOT_FOUND" or "infer schema" in str(error):
            return None
        raise


def read_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote at ``path``; an empty frame of ``schema`` when it wrote no rows.

    A partitioned write of no rows leaves no files, so there is nothing to
    read a schema from.
    """
    found = read_if_written(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return found.select(*names)
