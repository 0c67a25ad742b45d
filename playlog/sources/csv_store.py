"""Appending to the per-listener CSV play logs.

An append adds one headerless chunk per listener and batch: a row with the
text of the chunk's records, quoted as the log format requires (see
:mod:`playlog.sources.csv_log`).  Chunks of all listeners share one Parquet
table, laid out like the stored log chunks, so the number of files follows the
size of an append and not the number of listeners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.times import parse_play_time
from playlog.session import use_utc
from playlog.sources.csv_log import headerless_records, record_line
from playlog.sources.history_store import read_back

CHUNK_SCHEMA = "batch_id bigint, user_id bigint, written_at timestamp, body string"


def chunk_bodies(records: DataFrame, order: str) -> DataFrame:
    """One row (batch_id, user_id, written_at, body, last_time) per chunk, its records in the order of column ``order``.

    ``written_at`` is now unless the records carry it; ``last_time`` is the parsed time of the last record.

    A chunk is gathered whole, as it is one value of the log; batches are as
    large as one append, not as a log.
    """
    line = record_line(*[F.col(c) for c in ("row_index", "song_name", "artist_name", "played_at")])
    written = F.col("written_at") if "written_at" in records.columns else F.current_timestamp()
    record = F.struct(F.col(order).alias("at"), line.alias("line"), F.col("played_at").alias("time"))
    lines = records.select("batch_id", "user_id", written.alias("written_at"), record.alias("record"))
    chunks = lines.groupBy("batch_id", "user_id").agg(
        F.max("written_at").alias("written_at"), F.array_sort(F.collect_list("record")).alias("records")
    )
    body = F.concat(F.array_join(F.col("records.line"), "\n"), F.lit("\n"))
    last = parse_play_time(F.element_at("records.time", -1))
    return chunks.select("batch_id", "user_id", "written_at", body.alias("body"), last.alias("last_time"))


def append_chunks(records: DataFrame, path: str, order: str) -> None:
    """Append ``records`` to the log table at ``path`` as one headerless chunk per (user_id, batch_id).

    ``records`` needs user_id, batch_id, the four log fields and the column
    named by ``order`` that fixes the record order inside a chunk.
    """
    chunk_bodies(records, order).drop("last_time").write.mode("append").parquet(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """All appended chunks: batch_id, user_id, written_at, body."""
    use_utc(spark)
    return read_back(spark, path, CHUNK_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all appended chunks, with user_id and batch_id."""
    return headerless_records(read_chunks(spark, path)).drop("rec_pos", "written_at")
