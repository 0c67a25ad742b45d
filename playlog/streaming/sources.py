"""Streaming sources over landed tables.

A stored table is a folder (or a single Parquet file) that grows by new
files.  The stream reads new files as they appear, with the schema declared
up front; ``max_files`` bounds how many files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.session import use_utc
from playlog.sources.tables import SCHEMAS, as_utc_instants, table_path


def file_stream(
    spark: SparkSession, path: str, schema, base_path: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob)."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return as_utc_instants(reader.parquet(path))


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a stored table, whether it is one Parquet file or a folder of files.

    The path is given as a glob that matches only the table, with the tables
    folder as base path, because a file source needs a folder to watch.  The
    schema is the table's declared one, so a stream can start before any file
    has landed.
    """
    path = table_path(tables_dir, name)
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", SCHEMAS[name], base_path=tables_dir, max_files=max_files)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
