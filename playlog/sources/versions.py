"""Numbered versions of a result below one folder, each visible only once complete.

Version N is written to ``version=N`` with Spark's own commit protocol, which
creates ``_SUCCESS`` as its last step.  Readers consider only folders that hold
that file, so a write that dies midway is never seen, and publishing a version
is one atomic file creation.  Older versions stay readable until whoever runs
the table deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of the dataset at ``path`` has finished."""
    fs, marker = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def numbered_folders(spark: SparkSession, root: str, name: str = "version") -> list[int]:
    """Numbers N of the folders ``name=N`` below ``root``, complete or not, in ascending order."""
    fs, folder = _file_system(spark, root)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v in numbered_folders(spark, root) if is_complete(spark, version_path(root, v))]


def next_version(spark: SparkSession, root: str) -> int:
    """One above every version ever begun, so that no unfinished folder is touched again."""
    return max(numbered_folders(spark, root), default=-1) + 1


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None before the first."""
    for version in reversed(numbered_folders(spark, root)):
        if is_complete(spark, version_path(root, version)):
            return version_path(root, version)
    return None


def current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version, read with its declared schema (no rows before the first)."""
    path = current_path(spark, root)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)
