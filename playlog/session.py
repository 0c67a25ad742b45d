"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every time in the data model is an instant in UTC; dates and hours derived
    from it (``play_date``, report cut-offs) must not depend on where the
    session happens to run.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or stream checkpoints write
    below it.  When a local session names no folder, one is created and
    registered so that ``DataFrame.checkpoint`` works as well; on a cluster a
    folder of one machine would lose data, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="playlog-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`checkpoint_root` for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where two branches of a job read the same intermediate result, or
    where a job writes to a table it also reads.  The copy survives the loss
    of executors, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
