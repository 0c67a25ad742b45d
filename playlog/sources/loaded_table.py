"""A table that grows by loads and remembers what the next load needs to know.

Every load is a numbered folder that counts once its write has finished, so a
load that dies midway is never seen.  Beside the rows lies a small keyed table,
such as each listener's newest play, with one update for each load: the next
load reads that instead of the table.  If a load died between its rows and its
update, the update is made up from the rows of that load alone.  Layout::

    load=N/[play_date=D/]   rows of load N
    _state/                 the keyed table; its update N belongs to load N
    _names/                 name and number of rows of each load

One load runs at a time.  A load may carry a name; repeating it, as after a
crash whose outcome is unknown, stores nothing and returns the rows it stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.history_store import replace
from playlog.sources.keyed_table import KeyedTable
from playlog.sources.versions import is_complete, numbered_folders

NAMES_SCHEMA = "name string, load bigint, rows_loaded bigint"


class LoadedTable:
    """The table at ``path`` with rows of ``schema``.

    ``state`` makes the keyed table for a given path, ``summary`` its rows from
    the rows of one load.  A ``dated`` table is partitioned by ``play_date``.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        state: Callable[[str], KeyedTable],
        summary: Callable[[DataFrame], DataFrame],
        dated: bool = False,
    ):
        self.path, self.schema, self.summary, self.dated = path.rstrip("/"), schema, summary, dated
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self.state = state(f"{self.path}/_state")
        self.names = KeyedTable(f"{self.path}/_names", ["name"], NAMES_SCHEMA)

    def _folder(self, load: int) -> str:
        return f"{self.path}/load={load}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows of all finished loads."""
        begun = numbered_folders(spark, self.path, "load")
        unfinished = [n for n in begun if not is_complete(spark, self._folder(n))]
        if len(begun) == len(unfinished):
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, load int").parquet(self.path)
        return rows.where(~F.col("load").isin(unfinished)).select(*self.columns) if unfinished else rows.select(*self.columns)

    def read_load(self, spark: SparkSession, load: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._folder(load))

    def loads(self, spark: SparkSession) -> DataFrame:
        """Name, number and rows of the finished loads; of loads with equal names the last."""
        finished = [n for n in numbered_folders(spark, self.path, "load") if is_complete(spark, self._folder(n))]
        return self.names.read(spark).where(F.col("load").isin(finished))

    def current_state(self, spark: SparkSession, start: Callable[[], DataFrame]) -> KeyedTable:
        """The keyed table after all finished loads; ``start`` gives its rows before the first one."""
        if not self.state.has_begun(spark):
            self.state.begin(start())
        for load in self.state.missing(spark, numbered_folders(spark, self.path, "load")):
            if is_complete(spark, self._folder(load)):
                self.state.update(self.summary(self.read_load(spark, load)), load)
        return self.state

    def stored_as(self, spark: SparkSession, name: str | None) -> DataFrame | None:
        """The rows that the load called ``name`` stored, or None if there is no such load."""
        found = self.names.read(spark).where(F.col("name") == name).first() if name else None
        done = found is not None and is_complete(spark, self._folder(found["load"]))
        return self.read_load(spark, found["load"]) if done else None

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Store ``rows`` as one load.

        They are read several times, so they should come from a checkpoint.
        :meth:`current_state` must have been called before.
        """
        load = max(numbered_folders(rows.sparkSession, self.path, "load"), default=-1) + 1
        record = [(name or uuid.uuid4().hex, load, rows.count())]
        self.names.update(rows.sparkSession.createDataFrame(record, NAMES_SCHEMA), load)
        stored = rows.select(*self.columns)
        if self.dated:
            replace(stored, self._folder(load))
        else:
            stored.write.mode("errorifexists").parquet(self._folder(load))
        self.state.update(self.summary(rows), load)
