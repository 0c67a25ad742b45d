"""A Parquet result table kept up to date by key.

Every update is written once, as its own small folder of changed rows; nothing
already stored is rewritten, so an update that dies midway loses nothing and
running it again replaces only its own folder.  Reading merges the changes by
key.  Layout below the table's path::

    generation=G/base/bucket=B/       the whole table when generation G began (for G = 0 only if it was given rows)
    generation=G/changes/version=N/   rows of update N, where G = N // GENERATION

A reader needs one base and fewer than GENERATION change folders, however long
the table has been updated, and the whole table is rewritten only once in
GENERATION updates.  Earlier generations are not read again and can be deleted.
Keys are dealt into buckets, so whoever needs a few keys reads only their buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.versions import complete_versions, is_complete, numbered_folders, version_path

# Number of updates between two rewrites of the whole table.
GENERATION = 100


class KeyedTable:
    """The table at ``path`` with one row per ``key``.

    Without ``merge`` the newest row of a key replaces earlier ones; with it,
    all values of every other column are merged by ``merge(column)`` (for
    example ``F.max``), so a late or repeated update cannot regress a value.
    Null key values equal each other.
    """

    def __init__(
        self,
        path: str,
        key: Sequence[str],
        schema: str,
        merge: Callable[[str], Column] | None = None,
        generation: int = GENERATION,
        buckets: int = 1,
    ):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self.merge = merge
        self.generation = generation
        self.buckets = buckets

    def _base(self, generation: int) -> str:
        return f"{self.path}/generation={generation}/base"

    def _changes(self, generation: int) -> str:
        return f"{self.path}/generation={generation}/changes"

    def _bucket(self) -> Column:
        # The hash of a number depends on its type, so keys take the table's own.
        types = dict(part.strip().split(" ", 1) for part in self.schema.split(","))
        return F.pmod(F.hash(*[F.col(k).cast(types[k]) for k in self.key]), F.lit(self.buckets)).alias("bucket")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, self._bucket())

    def _newest_generation(self, spark: SparkSession, before: int | None = None) -> int:
        """The newest generation with a complete base (0 needs none), optionally among those ``before``."""
        for generation in reversed(numbered_folders(spark, self.path, "generation")):
            if (before is None or generation < before) and is_complete(spark, self._base(generation)):
                return generation
        return 0

    def _rows(
        self, spark: SparkSession, generation: int, before: int | None = None, buckets: list[int] | None = None
    ) -> DataFrame:
        changes, stored = self._changes(generation), f"{self.schema}, bucket int"
        paths = [version_path(changes, v) for v in complete_versions(spark, changes) if before is None or v < before]
        rows = spark.createDataFrame([], f"{stored}, version bigint")
        if paths:
            found = spark.read.schema(stored).option("basePath", changes).parquet(*paths)
            rows = found.withColumn("version", F.col("version").cast("bigint"))
        if is_complete(spark, self._base(generation)):
            base = spark.read.schema(stored).parquet(self._base(generation))
            rows = rows.unionByName(base.withColumn("version", F.lit(-1).cast("bigint")))
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        values = [c for c in self.columns if c not in self.key]
        if self.merge is not None:
            merged = rows.groupBy(*self.key).agg(*[self.merge(c).alias(c) for c in values])
        else:
            newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "version").alias("_row"))
            merged = newest.select(*self.key, *[F.col("_row")[c].alias(c) for c in values])
        return merged.select(*self.columns)

    def read(self, spark: SparkSession, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The state of every key after all updates, or after those numbered below ``before``.

        With ``keys``, a table that holds the key columns, only the buckets of
        these keys are read; the result may hold other keys of the same buckets.
        """
        newest = None if before is None else before // self.generation + 1
        wanted = None
        if keys is not None:
            wanted = [r.bucket for r in keys.select(self._bucket()).distinct().collect()]
        return self._rows(spark, self._newest_generation(spark, newest), before, wanted)

    def begin(self, rows: DataFrame) -> None:
        """Store the state that update 0 starts from."""
        self._write_base(rows, 0)

    def has_begun(self, spark: SparkSession) -> bool:
        return bool(numbered_folders(spark, self.path, "generation")) and is_complete(spark, self._base(0))

    def _write_base(self, rows: DataFrame, generation: int) -> None:
        dealt = self._with_bucket(rows).hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(self._base(generation))

    def update(self, rows: DataFrame, version: int) -> None:
        """Store ``rows``, at most one per key, as update number ``version``.

        Updates are numbered in the order they apply; a streaming query passes
        its batch id, so that a repeated micro-batch replaces its own rows.
        """
        spark = rows.sparkSession
        generation = version // self.generation
        if generation > 0 and not is_complete(spark, self._base(generation)):
            self._write_base(self._rows(spark, self._newest_generation(spark, before=generation)), generation)
        # Rebalancing merges the many small partitions of a micro-batch into few files.
        changed = self._with_bucket(rows).hint("rebalance")
        changed.write.mode("overwrite").parquet(version_path(self._changes(generation), version))

    def missing(self, spark: SparkSession, versions: list[int]) -> list[int]:
        """Those of the ``versions`` whose updates are not part of the table."""
        generation = self._newest_generation(spark)
        done = set(complete_versions(spark, self._changes(generation)))
        return [v for v in versions if v >= generation * self.generation and v not in done]

    def next_version(self, spark: SparkSession) -> int:
        """Number of the next update of a table that no streaming query numbers."""
        generations = numbered_folders(spark, self.path, "generation")
        last = [numbered_folders(spark, self._changes(g)) for g in generations[-2:]]
        return max((v for versions in last for v in versions), default=-1) + 1
