"""Listening-history analytics on Spark.

The package turns landed "recently played" pages into a stored play history,
loads only new plays incrementally, and computes weekly leaderboards and
report text from that history -- for one listener or for every listener at
once -- using DataFrame operations that Catalyst can plan and distribute.

Layout:

* ``functions`` -- column expressions (time parsing, names, report lines).
* ``sources``   -- readers and writers: landed pages, history tables, CSV logs, JDBC.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs over the stored tables.
* ``streaming`` -- Structured Streaming versions of the ingest and aggregate jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
