"""Run one job and write its result.

    spark-submit --py-files playlog.zip playlog/__main__.py JOB TABLES_DIR OUTPUT [--as-of 2024-02-29]
    python -m playlog JOB TABLES_DIR OUTPUT [--as-of 2024-02-29] [--store PATH]
    python -m playlog weekly_report TABLES_DIR OUTPUT --jdbc-url jdbc:postgresql://host/music --jdbc-table plays

The session comes from the environment (``spark-submit`` settings, or a local
session when run directly).  Jobs that take a report date receive ``--as-of``.
Charts and reports read their plays from a relational table when one is named.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from playlog.catalog import JOBS
from playlog.sources import jdbc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playlog", description="Run one listening-history job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("output", help="where to write the result (must not exist)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date of the weekly jobs (default: today, UTC)")
    parser.add_argument("--store", help="history table that a load extends; loading twice appends nothing new")
    parser.add_argument("--name", help="name of this load; a named load is stored once, however often it is repeated")
    parser.add_argument("--table", help="compacted history table that compact_history replaces with a new version")
    parser.add_argument("--jdbc-url", help="database that holds the play history of charts and reports")
    parser.add_argument("--jdbc-table", help="table of that database with user_id, song_name, artist_name, played_at")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    takes = inspect.signature(JOBS[args.job]).parameters
    if bool(args.jdbc_url) != bool(args.jdbc_table):
        parser.error("--jdbc-url and --jdbc-table go together")
    if args.jdbc_url and "history" not in takes:
        parser.error(f"{args.job} does not read its plays from a relational table")

    spark = SparkSession.builder.appName(f"playlog-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    job = JOBS[args.job]
    given = {"as_of": args.as_of or dt.datetime.now(dt.timezone.utc).date(), "store": args.store, "table": args.table, "name": args.name}
    if args.jdbc_url:
        given["history"] = jdbc.read_table(spark, args.jdbc_url, args.jdbc_table)
    kwargs = {k: v for k, v in given.items() if v is not None and k in takes}
    result = job(spark, args.tables_dir, **kwargs)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
