"""Shared fragments of the DuckDB reference SQL used to test the jobs.

Each job module keeps the reference query for each job as a constant next to
the job.  The queries read the stored tables registered as views under their
table names.
"""

from __future__ import annotations

import datetime as dt

from playlog.functions.times import ISO_PLAY_TIME


def play_time(text: str = "played_at") -> str:
    """DuckDB expression for the UTC instant of a play-time text (null if it does not parse)."""
    return (
        f"(CASE WHEN regexp_matches({text}, '{ISO_PLAY_TIME}') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )


def ts(moment: dt.datetime | dt.date) -> str:
    """DuckDB timestamp literal."""
    if isinstance(moment, dt.datetime):
        return f"TIMESTAMP '{moment.isoformat(sep=' ')}'"
    return f"TIMESTAMP '{moment.isoformat()} 00:00:00'"


def date(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


# Distinct plays of the whole history, nulls equal.
PLAYS = f"""plays AS (
    SELECT DISTINCT user_id, song_name, artist_name, {play_time()} AS play_time
    FROM play_history)"""


def week_plays(as_of: dt.date, days: int) -> str:
    """CTE ``week`` of distinct plays on or after midnight of ``as_of - days``."""
    cutoff = ts(as_of - dt.timedelta(days=days))
    return f"""{PLAYS},
week AS (SELECT * FROM plays WHERE play_time >= {cutoff})"""
