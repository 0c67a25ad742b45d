"""Plays: parsing, deduplication and time windows over stored history.

A *play* is a stored row reduced to (listener, song, artist, instant).  The
same play can be stored several times -- overlapping polls, retried writes --
and its instant can be spelled differently (``...:00Z``, ``...:00.000Z``,
``...:00.000+00:00``), so plays are deduplicated on the parsed instant, not
on the text.  Null names are equal to each other for this, as in SQL
``DISTINCT``.

Deduplication hashes on all four columns, so one heavy listener's rows spread
over every task, and the partial aggregate removes repeats before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.columns import with_once
from playlog.functions.times import (
    lookback_start,
    parse_play_time,
    text_may_reach,
    utc_date,
    utc_instant,
    week_cutoff,
    week_start,
)

NAMES = ("song_name", "artist_name")


def with_play_time(df: DataFrame, text: str = "played_at") -> DataFrame:
    """Add ``play_time``, the UTC instant of the time text (null if it does not parse).

    The parse runs once per row even when later filters test ``play_time``.
    """
    return with_once(df, "play_time", parse_play_time(text))


def with_play_date(df: DataFrame) -> DataFrame:
    """Add ``play_date``, the UTC date of ``play_time``."""
    return df.withColumn("play_date", utc_date("play_time"))


def distinct_plays(history: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per distinct (keys, song_name, artist_name, play_time)."""
    return with_play_time(history).select(*keys, *NAMES, "play_time").distinct()


def distinct_rows(history: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per distinct (keys, song_name, artist_name, played_at text)."""
    return history.select(*keys, *NAMES, "played_at").distinct()


def since_text(history: DataFrame, cutoff_day: dt.date) -> DataFrame:
    """Pushable text pre-filter keeping every row that may be at or after ``cutoff_day``."""
    return history.where(text_may_reach("played_at", cutoff_day))


def trailing_rows(history: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Stored rows (repeats kept) with play_time >= midnight UTC of ``as_of - days``.

    No upper bound: plays after ``as_of`` stay, as in the weekly report.
    """
    start = week_start(as_of, days)
    return with_play_time(since_text(history, start)).where(F.col("play_time") >= week_cutoff(as_of, days))


def trailing_plays(
    history: DataFrame, as_of: dt.date, days: int = 7, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Distinct plays of the trailing window (see :func:`trailing_rows`)."""
    return trailing_rows(history, as_of, days).select(*keys, *NAMES, "play_time").distinct()


def recent_rows(history: DataFrame, now: dt.datetime, hours: int = 2) -> DataFrame:
    """Stored rows (repeats kept) with play_time strictly after ``now - hours``; no upper bound."""
    start = lookback_start(utc_instant(now), hours)
    first_day = (now - dt.timedelta(hours=hours)).date()
    return with_play_time(since_text(history, first_day)).where(F.col("play_time") > start)
