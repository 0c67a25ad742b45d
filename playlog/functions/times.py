"""Time columns of the play model.

Stored plays carry their time as text, normally ``2024-01-24T10:00:00.123Z``.
The accepted grammar is ISO-8601 with seconds, an optional fraction of one to
six digits, and either ``Z`` or an offset ``+hh`` / ``+hh:mm``.  Anything else
(``junk``, an empty string, a missing seconds field) does not parse.

All expressions here are built-in column expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 play time: seconds required, 1-6 fraction digits, Z or +hh[:mm].
ISO_PLAY_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:\d{2})?)$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_play_time(text: Column | str) -> Column:
    """UTC instant of a play-time text, or null when the text does not parse.

    The grammar check comes first, so lenient forms that a plain cast would
    accept (a bare date, a missing seconds field) are rejected.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_PLAY_TIME), t.try_cast("timestamp"))


def parse_play_time_strict(text: Column | str) -> Column:
    """As :func:`parse_play_time`, but a text that does not parse fails the job."""
    t = _col(text)
    return F.coalesce(
        parse_play_time(t),
        F.raise_error(F.concat(F.lit("unparseable play time: "), F.coalesce(t, F.lit("NULL"))))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, rounded down."""
    return F.unix_seconds(_col(ts))


def utc_midnight(day: dt.date) -> Column:
    """Literal instant of midnight UTC starting ``day``."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def utc_instant(moment: dt.datetime) -> Column:
    """Literal instant for a naive datetime read as UTC."""
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def week_start(as_of: dt.date, days: int = 7) -> dt.date:
    """First date of the report window: ``as_of`` minus ``days``."""
    return as_of - dt.timedelta(days=days)


def week_cutoff(as_of: dt.date, days: int = 7) -> Column:
    """Midnight UTC of ``as_of`` minus ``days``: the report window's lower bound."""
    return utc_midnight(week_start(as_of, days))


def lookback_start(now: Column, hours: int = 2) -> Column:
    """``now`` minus ``hours``, for a short-interval catch-up."""
    return now - F.make_dt_interval(hours=F.lit(hours))


def text_may_reach(text: Column | str, day: dt.date) -> Column:
    """Cheap, pushable pre-filter on the raw text for ``instant >= midnight(day)``.

    A valid text starts with its local date, and offsets stay within a day of
    UTC, so every text whose instant is on or after midnight UTC of ``day``
    compares (as a string) at or above the date before ``day``.  The check
    is a plain string comparison, which Parquet can evaluate against row-group
    statistics; the exact comparison on the parsed instant still follows.
    """
    return _col(text) >= F.lit((day - dt.timedelta(days=1)).isoformat())
