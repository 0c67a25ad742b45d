"""Column expressions of the play model."""

from playlog.functions.names import artist_line, primary_artist, song_line
from playlog.functions.times import (
    epoch_seconds,
    lookback_start,
    parse_play_time,
    parse_play_time_strict,
    utc_date,
    week_cutoff,
    week_start,
)

__all__ = [
    "artist_line",
    "epoch_seconds",
    "lookback_start",
    "parse_play_time",
    "parse_play_time_strict",
    "primary_artist",
    "song_line",
    "utc_date",
    "week_cutoff",
    "week_start",
]
