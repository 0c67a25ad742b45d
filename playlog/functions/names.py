"""Name and report-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder printed in report lines for a missing song or artist name.
UNKNOWN_NAME = "(unknown)"

# Report line templates: the artist list and the song list of the weekly report.
ARTIST_LINE = "%d. %s with %d songs played"
SONG_LINE = "%d. %s with %d listens"

# Section headings of the weekly report body.
ARTISTS_HEADING = "ARTISTS"
SONGS_HEADING = "SONGS"


def primary_artist(artists: Column) -> Column:
    """Name of the first listed artist; null for an empty or missing list."""
    return F.get(artists, 0)["name"]


def report_line(template: str, rank: Column, name: Column, total: Column) -> Column:
    """One numbered report line; a null name prints as ``(unknown)``."""
    return F.format_string(template, rank, F.coalesce(name, F.lit(UNKNOWN_NAME)), total)


def artist_line(rank: Column, name: Column, total: Column) -> Column:
    return report_line(ARTIST_LINE, rank, name, total)


def song_line(rank: Column, name: Column, total: Column) -> Column:
    return report_line(SONG_LINE, rank, name, total)
