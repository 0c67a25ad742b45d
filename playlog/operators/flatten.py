"""Flattening pages into play rows.

Pages arrive newest first.  ``pos`` is an item's 0-based position as
delivered and ``seq = n - 1 - pos`` reverses it, so that ``seq`` runs oldest
first for a newest-first page.  This is position reversal, not a sort by time:
a late play keeps its delivered neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.names import primary_artist
from playlog.functions.times import parse_play_time


def item_times(items: Column) -> Column:
    """Array of parsed item instants (null where the text does not parse)."""
    return F.transform(items, lambda x: parse_play_time(x["played_at"]))


def newest_item_time(items: Column) -> Column:
    """Greatest parseable item instant of a page (null if none parses)."""
    return F.array_max(item_times(items))


def flatten(pages: DataFrame, carry: Sequence[str] = ("user_id", "page_id")) -> DataFrame:
    """One row per item: carried page columns, pos, seq, song_name, artist_name, played_at.

    Pages with an empty item list give no rows.  Only the first listed artist
    counts; a missing title or artist is null rather than an error.
    """
    exploded = pages.select(*carry, F.size("items").alias("_n"), F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        *carry,
        F.col("pos").cast("int").alias("pos"),
        (F.col("_n") - 1 - F.col("pos")).cast("int").alias("seq"),
        F.col("item.track.name").alias("song_name"),
        primary_artist(F.col("item.track.artists")).alias("artist_name"),
        F.col("item.played_at").alias("played_at"),
    )
