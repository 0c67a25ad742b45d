"""Completing stored plays with track details from the landed pages.

The stored history keeps only a track's title and first artist.  The pages also
name its id, album, length and all artists, so they make a catalogue of tracks,
with the details as last delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.plays import distinct_plays
from playlog.plans.sql import PLAYS
from playlog.session import fresh_dir
from playlog.sources import tables
from playlog.sources.pages import parse_pages

TRACK_ITEMS = (
    "array<struct<track:struct<id:string,name:string,album:struct<name:string>,duration_ms:bigint,"
    "artists:array<struct<name:string>>>>>"
)
DETAILS = ("track_id", "album", "duration_ms", "all_artists")
CATALOGUE_SCHEMA = (
    "song_name string, artist_name string, track_id string, album string, duration_ms bigint, all_artists array<string>"
)
ENRICHED_SCHEMA = (
    "user_id bigint, song_name string, artist_name string, play_time timestamp, track_id string, album string, "
    "duration_ms bigint, all_artists array<string>"
)


def track_catalogue(raw_pages: DataFrame) -> DataFrame:
    """One row per (song_name, artist_name) with the details of its last delivered item.

    The page polled last counts, then the greater page id, then the item listed
    first.  Tracks without a title or an artist are left out.
    """
    pages = parse_pages(raw_pages.select("page_id", "polled_at", "body"), items_type=TRACK_ITEMS).where("valid_json")
    items = pages.select("page_id", "polled_at", F.posexplode("items").alias("pos", "item"))
    track = F.col("item.track")
    found = items.select(
        track["name"].alias("song_name"),
        F.get(track["artists"], F.lit(0))["name"].alias("artist_name"),
        F.struct("polled_at", "page_id", -F.col("pos")).alias("place"),
        F.struct(
            track["id"].alias("track_id"),
            track["album"]["name"].alias("album"),
            track["duration_ms"].alias("duration_ms"),
            F.transform(track["artists"], lambda a: a["name"]).alias("all_artists"),
        ).alias("details"),
    )
    named = found.where("song_name is not null and artist_name is not null")
    last = named.groupBy("song_name", "artist_name").agg(F.max_by("details", "place").alias("details"))
    return last.select("song_name", "artist_name", "details.*")


def enrich_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every distinct play with the track's id, album, length and artists, null where no page knows it.

    Writes the track catalogue and the completed history as tables below
    ``store``, which must not hold them yet; without it a new folder is made.
    """
    store = (store or fresh_dir(spark, "enriched")).rstrip("/")
    track_catalogue(tables.play_pages(spark, tables_dir)).write.mode("errorifexists").parquet(f"{store}/tracks")
    tracks = spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{store}/tracks")
    plays = distinct_plays(tables.play_history(spark, tables_dir)).where("play_time is not null")
    completed = plays.join(tracks, ["song_name", "artist_name"], "left")
    completed = completed.select("user_id", "song_name", "artist_name", "play_time", *DETAILS)
    completed.write.mode("errorifexists").parquet(f"{store}/plays")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{store}/plays")


_SHAPE = (
    '{"items":[{"track":{"id":"VARCHAR","name":"VARCHAR","album":{"name":"VARCHAR"},"duration_ms":"BIGINT",'
    '"artists":[{"name":"VARCHAR"}]}}]}'
)
ENRICH_HISTORY_SQL = f"""WITH {PLAYS},
pg AS (SELECT page_id, polled_at, json_transform(body, '{_SHAPE}').items AS items FROM play_pages WHERE json_valid(body)),
it AS (SELECT page_id, polled_at, i, items[i].track AS t FROM (SELECT *, generate_subscripts(items, 1) AS i FROM pg)),
tracks AS (SELECT t.name AS song_name, t.artists[1].name AS artist_name, t.id AS track_id, t.album.name AS album,
                  t.duration_ms AS duration_ms, [a.name FOR a IN t.artists] AS all_artists
           FROM it QUALIFY row_number() OVER (PARTITION BY t.name, t.artists[1].name
                                              ORDER BY polled_at DESC, page_id DESC, i) = 1)
SELECT user_id, song_name, artist_name, play_time, track_id, album, duration_ms, all_artists
FROM plays LEFT JOIN tracks USING (song_name, artist_name) WHERE play_time IS NOT NULL"""
