"""Jobs over landed pages: reading, flattening, checks and paging cursors.

Pages are parsed once with the declared item schema.  Per-page facts (item
counts, cursors, checks) are computed on the page's item array with
higher-order functions, so they need no shuffle; only "one row per distinct
page_id" results deduplicate, on the parsed (narrow) page rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.functions import times as tf
from playlog.operators import quality
from playlog.operators.flatten import flatten, item_times
from playlog.operators.plays import with_play_time
from playlog.plans import defaults as D
from playlog.plans.report import write_table
from playlog.session import checkpointed, fresh_dir
from playlog.sources import tables
from playlog.sources.pages import distinct_pages, parse_pages, valid_pages

FLAT = ("user_id", "page_id", "seq", "song_name", "artist_name", "played_at")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.play_pages(spark, tables_dir).select("page_id", "user_id", "polled_at", "body")


def _unique_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pages(valid_pages(_pages(spark, tables_dir)))


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page with valid JSON and its items under the declared schema.

    Repeated page rows stay repeated; pages that are not valid JSON go to a
    quarantine table.  Both come from one parse.
    """
    parsed = checkpointed(parse_pages(_pages(spark, tables_dir)))
    quarantine_pages(parsed.where(~F.col("valid_json")).withColumn("reason", F.lit("invalid_json")))
    return parsed.where("valid_json").select("page_id", "user_id", "polled_at", "items")


def quarantine_pages(bad: DataFrame) -> DataFrame:
    """Write rejected pages with their ``reason`` to a new quarantine table, once each, and return it."""
    rows = distinct_pages(bad.select("page_id", "user_id", "reason"))
    return write_table(rows, fresh_dir(bad.sparkSession, "quarantine_pages"))


def flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One play row per item of every valid page row, oldest first by ``seq``."""
    return flatten(valid_pages(_pages(spark, tables_dir))).select(*FLAT)


def union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plays of all pages as one bag: overlaps and redelivered pages are kept."""
    return flatten_plays(spark, tables_dir)


def flatten_dated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items in delivered order (``pos``) with the UTC play date; unparseable times give no row."""
    items = with_play_time(flatten(valid_pages(_pages(spark, tables_dir))))
    dated = items.where(F.col("play_time").isNotNull()).withColumn("play_date", tf.utc_date("play_time"))
    return dated.select(
        "user_id", "page_id", "pos", "song_name", "artist_name", "played_at", "play_date"
    )


def reverse_page_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct page: each item's delivered position and its reversed position ``seq``."""
    return flatten(_unique_pages(spark, tables_dir), carry=("page_id",)).select("page_id", "pos", "seq", "played_at")


def primary_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item of each distinct page: number of listed artists and the first one's name."""
    pages = _unique_pages(spark, tables_dir)
    items = pages.select("page_id", F.posexplode("items").alias("pos", "item"))
    artists = F.col("item.track.artists")
    return items.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.size(artists), F.lit(0)).cast("int").alias("n_artists"),
        F.get(artists, 0)["name"].alias("artist_name"),
    )


def _last_item_time(pages: DataFrame) -> DataFrame:
    return pages.where(F.size("items") > 0).withColumn(
        "_last_time", tf.parse_play_time(F.element_at("items", -1)["played_at"])
    )


def page_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor for the next older request: Unix seconds of each page's last delivered item."""
    pages = _last_item_time(valid_pages(_pages(spark, tables_dir)))
    return distinct_pages(pages.select("page_id", "user_id", tf.epoch_seconds("_last_time").alias("cursor")))


def page_needs_more(spark: SparkSession, tables_dir: str, day: dt.date = D.DAY) -> DataFrame:
    """Whether each page's oldest item still falls on ``day``, so an older page is needed."""
    pages = _last_item_time(valid_pages(_pages(spark, tables_dir)))
    on_day = tf.utc_date("_last_time") == F.lit(day)
    return distinct_pages(pages.select("page_id", "user_id", on_day.alias("needs_more")))


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid page: number of items and whether there is at least one."""
    return distinct_pages(quality.not_empty(valid_pages(_pages(spark, tables_dir))))


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid page: item count, repeated time texts, unreadable times and the outcome.

    Every page that fails a check, or is not valid JSON, goes to a quarantine
    table with the reasons.
    """
    checks = quality.page_checks(parse_pages(_pages(spark, tables_dir)), "valid_json")
    checks = checkpointed(distinct_pages(checks))
    quarantine_pages(checks.where(~F.col("valid_json") | ~F.col("valid")).withColumn("reason", quality.failed_checks()))
    return checks.where("valid_json").drop("valid_json")


def quarantine_bad_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of unreadable pages and items, and return it."""
    bad = quality.quarantine(tables.play_pages(spark, tables_dir))
    return write_table(bad, fresh_dir(spark, "quarantine"))


def lookback_start(spark: SparkSession, tables_dir: str, hours: int = D.LOOKBACK_HOURS) -> DataFrame:
    """The lookback cut-off of every landed poll: its scheduled time minus ``hours``."""
    polls = tables.play_pages(spark, tables_dir).select("page_id", "user_id", "polled_at").dropDuplicates(["page_id"])
    return polls.withColumn("start", tf.lookback_start(F.col("polled_at"), hours))


def plays_for_day(spark: SparkSession, tables_dir: str, day: dt.date = D.DAY) -> DataFrame:
    """One listener-day of plays from all pages that touch it, each play once."""
    timed = with_play_time(flatten(valid_pages(_pages(spark, tables_dir))))
    lo, hi = tf.utc_midnight(day), tf.utc_midnight(day + dt.timedelta(days=1))
    on_day = timed.where((F.col("play_time") >= lo) & (F.col("play_time") < hi))
    return on_day.select("user_id", "song_name", "artist_name", "play_time").distinct()


def poll_gaps(spark: SparkSession, tables_dir: str, full_page: int = D.FULL_PAGE) -> DataFrame:
    """Full pages that do not reach back to the listener's previous page, so plays may be missing.

    Only the times at both ends of a page are shuffled, not its items.  One
    window over a listener's pages (bounded by the poll schedule) pairs each
    page with the previous one.
    """
    times = item_times(F.col("items"))
    spans = valid_pages(_pages(spark, tables_dir)).select(
        "user_id",
        "page_id",
        "polled_at",
        F.size("items").alias("n_items"),
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"),
    )
    spans = distinct_pages(spans.where(F.col("last_time").isNotNull()))
    w = Window.partitionBy("user_id").orderBy("polled_at", "page_id")
    paired = spans.select(
        "*",
        F.lag("page_id").over(w).alias("prev_page_id"),
        F.lag("last_time").over(w).alias("gap_start"),
    )
    gaps = paired.where((F.col("n_items") >= full_page) & (F.col("first_time") > F.col("gap_start")))
    return gaps.select("user_id", "page_id", "prev_page_id", "gap_start", F.col("first_time").alias("gap_end"))


# -- reference SQL -------------------------------------------------------------

# DuckDB shape of the item fields the jobs read from a page body.
PAGE_JSON_SHAPE = '{"items":[{"played_at":"VARCHAR","track":{"name":"VARCHAR","artists":[{"name":"VARCHAR"}]}}]}'


def items_sql(distinct: bool) -> str:
    source = "(SELECT DISTINCT * FROM play_pages)" if distinct else "play_pages"
    return f"""pg AS (
  SELECT page_id, user_id, polled_at,
         coalesce(json_transform(body, '{PAGE_JSON_SHAPE}').items, []) AS items
  FROM {source} WHERE json_valid(body)),
it AS (
  SELECT page_id, user_id, polled_at, len(items) AS n, CAST(i - 1 AS INTEGER) AS pos,
         CAST(len(items) - i AS INTEGER) AS seq,
         items[i].track.name AS song_name, items[i].track.artists[1].name AS artist_name,
         items[i].played_at AS played_at, items[i].track.artists AS artists
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM pg))"""


def timed_items_sql(distinct: bool) -> str:
    from playlog.plans.sql import play_time

    return f"""{items_sql(distinct)},
ti AS (SELECT *, {play_time()} AS play_time FROM it)"""


FLATTEN_PLAYS_SQL = f"WITH {items_sql(False)} SELECT {', '.join(FLAT)} FROM it"
UNION_PAGES_SQL = FLATTEN_PLAYS_SQL
FLATTEN_DATED_PLAYS_SQL = f"""WITH {timed_items_sql(False)}
SELECT user_id, page_id, pos, song_name, artist_name, played_at, CAST(play_time AS DATE) AS play_date
FROM ti WHERE play_time IS NOT NULL"""
REVERSE_PAGE_ORDER_SQL = f"WITH {items_sql(True)} SELECT page_id, pos, seq, played_at FROM it"
PRIMARY_ARTIST_SQL = f"""WITH {items_sql(True)}
SELECT page_id, pos, CAST(coalesce(len(artists), 0) AS INTEGER) AS n_artists, artist_name FROM it"""
CHECK_NOT_EMPTY_SQL = f"""WITH {items_sql(True)}
SELECT page_id, CAST(len(items) AS BIGINT) AS n_rows, len(items) > 0 AS ok FROM pg"""
PAGE_CURSOR_SQL = f"""WITH {timed_items_sql(True)}
SELECT page_id, user_id, CAST(floor(epoch_us(play_time) / 1000000) AS BIGINT) AS cursor FROM ti WHERE pos = n - 1"""
PAGE_NEEDS_MORE_SQL = f"""WITH {timed_items_sql(True)}
SELECT page_id, user_id, CAST(play_time AS DATE) = DATE '{D.DAY.isoformat()}' AS needs_more FROM ti WHERE pos = n - 1"""
VALIDATE_BATCH_SQL = f"""WITH {timed_items_sql(True)},
rep AS (SELECT page_id, count(*) AS repeated_keys FROM
          (SELECT page_id, played_at FROM ti WHERE played_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
        GROUP BY page_id),
bad AS (SELECT page_id, count(*) AS bad_times FROM ti WHERE play_time IS NULL GROUP BY page_id)
SELECT pg.page_id, pg.user_id, CAST(len(items) AS BIGINT) AS n_items,
       coalesce(rep.repeated_keys, 0) AS repeated_keys, coalesce(bad.bad_times, 0) AS bad_times,
       len(items) > 0 AND coalesce(rep.repeated_keys, 0) = 0 AND coalesce(bad.bad_times, 0) = 0 AS valid
FROM pg LEFT JOIN rep ON pg.page_id = rep.page_id LEFT JOIN bad ON pg.page_id = bad.page_id"""
QUARANTINE_BAD_ITEMS_SQL = f"""WITH {timed_items_sql(True)}
SELECT DISTINCT page_id, user_id, CAST(NULL AS INTEGER) AS pos, 'invalid_json' AS reason,
       CAST(NULL AS VARCHAR) AS played_at
FROM play_pages WHERE NOT coalesce(json_valid(body), false)
UNION ALL
SELECT page_id, user_id, pos, 'bad_time', played_at FROM ti WHERE play_time IS NULL"""
LOOKBACK_START_SQL = f"""SELECT DISTINCT page_id, user_id, polled_at,
       polled_at - INTERVAL {D.LOOKBACK_HOURS} HOUR AS start FROM play_pages"""
PLAYS_FOR_DAY_SQL = f"""WITH {timed_items_sql(False)}
SELECT DISTINCT user_id, song_name, artist_name, play_time FROM ti
WHERE CAST(play_time AS DATE) = DATE '{D.DAY.isoformat()}'"""
POLL_GAPS_SQL = f"""WITH {timed_items_sql(True)},
spans AS (SELECT page_id, user_id, polled_at, any_value(n) AS n_items,
                 min(play_time) AS first_time, max(play_time) AS last_time
          FROM ti GROUP BY page_id, user_id, polled_at HAVING max(play_time) IS NOT NULL),
paired AS (SELECT *, lag(page_id) OVER w AS prev_page_id, lag(last_time) OVER w AS gap_start
           FROM spans WINDOW w AS (PARTITION BY user_id ORDER BY polled_at, page_id))
SELECT user_id, page_id, prev_page_id, gap_start, first_time AS gap_end
FROM paired WHERE n_items >= {D.FULL_PAGE} AND first_time > gap_start"""
