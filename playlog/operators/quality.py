"""Batch validation and quarantine of unreadable input.

Page-level checks work on the parsed ``items`` array of each page with
higher-order functions, so they need no shuffle beyond the page
deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.times import parse_play_time
from playlog.operators.marks import count_bad_times
from playlog.sources.pages import parse_pages

QUARANTINE_COLUMNS = ("page_id", "user_id", "pos", "reason", "played_at")
QUARANTINE_SCHEMA = "page_id bigint, user_id bigint, pos int, reason string, played_at string"


class ValidationError(Exception):
    """A batch failed validation."""


def repeated_texts(items: Column) -> Column:
    """Number of distinct non-null time texts that occur on two or more items."""
    texts = F.filter(F.transform(items, lambda x: x["played_at"]), lambda t: t.isNotNull())
    repeated = F.filter(texts, lambda t: F.size(F.filter(texts, lambda u: u == t)) > 1)
    return F.size(F.array_distinct(repeated))


def page_checks(pages: DataFrame, *carry: str) -> DataFrame:
    """Per page: n_items, repeated_keys, bad_times and the outcome ``valid``, with the columns to ``carry``."""
    n = F.size("items").cast("bigint")
    rep = repeated_texts(F.col("items")).cast("bigint")
    bad = count_bad_times(F.col("items")).cast("bigint")
    return pages.select(
        "page_id",
        "user_id",
        n.alias("n_items"),
        rep.alias("repeated_keys"),
        bad.alias("bad_times"),
        ((n > 0) & (rep == 0) & (bad == 0)).alias("valid"),
        *carry,
    )


def failed_checks() -> Column:
    """The reasons for which a row of :func:`page_checks` with ``valid_json`` is rejected."""
    reasons = {
        "invalid_json": ~F.col("valid_json"),
        "no_items": F.col("n_items") == 0,
        "repeated_times": F.col("repeated_keys") > 0,
        "bad_times": F.col("bad_times") > 0,
    }
    return F.concat_ws(", ", *[F.when(failed, F.lit(name)) for name, failed in reasons.items()])


def not_empty(pages: DataFrame) -> DataFrame:
    """Per valid page: n_rows (items) and ok = n_rows > 0."""
    n = F.size("items").cast("bigint")
    return pages.select("page_id", n.alias("n_rows"), (n > 0).alias("ok"))


def repeated_keys(rows: DataFrame, keys: Sequence[str] = ("user_id", "played_at")) -> DataFrame:
    """Key values that occur on more than one row, with their count ``n``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def require_unique(rows: DataFrame, keys: Sequence[str] = ("user_id", "played_at")) -> None:
    """Raise :class:`ValidationError` when a key repeats."""
    if not repeated_keys(rows, keys).isEmpty():
        raise ValidationError(f"key {tuple(keys)} is not unique")


def require_not_empty(rows: DataFrame) -> bool:
    """False for an empty batch, True otherwise."""
    return not rows.isEmpty()


def validate(batch: DataFrame, keys: Sequence[str] = ("user_id", "played_at")) -> bool:
    """Validate a batch of plays before it is loaded.

    Returns False for an empty batch, raises :class:`ValidationError` when
    the key (listener and time text) repeats or a time is missing, and
    returns True otherwise.  The checks are distributed; only their outcomes
    reach the driver.
    """
    if batch.isEmpty():
        return False
    if not batch.where(F.col("played_at").isNull()).isEmpty():
        raise ValidationError("a play has no time")
    require_unique(batch, keys)
    return True


def quarantine(raw_pages: DataFrame, dedupe_pages: bool = True) -> DataFrame:
    """Unreadable input, one row per bad page or bad item.

    A page whose body is not valid JSON gives reason ``invalid_json`` (pos and
    played_at null); an item of a valid page whose time is null or does not
    parse gives ``bad_time`` with its position and text.  A page delivered
    twice is reported once; a stream passes ``dedupe_pages=False`` and
    deduplicates the (few) quarantine rows instead of every page.
    """
    return quarantine_parsed(parse_pages(raw_pages.select("page_id", "user_id", "body")), dedupe_pages)


def quarantine_parsed(parsed: DataFrame, dedupe_pages: bool = True) -> DataFrame:
    """:func:`quarantine` for pages already parsed by :func:`parse_pages`."""
    parsed = parsed.select("page_id", "user_id", "items", "valid_json")
    if dedupe_pages:
        parsed = parsed.dropDuplicates(["page_id"])
    bad_pages = parsed.where(~F.col("valid_json")).select(
        "page_id",
        "user_id",
        F.lit(None).cast("int").alias("pos"),
        F.lit("invalid_json").alias("reason"),
        F.lit(None).cast("string").alias("played_at"),
    )
    items = parsed.where("valid_json").select(
        "page_id", "user_id", F.posexplode("items").alias("pos", "item")
    )
    bad_items = items.where(parse_play_time(F.col("item.played_at")).isNull()).select(
        "page_id",
        "user_id",
        F.col("pos").cast("int").alias("pos"),
        F.lit("bad_time").alias("reason"),
        F.col("item.played_at").alias("played_at"),
    )
    return bad_pages.unionByName(bad_items)
