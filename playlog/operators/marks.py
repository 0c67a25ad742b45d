"""High-water marks for incremental loads.

The sink is append-only, and a load keeps only plays newer than a *mark*:
the newest play already stored for the listener.  Three variants exist:

* strict -- keep ``play_time > mark``: the newest stored play is not repeated,
  duplicates inside a batch survive, late plays are dropped;
* inclusive -- keep ``play_time >= mark``: the newest stored play is stored again;
* tail -- the mark is the time of the log's *last* record, which need not be
  its newest.

When several pages are loaded at once, each page is compared with the mark as
it stood after the earlier pages: the greater of the stored mark and the
newest item of every earlier page.  That running mark is computed on one row
per page without its items, so the only window per listener runs over narrow
rows whose number is bounded by the poll schedule.

Marks are compared as instants, never as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.functions.times import parse_play_time
from playlog.operators.flatten import newest_item_time


def high_water_mark(plays: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Greatest ``play_time`` per key, as ``hwm``."""
    return plays.groupBy(*keys).agg(F.max("play_time").alias("hwm"))


def passes(play_time: Column, mark: Column, inclusive: bool = False) -> Column:
    """Whether an item with a parseable time is new relative to ``mark``."""
    newer = play_time >= mark if inclusive else play_time > mark
    return play_time.isNotNull() & (mark.isNull() | newer)


def running_marks(
    pages: DataFrame, start_marks: DataFrame, keys: Sequence[str] = ("user_id",), order: str = "polled_at"
) -> DataFrame:
    """Give every distinct page the mark it is compared with.

    ``pages`` holds parsed pages (keys, page_id, items and ``order``); a page_id
    seen twice counts once.  ``start_marks`` holds (keys, hwm).  Pages are
    taken by the time in ``order``, ties by page_id; the mark of a page is the
    greatest of the start mark and the newest parseable item of each earlier
    page.  Adds ``page_max`` and ``mark``.

    The window over a listener's pages sees one narrow row per page; items are
    dealt by page and meet their mark there.
    """
    keys = list(keys)
    newest = newest_item_time(F.col("items")).alias("page_max")
    narrow = pages.select(*keys, "page_id", order, newest).dropDuplicates([*keys, "page_id"])
    earlier = Window.partitionBy(*keys).orderBy(order, "page_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = narrow.withColumn("before", F.max("page_max").over(earlier)).join(start_marks, keys, "left")
    marks = marked.select(*keys, "page_id", "page_max", F.greatest("hwm", "before").alias("mark"))
    return pages.dropDuplicates([*keys, "page_id"]).join(marks, [*keys, "page_id"])


def count_passing(items: Column, mark: Column, inclusive: bool = False) -> Column:
    """Number of a page's items that are new relative to ``mark``."""
    times = F.transform(items, lambda x: parse_play_time(x["played_at"]))
    return F.size(F.filter(times, lambda t: passes(t, mark, inclusive)))


def count_bad_times(items: Column) -> Column:
    """Number of a page's items whose time is null or does not parse."""
    return F.size(F.filter(items, lambda x: parse_play_time(x["played_at"]).isNull()))
