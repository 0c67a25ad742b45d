"""The weekly report: numbered top artists and songs, one text per listener.

The body reads::

    ARTISTS
    1. <artist> with <n> songs played
    ...

    SONGS
    1. <song> with <n> listens
    ...

Lines are joined by a single newline with no indentation and no trailing
newline; lists hold only the rows that exist, and a missing name prints as
``(unknown)``.  Both leaderboards come from one plan over the same week of
plays (one grouping-sets aggregation and one ranking window), and each
listener's lines are gathered in one aggregation; a listener's group holds
at most 2k short lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import times as tf
from playlog.functions.names import ARTISTS_HEADING, SONGS_HEADING, artist_line, song_line
from playlog.operators.plays import NAMES, trailing_rows
from playlog.operators.ranking import top_k
from playlog.plans import charts
from playlog.plans import defaults as D
from playlog.plans.sql import play_time, ts, week_plays
from playlog.session import checkpointed, fresh_dir
from playlog.sources import tables


def week_lines(week: DataFrame, k: int) -> DataFrame:
    """Numbered report lines (user_id, section, rank, line) from a week of plays.

    Both lists come from one aggregation with two grouping sets --
    (listener, artist) and (listener, title) -- and one ranking window over
    (listener, section), so the week's plays are shuffled once for both.
    """
    counts = week.groupingSets(
        [["user_id", "artist_name"], ["user_id", "song_name"]], "user_id", "artist_name", "song_name"
    ).agg(
        F.count("artist_name").alias("_artists"),
        F.count("song_name").alias("_songs"),
        F.grouping("song_name").alias("_artist_set"),
    )
    is_artist = F.col("_artist_set") == 1
    entries = counts.select(
        "user_id",
        F.when(is_artist, F.lit(ARTISTS_HEADING)).otherwise(F.lit(SONGS_HEADING)).alias("section"),
        F.when(is_artist, F.col("artist_name")).otherwise(F.col("song_name")).alias("name"),
        F.when(is_artist, F.col("_artists")).otherwise(F.col("_songs")).alias("total"),
    )
    top = top_k(entries, "name", k, ("user_id", "section"))
    line = F.when(
        F.col("section") == ARTISTS_HEADING, artist_line(F.col("rank"), F.col("name"), F.col("total"))
    ).otherwise(song_line(F.col("rank"), F.col("name"), F.col("total")))
    return top.select("user_id", "section", "rank", line.alias("line"))


def format_report_lines(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """Each listener's numbered weekly report lines, by section and rank."""
    return week_lines(charts.trailing_week(spark, tables_dir, as_of, history=history), k)


def render(lines: DataFrame, subject: str) -> DataFrame:
    """One report per listener: user_id, subject, body."""

    def section(name: str) -> F.Column:
        entries = F.array_sort(F.collect_list(F.when(F.col("section") == name, F.struct("rank", "line"))))
        return F.array_join(F.transform(entries, lambda e: e["line"]), "\n")

    gathered = lines.groupBy("user_id").agg(
        section(ARTISTS_HEADING).alias("_artists"), section(SONGS_HEADING).alias("_songs")
    )
    body = F.concat_ws(
        "\n", F.lit(ARTISTS_HEADING), F.col("_artists"), F.lit(""), F.lit(SONGS_HEADING), F.col("_songs")
    )
    return gathered.select("user_id", F.lit(subject).alias("subject"), body.alias("body"))


def weekly_reports(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = D.AS_OF,
    k: int = D.K,
    subject: str = D.SUBJECT,
    history: DataFrame | None = None,
) -> DataFrame:
    """Report rows (user_id, subject, body) for every listener with week plays; not written."""
    return render(format_report_lines(spark, tables_dir, as_of, k, history), subject)


def report_corrections(
    spark: SparkSession, tables_dir: str, as_of: dt.date = D.SENT_ON, k: int = D.K, history: DataFrame | None = None
) -> DataFrame:
    """Reports sent on ``as_of`` that plays stored since then have made wrong, as sent and as corrected.

    Both texts cover the seven days before ``as_of``; the one that was sent
    knows only plays stored by then, and is null for a listener who had none.
    """
    if history is None:
        history = tables.play_history(spark, tables_dir)
    sent_at = tf.utc_midnight(as_of)
    rows = trailing_rows(history, as_of, D.DAYS).where(F.col("play_time") < sent_at)
    week = rows.groupBy("user_id", *NAMES, "play_time").agg(F.min("loaded_at").alias("loaded_at"))
    week = checkpointed(week.select("*", (F.col("loaded_at") < sent_at).alias("known")))
    sent = render(week_lines(week.where("known"), k), "").select("user_id", F.col("body").alias("sent_body"))
    corrected = render(week_lines(week, k), "").select("user_id", F.col("body").alias("corrected_body"))
    both = corrected.join(sent, "user_id", "left").select("user_id", "sent_body", "corrected_body")
    return both.where(~F.col("sent_body").eqNullSafe(F.col("corrected_body")))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as Parquet and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def weekly_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = D.AS_OF,
    k: int = D.K,
    subject: str = D.SUBJECT,
    history: DataFrame | None = None,
) -> DataFrame:
    """Render every listener's weekly report and write it to a new report table."""
    reports = weekly_reports(spark, tables_dir, as_of, k, subject, history)
    return write_table(reports, fresh_dir(spark, "weekly_report"))


def address(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Outbox rows for listeners who opted in and have an address."""
    recipients = profiles.where(F.col("report_opt_in") & F.col("email").isNotNull()).select(
        "user_id", F.col("email").alias("to_address"), "display_name"
    )
    joined = reports.join(recipients, "user_id", "inner")
    return joined.select("user_id", "to_address", "display_name", "subject", "body")


def skipped_reports(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reports that get no outbox row, with the reason: no_profile, opted_out or no_address."""
    known = profiles.select("user_id", F.lit(True).alias("_profile"), "report_opt_in", "email")
    joined = reports.select("user_id").join(known, "user_id", "left")
    reason = (
        F.when(F.col("_profile").isNull(), F.lit("no_profile"))
        .when(~F.col("report_opt_in"), F.lit("opted_out"))
        .when(F.col("email").isNull(), F.lit("no_address"))
    )
    return joined.select("user_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def report_delivery_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Listeners with a weekly report but no outbox row, and why."""
    reports = weekly_reports(spark, tables_dir, as_of)
    return skipped_reports(reports, tables.listeners(spark, tables_dir))


def weekly_report_recipients(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = D.AS_OF,
    k: int = D.K,
    subject: str = D.SUBJECT,
    history: DataFrame | None = None,
) -> DataFrame:
    """Address each weekly report and write one outbox row per report."""
    reports = weekly_reports(spark, tables_dir, as_of, k, subject, history)
    outbox = address(reports, tables.listeners(spark, tables_dir))
    return write_table(outbox, fresh_dir(spark, "report_outbox"))


def _lists_sql(week: str) -> str:
    """Report lines (user_id, section, rank, line) of the CTE ``week`` that ``week`` defines."""
    return f"""WITH {week},
ac AS (SELECT user_id, artist_name, count(artist_name) AS total FROM week GROUP BY ALL),
sc AS (SELECT user_id, song_name, count(song_name) AS total FROM week GROUP BY ALL),
ar AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, artist_name ASC NULLS LAST) AS rank
       FROM ac),
sr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, song_name ASC NULLS LAST) AS rank
       FROM sc),
lines AS (
  SELECT user_id, 'ARTISTS' AS section, CAST(rank AS INTEGER) AS rank,
         format('{{}}. {{}} with {{}} songs played', rank, coalesce(artist_name, '(unknown)'), total) AS line
  FROM ar WHERE rank <= {D.K}
  UNION ALL
  SELECT user_id, 'SONGS', CAST(rank AS INTEGER),
         format('{{}}. {{}} with {{}} listens', rank, coalesce(song_name, '(unknown)'), total)
  FROM sr WHERE rank <= {D.K})"""


def report_sql(week: str) -> str:
    """Reports (user_id, subject, body) of the CTE ``week`` that ``week`` defines."""
    return f"""{_lists_sql(week)},
bodies AS (
  SELECT user_id,
         string_agg(line, chr(10) ORDER BY rank) FILTER (WHERE section = 'ARTISTS') AS a,
         string_agg(line, chr(10) ORDER BY rank) FILTER (WHERE section = 'SONGS') AS s
  FROM lines GROUP BY user_id)
SELECT user_id, '{D.SUBJECT}' AS subject,
       'ARTISTS' || chr(10) || a || chr(10) || chr(10) || 'SONGS' || chr(10) || s AS body
FROM bodies"""


FORMAT_REPORT_LINES_SQL = f"{_lists_sql(week_plays(D.AS_OF, D.DAYS))} SELECT user_id, section, rank, line FROM lines"
WEEKLY_REPORT_SQL = report_sql(week_plays(D.AS_OF, D.DAYS))

WEEKLY_REPORT_RECIPIENTS_SQL = f"""WITH reports AS ({WEEKLY_REPORT_SQL})
SELECT r.user_id, l.email AS to_address, l.display_name, r.subject, r.body
FROM reports r JOIN listeners l ON r.user_id = l.user_id
WHERE l.report_opt_in AND l.email IS NOT NULL"""

REPORT_DELIVERY_AUDIT_SQL = f"""WITH {week_plays(D.AS_OF, D.DAYS)}
SELECT DISTINCT w.user_id,
       CASE WHEN l.user_id IS NULL THEN 'no_profile'
            WHEN NOT l.report_opt_in THEN 'opted_out'
            ELSE 'no_address' END AS reason
FROM week w LEFT JOIN listeners l ON w.user_id = l.user_id
WHERE l.user_id IS NULL OR NOT l.report_opt_in OR l.email IS NULL"""


def _week_before_sql(as_of: dt.date, stored: str = "true") -> str:
    """CTE ``week``: distinct plays of the days before ``as_of``, from the stored rows that meet a condition."""
    return f"""week AS (SELECT DISTINCT user_id, song_name, artist_name, {play_time()} AS play_time FROM play_history
WHERE {play_time()} >= {ts(as_of - dt.timedelta(days=D.DAYS))} AND {play_time()} < {ts(as_of)} AND {stored})"""


REPORT_CORRECTIONS_SQL = f"""
SELECT c.user_id, s.body AS sent_body, c.body AS corrected_body
FROM ({report_sql(_week_before_sql(D.SENT_ON))}) c
LEFT JOIN ({report_sql(_week_before_sql(D.SENT_ON, f"loaded_at < {ts(D.SENT_ON)}"))}) s USING (user_id)
WHERE s.body IS DISTINCT FROM c.body"""
