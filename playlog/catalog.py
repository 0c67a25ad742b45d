"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlog.plans import (
    approx, charts, consolidate, cycle, enrich, erasure, history, ingest, logs, marks, minutes, pages, recap, report,
    retention, taste, warehouse,
)
from playlog.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    # history
    "distinct_plays": history.distinct_plays,
    "distinct_rows": history.distinct_rows,
    "check_unique_key": history.check_unique_key,
    "time_variant_duplicates": history.time_variant_duplicates,
    "count_by_song": history.count_by_song,
    "count_by_artist": history.count_by_artist,
    "rank_top_k": history.rank_top_k,
    "top_k": history.top_k,
    "daily_play_counts": history.daily_play_counts,
    "song_title_collisions": history.song_title_collisions,
    "hourly_listening_profile": history.hourly_listening_profile,
    "listening_sessions": history.listening_sessions,
    "filter_lookback": history.filter_lookback,
    "filter_trailing_days": history.filter_trailing_days,
    "order_newest_first": history.order_newest_first,
    "listener_week_summary": history.listener_week_summary,
    "high_water_mark": history.high_water_mark,
    "stale_marks": history.stale_marks,
    "future_dated_plays": history.future_dated_plays,
    "late_stored_plays": history.late_stored_plays,
    "parse_play_time": history.parse_play_time,
    "epoch_seconds": history.epoch_seconds_of_plays,
    "play_date": history.play_date_of_plays,
    "week_start": history.week_start_by_date,
    # charts and report
    "top_weekly_songs": charts.top_weekly_songs,
    "top_weekly_artists": charts.top_weekly_artists,
    "global_top_weekly_songs": charts.global_top_weekly_songs,
    "global_top_weekly_artists": charts.global_top_weekly_artists,
    "label_leaderboard": charts.label_leaderboard,
    "top_weekly_songs_labelled": charts.top_weekly_songs_labelled,
    "top_weekly_artists_labelled": charts.top_weekly_artists_labelled,
    "weekly_charts_every_week": charts.weekly_charts_every_week,
    "weekly_artist_charts_every_week": charts.weekly_artist_charts_every_week,
    "listener_new_artists": charts.listener_new_artists,
    "weekly_listening_minutes": minutes.weekly_listening_minutes,
    "listening_time_by_artist": minutes.listening_time_by_artist,
    "skipped_songs": minutes.skipped_songs,
    "listener_retention": retention.listener_retention,
    "artist_co_listening_top": taste.artist_co_listening_top,
    "recommend_artists": taste.recommend_artists,
    "listener_taste_clusters": taste.listener_taste_clusters,
    "format_report_lines": report.format_report_lines,
    "weekly_report": report.weekly_report,
    "weekly_report_recipients": report.weekly_report_recipients,
    "report_delivery_audit": report.report_delivery_audit,
    "report_corrections": report.report_corrections,
    "ingest_and_report": cycle.ingest_and_report,
    "erase_and_report": cycle.erase_and_report,
    "yearly_recap": recap.yearly_recap,
    # pages
    "scan_pages": pages.scan_pages,
    "flatten_plays": pages.flatten_plays,
    "union_pages": pages.union_pages,
    "flatten_dated_plays": pages.flatten_dated_plays,
    "reverse_page_order": pages.reverse_page_order,
    "primary_artist": pages.primary_artist,
    "page_cursor": pages.page_cursor,
    "page_needs_more": pages.page_needs_more,
    "check_not_empty": pages.check_not_empty,
    "validate_batch": pages.validate_batch,
    "quarantine_bad_items": pages.quarantine_bad_items,
    "lookback_start": pages.lookback_start,
    "plays_for_day": pages.plays_for_day,
    "poll_gaps": pages.poll_gaps,
    # loads
    "new_plays_strict": ingest.new_plays_strict,
    "new_plays_inclusive": ingest.new_plays_inclusive,
    "new_plays_after_tail": ingest.new_plays_after_tail,
    "ingest_plays": ingest.ingest_plays,
    "ingest_page_audit": ingest.ingest_page_audit,
    "backfill_from_pages": ingest.backfill_from_pages,
    "late_plays": ingest.late_plays,
    "ingest_inclusive": ingest.ingest_inclusive,
    "ingest_csv": ingest.ingest_csv,
    "append_history": warehouse.append_history,
    "bulk_load": ingest.bulk_load,
    "refresh_listener_marks": marks.refresh_listener_marks,
    # logs and typed copies
    "scan_csv": logs.scan_csv,
    "last_row": logs.last_row,
    "repeated_csv_chunks": logs.repeated_csv_chunks,
    "reconcile_history_csv": logs.reconcile_history_csv,
    "append_csv": logs.append_csv,
    "reconcile_history_warehouse": warehouse.reconcile_history_warehouse,
    "load_warehouse_from_history": warehouse.load_warehouse_from_history,
    "compact_history": warehouse.compact_history,
    "enrich_history": enrich.enrich_history,
    "consolidate_history": consolidate.consolidate_history,
    "erase_deleted_listeners": erasure.erase_deleted_listeners,
    # estimates
    "approx_global_top_songs": approx.approx_global_top_songs,
    "approx_song_reach": approx.approx_song_reach,
    "approx_daily_listeners": approx.approx_daily_listeners,
    "listener_activity_quantiles": approx.listener_activity_quantiles,
    # streams, run over what has landed
    "stream_ingest": streams.stream_ingest,
    "stream_ingest_after_mark": streams.stream_ingest_after_mark,
    "stream_weekly_song_counts": streams.stream_weekly_song_counts,
    "stream_hourly_play_counts": streams.stream_hourly_play_counts,
    "stream_listener_marks": streams.stream_listener_marks,
    "stream_page_quarantine": streams.stream_page_quarantine,
}
