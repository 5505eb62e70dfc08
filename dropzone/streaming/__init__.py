"""Structured Streaming jobs: daily rollups, typed and event loads, windowed telemetry counts, live sessions and checks.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder (so a stopped query resumes where it left off) and writes
through exactly-once sinks.
"""
from dropzone.streaming.loads import event_table, start_feed_stream_load, start_stats_stream_load, typed_table
from dropzone.streaming.rollups import (
    final_mode_share,
    final_zero_ride_share,
    start_mode_share_stream,
    start_zero_ride_share_stream,
)
from dropzone.streaming.sources import export_stream, feed_stream
from dropzone.streaming.windows import start_kills_per_window_stream, window_counts

__all__ = [
    "event_table", "export_stream", "feed_stream", "final_mode_share",
    "final_zero_ride_share",
    "start_feed_stream_load", "start_kills_per_window_stream", "start_mode_share_stream",
    "start_stats_stream_load", "start_zero_ride_share_stream", "typed_table", "window_counts",
]
