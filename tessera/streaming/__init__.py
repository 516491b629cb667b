"""Structured Streaming jobs for incremental page-view counts and video reports."""

from tessera.streaming.page_views import start_page_view_counts
from tessera.streaming.video_latest import start_video_daily_latest

__all__ = ["start_page_view_counts", "start_video_daily_latest"]
