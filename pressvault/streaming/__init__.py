"""Structured Streaming jobs over feed files as they arrive."""

from pressvault.streaming.alerts import read_alerts, start_category_alerts
from pressvault.streaming.daily_counts import read_daily_counts, start_daily_counts
from pressvault.streaming.ingest import ingest_stream

__all__ = ["ingest_stream", "read_alerts", "read_daily_counts", "start_category_alerts", "start_daily_counts"]
