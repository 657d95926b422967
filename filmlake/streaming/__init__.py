"""Streaming jobs that incrementally update stored tables with exactly-once semantics."""

from filmlake.streaming.films import (
    stream_clean_movies,
    stream_studio_tiers,
    stream_yearly_ratings,
)
from filmlake.streaming.landing import stream_csv_ingest
from filmlake.streaming.ratings import (
    stream_daily_ratings,
    stream_latest_ratings,
    stream_link_ratings,
    stream_platform_gaps,
)

__all__ = [
    "stream_clean_movies",
    "stream_csv_ingest",
    "stream_daily_ratings",
    "stream_latest_ratings",
    "stream_link_ratings",
    "stream_platform_gaps",
    "stream_studio_tiers",
    "stream_yearly_ratings",
]
