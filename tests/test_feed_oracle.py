"""Feed and minute-table jobs agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from roadspeed.plans import feed, feed_sql

FEED_JOBS = [
    "read_speed_messages",
    "to_speed_readings",
    "stamp_event_time",
    "quarantine_bad_messages",
    "message_error_counts",
    "dedup_redelivered_messages",
    "partition_offset_gaps",
    "arrival_lateness_stats",
    "publish_speed_messages",
    "window_speed_totals",
    "minute_last_window",
    "minute_speed_summary",
    "exact_minute_totals",
    "late_reading_impact",
    "backfill_minute_stats",
    "daily_monitor_activity",
    "hourly_speed_profile",
    "congestion_episodes",
    "silent_monitor_gaps",
    "monitor_minute_coverage",
    "top_congested_monitors",
    "class_transition_counts",
    "speed_band_histogram",
    "smoothed_minute_speeds",
]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_sql(spark, medium, name):
    assert_same(getattr(feed, name)(spark, medium), duck(medium), feed_sql.QUERIES[name])


@pytest.mark.parametrize("name", ["to_speed_readings", "minute_speed_summary", "message_error_counts"])
def test_feed_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(feed, name)(spark, odd), duck(odd), feed_sql.QUERIES[name])
