"""Jobs over the raw message feed: reading, decoding, quality and the minute table.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame.  Jobs whose purpose includes writing (the minute table, quarantine,
published messages) write below the shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import messages as M
from roadspeed.operators import profiles, readings as R, windows as W
from roadspeed.session import job_folder, prepare_session
from roadspeed.sources import messages as S, minute_store, tables

LATE_AFTER_S = 20
# How far from the feed's time edge valid messages are looked for first.
BOUND_PROBE = dt.timedelta(minutes=10)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed, read with its declared schema in a UTC session."""
    prepare_session(spark)
    return tables.speed_messages(spark, folder)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the stored feed, one per valid distinct message."""
    return R.to_readings(messages(spark, folder))


def minute_table(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute speed table (last window per minute) of the stored feed."""
    return W.minute_cells(readings(spark, folder))


def minute_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole minute table with average speed and speed class."""
    return W.minute_summary(minute_table(spark, folder))


def minute_summary_between(spark: SparkSession, folder: str, lo, hi) -> DataFrame:
    """Minute cells with averages for minutes in ``[lo, hi]`` only.

    A minute's cell depends on readings from 20 seconds before it to 50
    seconds after it, so the feed is cut to a slightly wider reading-time
    range; that filter reaches the Parquet scan.
    """
    msgs = messages(spark, folder).where(
        R.reading_time_between(
            F.lit(lo - dt.timedelta(minutes=1)), F.lit(hi + dt.timedelta(minutes=2))
        )
    )
    cells = W.minute_cells(R.to_readings(msgs))
    return W.minute_summary(
        cells.where(F.col("minute").between(F.lit(lo), F.lit(hi)))
    )


def minute_summary_on(spark: SparkSession, folder: str, days: list[dt.date]) -> DataFrame:
    """Minute cells with averages on some UTC days; only messages around them are decoded."""
    near, whole = F.lit(False), dt.timedelta(days=1)
    for day in days:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        near = near | R.reading_time_between(F.lit(start - dt.timedelta(minutes=1)), F.lit(start + whole + dt.timedelta(minutes=1)))
    cells = W.minute_cells(R.to_readings(messages(spark, folder).where(near)))
    return W.minute_summary(cells.where(F.to_date("minute").isin(days)))


def _epoch_bound(spark: SparkSession, folder: str, newest: bool) -> dt.datetime | None:
    """Newest (or oldest) reading time of a valid message.

    A global extreme of the two stored time columns needs no JSON decoding and
    reads only those columns.  Decoding is then limited to messages within
    :data:`BOUND_PROBE` of that extreme (a range the Parquet scan can skip to);
    only if none of them is valid does the full feed get decoded.
    """
    msgs = messages(spark, folder)
    fn = F.max if newest else F.min
    raw = msgs.agg(F.unix_micros(fn(R.reading_time(msgs))).alias("t")).first()["t"]
    if raw is None:
        return None
    edge = dt.datetime.fromtimestamp(raw / 1e6, tz=dt.timezone.utc)
    lo, hi = (edge - BOUND_PROBE, edge + dt.timedelta(microseconds=1)) if newest else (
        edge, edge + BOUND_PROBE)
    for candidates in (msgs.where(R.reading_time_between(F.lit(lo), F.lit(hi))), msgs):
        valid = R.classify(candidates).where(F.col("outcome") == M.VALID)
        t = valid.agg(F.unix_micros(fn("reading_time")).alias("t")).first()["t"]
        if t is not None:
            return dt.datetime.fromtimestamp(t / 1e6, tz=dt.timezone.utc)
    return None


def latest_minute(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The latest minute of the minute table, from one global maximum.

    The newest reading's latest window ends at its 10-second boundary plus
    20 seconds; that window's minute is the newest minute with a cell.
    """
    newest = _epoch_bound(spark, folder, newest=True)
    if newest is None:
        return None
    boundary = newest.replace(microsecond=0) - dt.timedelta(seconds=newest.second % 10)
    end = boundary + dt.timedelta(seconds=20)
    return end.replace(second=0)


def first_minute(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The earliest minute of the minute table: the minute in which the oldest
    reading's first window ends."""
    oldest = _epoch_bound(spark, folder, newest=False)
    if oldest is None:
        return None
    boundary = oldest.replace(microsecond=0) - dt.timedelta(seconds=oldest.second % 10)
    end = boundary + dt.timedelta(seconds=10)
    return end.replace(second=0)


# ---------------------------------------------------------------- feed quality


def read_speed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message, repeats included, columns unchanged."""
    prepare_session(spark)
    return S.read_messages(spark, tables.table_path(folder, "speed_messages"))


def parse_speed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's JSON members as a map; null for text that is not an object."""
    return R.parse_messages(messages(spark, folder))


def to_speed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one per valid distinct message."""
    return readings(spark, folder)


def stamp_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Reading time of every distinct message and whether the sensor gave it."""
    return R.stamp_event_time(messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without a reading, with the reason, written to their own table."""
    out = os.path.join(job_folder(spark, "quarantine"), "quarantine")
    R.quarantine(messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages and extra copies per source partition and outcome."""
    return R.error_counts(messages(spark, folder))


def dedup_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per source position."""
    return R.dedup_messages(messages(spark, folder))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each source partition."""
    return R.offset_gaps(messages(spark, folder))


def arrival_lateness_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitor: how late sensor-stamped readings reach the source."""
    return R.lateness_stats(messages(spark, folder), LATE_AFTER_S)


def publish_speed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings as canonical JSON messages, published to a message sink.

    The sink is a Parquet folder here; pass another format and options
    to :func:`roadspeed.sources.messages.write_messages` for a broker.
    """
    out = os.path.join(job_folder(spark, "publish"), "messages")
    published = readings(spark, folder).select(
        M.encode_message(F.col("monitor_id"), F.col("speed")).alias("value"), "event_time"
    )
    S.write_messages(published, out, format="parquet")
    return spark.read.parquet(out).select("value", "event_time")


# ---------------------------------------------------------------- windows and minutes


def window_speed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Speed sum and vehicle count per monitor in 20 s windows every 10 s."""
    return W.window_totals(readings(spark, folder))


def minute_last_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitor and minute, the totals of the last window ending in it."""
    return minute_table(spark, folder)


def minute_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average speed and speed class of every monitor-minute with traffic."""
    return minute_summary_all(spark, folder)


def exact_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading counted in its own clock minute."""
    return W.exact_minute_totals(readings(spark, folder))


def late_reading_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Minute cells that differ when readings arriving over 20 s late are left out."""
    classified = R.classify(messages(spark, folder)).where(F.col("outcome") == M.VALID)
    late = F.col("event_time").isNotNull() & (
        (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > LATE_AFTER_S * 1_000_000
    )
    flagged = classified.select(
        "partition_id", "msg_offset", "monitor_id", "speed",
        F.col("reading_time").alias("event_time"), late.alias("late"),
    ).distinct()
    return W.late_reading_impact(flagged)


def backfill_minute_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the day-partitioned minute table from all stored messages.

    The feed is decoded once into a staged table partitioned by outcome; the
    minute table is built from its ``valid`` part and invalid messages are
    written to a quarantine table from the other parts.  Only days with readings
    are replaced, so running it twice gives the same table; cells that the last
    readings of a day add to the next are merged into what is stored there.
    """
    out = out or job_folder(spark, "backfill")
    stage_path = os.path.join(out, "staged")
    R.staged(messages(spark, folder)).write.mode("overwrite").partitionBy("outcome").parquet(
        stage_path
    )
    stage = spark.read.parquet(stage_path)
    R.quarantine_from_staged(stage).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    readings_ = R.readings_from_staged(stage)
    covered = readings_.select(F.to_date("event_time").alias("day")).distinct()
    minute_store.merge_days(W.minute_cells(readings_), os.path.join(out, "minute_stats"), covered)
    return minute_store.read_days(spark, os.path.join(out, "minute_stats")).select(
        "monitor_id", "minute", "speed_sum", "vehicle_count"
    )


# ---------------------------------------------------------------- profiles


def bucketed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """10-second bucket totals (stored) and the minute cells derived from them.

    For jobs that need reading statistics and minute cells together: the feed
    is decoded and aggregated once, and both results read the stored buckets.
    """
    buckets = W.bucket_totals(readings(spark, folder)).checkpoint()
    return buckets, W.minute_cells_from_buckets(buckets)


def daily_monitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, mean, extremes and minute cells per monitor and UTC day."""
    buckets, cells = bucketed(spark, folder)
    return profiles.daily_activity(buckets, cells)


def hourly_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, mean speed and congested share per monitor and hour of day."""
    buckets, cells = bucketed(spark, folder)
    return profiles.hourly_profile(buckets, W.minute_summary(cells))


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive minutes in speed class 0 or 1, per monitor."""
    return profiles.congestion_episodes(minute_summary_all(spark, folder))


def silent_monitor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of five or more minutes without a cell inside each monitor's span."""
    return profiles.silent_gaps(minute_summary_all(spark, folder))


def monitor_minute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the minutes between a monitor's first and last cell that have a cell."""
    return profiles.coverage(minute_summary_all(spark, folder))


def top_congested_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten monitors with the most congested minutes."""
    return profiles.top_congested(minute_summary_all(spark, folder))


def class_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class changes between consecutive minutes; the minute table is stored
    once and joined with itself."""
    return profiles.class_transitions(minute_summary_all(spark, folder).checkpoint())


def smoothed_minute_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each monitor's minute averages smoothed over the trailing five clock minutes."""
    return profiles.smoothed_speeds(minute_summary_all(spark, folder))


def speed_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings per monitor in 10 km/h bands with one open top band."""
    return profiles.band_histogram(readings(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile speed per monitor, within 1% rank error."""
    return profiles.speed_quantiles(readings(spark, folder))


def approx_active_monitors_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and the estimated number of distinct reporting monitors per minute."""
    return profiles.active_monitors(readings(spark, folder))
