"""Sliding-window totals and the per-minute speed table built from them.

Windows are ``[start, start + length)`` with ``start`` a multiple of the slide
since the Unix epoch, so with the defaults every reading lies in exactly two
20-second windows.  A window belongs to the minute that contains its end; each
minute keeps the totals of its last non-empty window, which is what a minute
field of the legacy key-value store holds.  That is deliberately not a
one-minute total; :func:`exact_minute_totals` is.

All aggregations are keyed by monitor *and* time, so a monitor sending a large
share of the feed still spreads over many keys, and Spark's partial aggregation
collapses each task's rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.speed import avg_speed, speed_class

WINDOW_LENGTH = "20 seconds"
WINDOW_SLIDE = "10 seconds"
# The last window that has readings can end at six places in a minute, ten seconds apart.
WINDOW_ENDS = 6


def window_totals(
    readings: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Speed sum and vehicle count per monitor and sliding window.

    Columns: monitor_id, window_start, window_end, speed_sum (bigint),
    vehicle_count (bigint).  Empty windows have no row.
    """
    return (
        readings.groupBy("monitor_id", F.window("event_time", length, slide).alias("w"))
        .agg(
            F.sum(F.col("speed").cast("bigint")).alias("speed_sum"),
            F.count(F.lit(1)).alias("vehicle_count"),
        )
        .select(
            "monitor_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "speed_sum",
            "vehicle_count",
        )
    )


def bucket_totals(readings: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per monitor and slide-long time bucket: sum, count, min and max speed.

    Every sliding window is a union of whole buckets, so window totals, minute
    cells and per-hour or per-day reading statistics all follow from this
    table, which is far smaller than the readings.  Jobs that need several of
    them aggregate the readings once, here.
    """
    return readings.groupBy("monitor_id", F.window("event_time", slide).alias("b")).agg(
        F.sum(F.col("speed").cast("bigint")).alias("speed_sum"),
        F.count(F.lit(1)).alias("vehicle_count"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    ).select(
        "monitor_id", F.col("b.start").alias("bucket_start"), "speed_sum", "vehicle_count",
        "min_speed", "max_speed",
    )


def windows_from_buckets(buckets: DataFrame) -> DataFrame:
    """Window totals (20 s every 10 s) summed from 10-second bucket totals.

    A bucket starting at ``b`` lies in the windows starting at ``b - 10 s`` and
    ``b``; the result equals :func:`window_totals` over the readings.
    """
    starts = F.explode(
        F.array(F.col("bucket_start"), F.col("bucket_start") - F.expr("INTERVAL 10 SECONDS"))
    ).alias("window_start")
    return (
        buckets.select("monitor_id", "speed_sum", "vehicle_count", starts)
        .groupBy("monitor_id", "window_start")
        .agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))
        .select(
            "monitor_id",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 20 SECONDS")).alias("window_end"),
            "speed_sum",
            "vehicle_count",
        )
    )


def drop_empty(df: DataFrame) -> DataFrame:
    """Keep totals with at least one vehicle (guards every average)."""
    return df.where(F.col("vehicle_count") > 0)


def minute_last_window(totals: DataFrame) -> DataFrame:
    """Per monitor and minute, the totals of the latest window ending in it.

    Columns: monitor_id, minute, window_end, speed_sum, vehicle_count.
    """
    return (
        drop_empty(totals)
        .groupBy("monitor_id", F.date_trunc("minute", "window_end").alias("minute"))
        .agg(F.max(F.struct("window_end", "speed_sum", "vehicle_count")).alias("last"))
        .select(
            "monitor_id",
            "minute",
            F.col("last.window_end").alias("window_end"),
            F.col("last.speed_sum").alias("speed_sum"),
            F.col("last.vehicle_count").alias("vehicle_count"),
        )
    )


def minute_cells(readings: DataFrame) -> DataFrame:
    """The per-minute speed table straight from readings, batch or stream.

    Equals :func:`minute_last_window` over :func:`window_totals`.
    """
    return _last_windows(readings, "event_time", F.col("speed").cast("bigint"), F.lit(1).cast("bigint"))


def minute_cells_from_buckets(buckets: DataFrame) -> DataFrame:
    """The per-minute speed table from 10-second bucket totals."""
    return _last_windows(buckets, "bucket_start", F.col("speed_sum"), F.col("vehicle_count"))


def _last_windows(rows: DataFrame, time: str, speed_sum: Column, vehicle_count: Column) -> DataFrame:
    """Each minute's last non-empty window, in one aggregation with one row per cell.

    The windows that end in a minute reach from 20 seconds before it to 50
    seconds after its start.  Of those 70 seconds the last non-empty window
    holds just the newest 10 with readings, since the 10 after them are empty;
    only the last window of all, with none after it, can hold its full 20.  So
    totals of six parts are enough, and the newest part with readings is the cell.
    """
    reach = F.window(time, "70 seconds", "60 seconds", "40 seconds").alias("reach")
    parts = rows.select("monitor_id", time, speed_sum.alias("s"), vehicle_count.alias("n"), reach).select(
        "monitor_id", "reach", "s", "n",
        F.expr(f"least((unix_seconds({time}) - unix_seconds(reach.start)) div 10, {WINDOW_ENDS - 1})").alias("part"))
    totals = [
        F.sum(F.when(F.col("part") == k, F.col(c))).alias(f"{c}{k}") for k in range(WINDOW_ENDS) for c in ("s", "n")
    ]
    minute = F.col("reach.start") + F.expr("INTERVAL 20 SECONDS")
    newest_first = [
        F.when(F.col(f"n{k}") > 0, F.struct(
            (minute + F.expr(f"INTERVAL {10 * k} SECONDS")).alias("window_end"),
            F.col(f"s{k}").alias("speed_sum"), F.col(f"n{k}").alias("vehicle_count")))
        for k in reversed(range(WINDOW_ENDS))
    ]
    return parts.groupBy("monitor_id", "reach").agg(*totals).select(
        "monitor_id", minute.alias("minute"), F.coalesce(*newest_first).alias("last")
    ).select("monitor_id", "minute", "last.window_end", "last.speed_sum", "last.vehicle_count")


def minutes_reached(readings: DataFrame) -> DataFrame:
    """The minute cells that readings bear on: monitor_id and minute, each once.

    A reading's two windows end at the next 10-second boundary and the one after it.
    """
    ends = F.array(*(F.date_trunc("minute", F.col("event_time") + F.expr(f"INTERVAL {s} SECONDS")) for s in (10, 20)))
    return readings.select("monitor_id", F.explode(ends).alias("minute")).distinct()


def with_speed(cells: DataFrame) -> DataFrame:
    """Add avg_speed (float division, widened) and speed_class to minute cells."""
    avg = avg_speed(F.col("speed_sum"), F.col("vehicle_count"))
    return cells.withColumn("avg_speed", avg).withColumn(
        "speed_class", speed_class(F.col("avg_speed"))
    )


def minute_summary(cells: DataFrame) -> DataFrame:
    """Columns: monitor_id, minute, speed_sum, vehicle_count, avg_speed, speed_class."""
    return with_speed(
        drop_empty(cells).select("monitor_id", "minute", "speed_sum", "vehicle_count")
    )


def exact_minute_totals(readings: DataFrame) -> DataFrame:
    """Every reading counted once, in the clock minute of its reading time."""
    return (
        readings.groupBy("monitor_id", F.date_trunc("minute", "event_time").alias("minute"))
        .agg(
            F.sum(F.col("speed").cast("bigint")).alias("speed_sum"),
            F.count(F.lit(1)).alias("vehicle_count"),
        )
        .withColumn("avg_speed", F.col("speed_sum") / F.col("vehicle_count"))
    )


def late_reading_impact(readings: DataFrame) -> DataFrame:
    """Minute cells that change when late readings are left out.

    ``readings`` carries a boolean ``late``.  Both versions of the minute table
    come out of one window aggregation with conditional sums, so the feed is
    read and shuffled once.
    """
    on_time = ~F.col("late")
    windows = (
        readings.groupBy("monitor_id", F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE).alias("w"))
        .agg(
            F.sum(F.col("speed").cast("bigint")).alias("full_sum"),
            F.count(F.lit(1)).alias("full_count"),
            F.sum(F.when(on_time, F.col("speed").cast("bigint"))).alias("on_time_sum"),
            F.count_if(on_time).alias("on_time_count"),
        )
        .select("monitor_id", F.col("w.end").alias("window_end"), "full_sum", "full_count",
                "on_time_sum", "on_time_count")
    )
    full_last = F.struct("window_end", "full_sum", "full_count")
    on_time_last = F.when(
        F.col("on_time_count") > 0, F.struct("window_end", "on_time_sum", "on_time_count")
    )
    cells = (
        windows.groupBy("monitor_id", F.date_trunc("minute", "window_end").alias("minute"))
        .agg(F.max(full_last).alias("full"), F.max(on_time_last).alias("on_time"))
        .select(
            "monitor_id",
            "minute",
            F.col("full.full_sum").alias("full_sum"),
            F.col("full.full_count").alias("full_count"),
            F.col("on_time.on_time_sum").alias("on_time_sum"),
            F.col("on_time.on_time_count").alias("on_time_count"),
        )
    )
    return cells.where(
        ~F.col("full_sum").eqNullSafe(F.col("on_time_sum"))
        | ~F.col("full_count").eqNullSafe(F.col("on_time_count"))
    )
