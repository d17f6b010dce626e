"""Traffic profiles over readings and the per-minute speed table.

Time-series questions (episodes, silences, coverage, transitions) are asked of
the minute table, whose rows per monitor are bounded by the time span rather
than by traffic, so a monitor sending a large share of the readings does not
make a large group here.  Questions about raw readings aggregate by monitor
plus a time or band key, with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.speed import is_congested, speed_band

MIN_GAP = 5
TOP_K = 10
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def _minute_number(col: str = "minute"):
    """Whole minutes since the epoch, for clock-minute arithmetic."""
    return F.floor(F.unix_seconds(F.col(col)) / 60).cast("bigint")


def daily_activity(buckets: DataFrame, cells: DataFrame) -> DataFrame:
    """Per monitor and UTC day with readings: counts, mean, extremes, minute cells.

    ``buckets`` are the 10-second bucket totals of the readings; a bucket never
    straddles a day, so the reading statistics are exact.
    """
    per_day = buckets.groupBy("monitor_id", F.to_date("bucket_start").alias("day")).agg(
        F.sum("vehicle_count").alias("readings"),
        (F.sum("speed_sum") / F.sum("vehicle_count")).alias("avg_speed"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    )
    cells_per_day = cells.groupBy("monitor_id", F.to_date("minute").alias("day")).agg(
        F.count(F.lit(1)).alias("minute_cells")
    )
    return per_day.join(cells_per_day, ["monitor_id", "day"], "left").select(
        "monitor_id", "day", F.col("readings").cast("bigint").alias("readings"), "avg_speed",
        "min_speed", "max_speed",
        F.coalesce("minute_cells", F.lit(0)).cast("bigint").alias("minute_cells"),
    )


def hourly_profile(buckets: DataFrame, summary: DataFrame) -> DataFrame:
    """Per monitor and UTC hour of day: readings, mean speed, congested share.

    ``buckets`` are the 10-second bucket totals of the readings; a bucket never
    straddles an hour, so the reading statistics are exact.
    """
    per_hour = buckets.groupBy("monitor_id", F.hour("bucket_start").alias("hour_of_day")).agg(
        F.sum("vehicle_count").alias("readings"),
        (F.sum("speed_sum") / F.sum("vehicle_count")).alias("avg_speed"),
    )
    minutes = summary.groupBy("monitor_id", F.hour("minute").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(is_congested(F.col("speed_class"))).alias("congested_minutes"),
    )
    return (
        per_hour.join(minutes, ["monitor_id", "hour_of_day"], "left")
        .select(
            "monitor_id",
            F.col("hour_of_day").cast("int").alias("hour_of_day"),
            F.col("readings").cast("bigint").alias("readings"),
            "avg_speed",
            F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
            F.coalesce("congested_minutes", F.lit(0)).cast("bigint").alias("congested_minutes"),
        )
        .withColumn(
            "congested_share",
            F.when(F.col("minutes") > 0, F.col("congested_minutes") / F.col("minutes")),
        )
    )


SMOOTHING_MINUTES = 5


def smoothed_speeds(summary: DataFrame, minutes: int = SMOOTHING_MINUTES) -> DataFrame:
    """Trailing mean of each monitor's minute averages over ``minutes`` clock minutes.

    For a cell at minute m, the mean of avg_speed over the monitor's cells in
    minutes m - minutes + 1 to m (a range frame over clock minutes, so a
    missing minute shortens the frame instead of reaching further back), and
    how many cells that was.  The window is per monitor over the minute table,
    whose rows per monitor are bounded by the time span.
    """
    frame = (
        Window.partitionBy("monitor_id").orderBy("m").rangeBetween(-(minutes - 1), Window.currentRow)
    )
    return summary.select(
        "monitor_id", "minute", "avg_speed", _minute_number().alias("m")
    ).select(
        "monitor_id",
        "minute",
        "avg_speed",
        F.avg("avg_speed").over(frame).alias("smoothed_speed"),
        F.count(F.lit(1)).over(frame).alias("cells_in_frame"),
    )


def congestion_episodes(summary: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested clock minutes per monitor.

    Gaps and islands: among a monitor's congested minutes in time order,
    minute number minus row number is constant exactly along a run.
    """
    congested = summary.where(is_congested(F.col("speed_class"))).select(
        "monitor_id", "minute", "avg_speed", _minute_number().alias("m")
    )
    order = Window.partitionBy("monitor_id").orderBy("m")
    islands = congested.withColumn("island", F.col("m") - F.row_number().over(order))
    return islands.groupBy("monitor_id", "island").agg(
        F.min("minute").alias("start_minute"),
        F.max("minute").alias("end_minute"),
        F.count(F.lit(1)).alias("minutes"),
        F.min("avg_speed").alias("min_avg_speed"),
    ).drop("island")


def silent_gaps(summary: DataFrame, min_gap: int = MIN_GAP) -> DataFrame:
    """Runs of at least ``min_gap`` minutes without a cell, between a monitor's
    first and last cell."""
    order = Window.partitionBy("monitor_id").orderBy("m")
    spaced = summary.select("monitor_id", _minute_number().alias("m")).withColumn(
        "next_m", F.lead("m").over(order)
    )
    gaps = spaced.where(F.col("next_m") - F.col("m") - 1 >= min_gap)
    return gaps.select(
        "monitor_id",
        F.timestamp_seconds((F.col("m") + 1) * 60).alias("gap_start"),
        F.timestamp_seconds((F.col("next_m") - 1) * 60).alias("gap_end"),
        (F.col("next_m") - F.col("m") - 1).cast("bigint").alias("gap_minutes"),
    )


def coverage(summary: DataFrame) -> DataFrame:
    """Per monitor: first and last minute, span, minutes with a cell, their share."""
    return (
        summary.groupBy("monitor_id")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count(F.lit(1)).alias("minutes_with_cell"),
        )
        .withColumn(
            "span_minutes",
            (
                (F.unix_seconds("last_minute") - F.unix_seconds("first_minute")) / 60 + 1
            ).cast("bigint"),
        )
        .withColumn("coverage", F.col("minutes_with_cell") / F.col("span_minutes"))
        .select("monitor_id", "first_minute", "last_minute", "span_minutes",
                "minutes_with_cell", "coverage")
    )


def top_congested(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` monitors with most congested minutes, ties by id (code points).

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged on one task,
    never a global sort.
    """
    per_monitor = summary.groupBy("monitor_id").agg(
        F.count_if(is_congested(F.col("speed_class"))).alias("congested_minutes"),
        F.count(F.lit(1)).alias("minutes"),
    )
    top = per_monitor.orderBy(F.desc("congested_minutes"), F.asc("monitor_id")).limit(k)
    order = Window.orderBy(F.desc("congested_minutes"), F.asc("monitor_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "monitor_id",
        "congested_minutes",
        "minutes",
    )


def class_transitions(summary: DataFrame) -> DataFrame:
    """Counts of class changes between a monitor's cells in consecutive minutes.

    An equi-join of each cell with the cell one minute later, shuffled on
    (monitor, minute), so no monitor's history is ordered in one task.
    """
    now = summary.select("monitor_id", _minute_number().alias("m"),
                         F.col("speed_class").alias("from_class"))
    later = summary.select("monitor_id", (_minute_number() - 1).alias("m"),
                           F.col("speed_class").alias("to_class"))
    return (
        now.join(later, ["monitor_id", "m"])
        .groupBy("monitor_id", "from_class", "to_class")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def band_histogram(readings: DataFrame) -> DataFrame:
    """Readings per monitor and 10 km/h band (band 10 is 100 km/h and above)."""
    per_band = readings.groupBy("monitor_id", speed_band(F.col("speed")).alias("band")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    return per_band.withColumn(
        "share", F.col("readings") / F.sum("readings").over(Window.partitionBy("monitor_id"))
    )


def speed_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per monitor: exact reading count, approximate median and 90th percentile.

    The quantile sketch has rank error about 1/accuracy and merges partially
    before the shuffle, so a hot monitor costs no more than a quiet one.
    """
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return readings.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    ).select(
        "monitor_id",
        "readings",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def active_monitors(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per minute: exact readings and the estimated number of distinct monitors."""
    return readings.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("monitor_id", rsd).alias("active_monitors"),
    )
