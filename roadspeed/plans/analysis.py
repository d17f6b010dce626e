"""Jobs that look deeper into speeds: quantiles of any period, missing minutes, lasting changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.operators import gaps, levels, sketches
from roadspeed.plans import feed
from roadspeed.session import job_folder
from roadspeed.sources import minute_store


def speed_quantiles_by_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Median and 90th-percentile speed per monitor, hour and day, from stored minute summaries.

    The summaries are written to ``out``, partitioned by day; the answers read
    them and no messages.
    """
    path = os.path.join(out or job_folder(spark, "quantiles"), "minute_sketches")
    minute_store.write_days(sketches.minute_sketches(feed.readings(spark, folder)), path)
    return sketches.period_quantiles(minute_store.read_days(spark, path))


def estimate_missing_minutes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The speed of every minute without a cell, and of held-out cells to show the error.

    The minute history without gaps is written to ``out``, partitioned by day:
    stored cells as they are and estimates, marked in the column ``estimated``.
    """
    path = os.path.join(out or job_folder(spark, "gap_free"), "minute_history")
    cells = feed.minute_summary_all(spark, folder).checkpoint()
    estimates = gaps.missing_minutes(cells).checkpoint()
    known = cells.select("monitor_id", "minute", "speed_sum", "vehicle_count", "avg_speed", F.lit(False).alias("estimated"))
    filled = estimates.select("monitor_id", "minute", F.col("estimated_speed").alias("avg_speed"), F.lit(True).alias("estimated"))
    minute_store.write_days(known.unionByName(filled, allowMissingColumns=True), path)
    return gaps.held_out_minutes(cells).unionByName(estimates, allowMissingColumns=True)


def find_speed_level_changes(spark: SparkSession, folder: str, penalty: float = levels.PENALTY) -> DataFrame:
    """Each monitor's minutes cut into runs of one speed level, without a speed threshold."""
    return levels.level_runs(feed.minute_summary_all(spark, folder), penalty)
