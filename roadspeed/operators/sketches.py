"""Compact speed summaries per monitor and minute that longer periods are answered from.

A summary is a KLL sketch: it keeps a bounded number of the speeds it has seen,
and sketches merge in any order with the same error, however uneven the minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets size and accuracy.  Ranks are off by 0.2% of the readings as a rule (one standard deviation);
# up to this many readings a sketch keeps all of them and is exact.
SKETCH_SIZE = 1000
PERIODS = ("hour", "day")


def minute_sketches(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Columns: monitor_id, minute, readings, sketch."""
    return readings.groupBy("monitor_id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_bigint(F.col("speed").cast("bigint"), size).alias("sketch"))


def period_quantiles(sketches: DataFrame) -> DataFrame:
    """Readings, median and 90th-percentile speed per monitor and UTC hour and day.

    Days are merged from the hours.  Columns: monitor_id, period, period_start,
    readings, p50, p90.
    """
    found, merged = [], sketches.withColumnRenamed("minute", "period_start")
    for period in PERIODS:
        merged = merged.groupBy("monitor_id", F.date_trunc(period, "period_start").alias("period_start")).agg(
            F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
        ranks = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
        found.append(merged.select("monitor_id", F.lit(period).alias("period"), "period_start", "readings", *ranks))
    return found[0].unionByName(found[1])
