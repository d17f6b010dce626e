"""Speeds of minutes without a cell, estimated from the cells around them.

Speed moves slowly compared with a minute, so a missing minute gets the value on
the straight line between the cells before and after it.  Some cells are held
out and estimated the same way from the others, which measures the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.operators.split import SEED, hash_bucket

# Share of the cells held out, in percent.
HELD_OUT_SHARE = 10


def held_out(seed: int = SEED, share: int = HELD_OUT_SHARE) -> Column:
    """Whether a cell is held out: by a hash of its monitor and minute, the same in every run."""
    return hash_bucket(seed, F.col("monitor_id"), F.col("minute")) < share


def _between(minute: Column, before: Column, after: Column) -> Column:
    """The line through the cells before and after; with one of them missing, the other's speed."""
    t, t0, t1 = (F.unix_seconds(m).cast("double") for m in (minute, before["minute"], after["minute"]))
    line = before["avg_speed"] + (after["avg_speed"] - before["avg_speed"]) * (t - t0) / (t1 - t0)
    return F.coalesce(line, before["avg_speed"], after["avg_speed"])


def missing_minutes(summary: DataFrame) -> DataFrame:
    """Each minute between a monitor's cells that has none: monitor_id, minute, estimated_speed."""
    order = Window.partitionBy("monitor_id").orderBy("minute")
    cell = F.struct("minute", "avg_speed")
    gaps = summary.select("monitor_id", cell.alias("before"), F.lead(cell).over(order).alias("after"))
    step = F.expr("INTERVAL 1 MINUTE")
    gaps = gaps.where(F.col("after.minute") > F.col("before.minute") + step)
    inside = F.sequence(F.col("before.minute") + step, F.col("after.minute") - step, step)
    return gaps.select("monitor_id", "before", "after", F.explode(inside).alias("minute")).select(
        "monitor_id", "minute", _between(F.col("minute"), F.col("before"), F.col("after")).alias("estimated_speed"))


def held_out_minutes(summary: DataFrame) -> DataFrame:
    """Each held-out cell beside its estimate from the others: monitor_id, minute, actual_speed, estimated_speed.

    A monitor without other cells gets the mean of all cells that aren't held
    out, and 0 if there are none.
    """
    order = Window.partitionBy("monitor_id").orderBy("minute")
    cell = F.when(~F.col("out"), F.struct("minute", "avg_speed"))
    before = F.last(cell, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(cell, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    cells = summary.select("monitor_id", "minute", "avg_speed", held_out().alias("out"))
    others = cells.where(~F.col("out")).agg(F.coalesce(F.avg("avg_speed"), F.lit(0.0)).alias("others"))
    placed = cells.select("monitor_id", "minute", "avg_speed", "out", before.alias("before"), after.alias("after")).where("out")
    near = _between(F.col("minute"), F.col("before"), F.col("after"))
    return placed.join(F.broadcast(others)).select(
        "monitor_id", "minute", F.col("avg_speed").alias("actual_speed"), F.coalesce(near, "others").alias("estimated_speed"))
