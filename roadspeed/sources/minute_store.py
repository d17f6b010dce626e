"""The stored per-minute speed table.

Layout: Parquet partitioned by UTC ``day``.  Batch rebuilds replace exactly
the days their input covers (dynamic partition overwrite), so re-running a
backfill gives the same table and leaves other days alone.

Streams upsert: each micro-batch writes the cells it touched under its own
``batch_id=N`` folder (overwritten on replay, so a replayed batch changes
nothing), and readers resolve every (monitor, minute) to the cell with the
latest window end, a tie going to the later batch.  :func:`upserts` also folds
the batch folders as they pile up (see :mod:`roadspeed.sources.batch_folders`),
and :func:`compact` writes the resolved cells as a day-partitioned table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.operators.windows import with_speed
from roadspeed.sources.batch_folders import FOLD_EVERY, batch_folder, folding, missing, read_live

# Files that a micro-batch writes per day.
BATCH_FILES = 4

BATCHED_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("speed_sum", T.LongType()),
        T.StructField("vehicle_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def with_day(cells: DataFrame) -> DataFrame:
    """Add the UTC ``day`` partition column of each cell's minute."""
    return cells.withColumn("day", F.to_date("minute"))


def write_days(cells: DataFrame, path: str) -> None:
    """Write minute cells partitioned by day, replacing only the days present.

    Rows are range-partitioned on (day, monitor): a day holding a large share
    of the table is split over several writer tasks, small days share one,
    and each task writes few day folders, so files stay few and large.
    """
    (
        with_day(cells)
        .repartitionByRange("day", "monitor_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def merge_days(cells: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Write minute cells into the table at ``path`` without losing stored ones.

    Days in ``replaced`` (one column, ``day``) are replaced as a whole.  On all
    other days stored cells stay, and where both have a cell of one monitor and
    minute, the one with the latest window end wins, the new one on a tie.  The
    merged days are stored apart before any are overwritten.
    """
    cells = with_day(cells)
    try:
        stored = read_days(cells.sparkSession, path)
    except AnalysisException as error:
        if not missing(error):
            raise
        return write_days(cells, path)
    kept = stored.join(cells.select("day").distinct(), "day", "left_semi")
    if replaced is not None:
        kept = kept.join(replaced.select("day").distinct(), "day", "left_anti")
    both = cells.withColumn("new", F.lit(True)).unionByName(kept.withColumn("new", F.lit(False)))
    values = ["window_end", "new", *(c for c in cells.columns if c not in ("monitor_id", "minute", "day", "window_end"))]
    latest = both.groupBy("monitor_id", "minute").agg(F.max(F.struct(*values)).alias("c"))
    merged = latest.select(*(F.col(c) if c in ("monitor_id", "minute") else F.col(f"c.{c}") for c in cells.columns if c != "day"))
    write_days(merged.checkpoint(), path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned minute table (the ``day`` column included)."""
    return spark.read.parquet(path)


def read_cells(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """The totals of the cells stored for ``days``; none if no table was written yet."""
    schema = "monitor_id string, minute timestamp, speed_sum bigint, vehicle_count bigint, day date"
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("day").isin(days)).drop("day")
    except AnalysisException as error:
        if not missing(error):
            raise
        return spark.createDataFrame([], schema).drop("day")


def scan(spark: SparkSession, path: str, days=None, monitors=None) -> DataFrame:
    """Minute cells of chosen monitors on chosen UTC days.

    The day filter prunes partitions and the monitor filter reaches the
    Parquet scan; unknown days or monitors simply contribute nothing.
    """
    df = read_days(spark, path)
    if days is not None:
        df = df.where(F.col("day").isin([as_date(d) for d in days]))
    if monitors is not None:
        df = df.where(F.col("monitor_id").isin(list(monitors)))
    return df


def scan_range(spark: SparkSession, path: str, lo, hi) -> DataFrame:
    """Stored minute cells with minutes in ``[lo, hi]``, with averages.

    The days the range touches prune the day partitions; the minute bounds
    then reach the Parquet scan.  Works on a backfilled or compacted table.
    """
    first, last = as_date(lo), as_date(hi)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    cells = scan(spark, path, days=days).where(F.col("minute").between(F.lit(lo), F.lit(hi)))
    return with_speed(cells.select("monitor_id", "minute", "speed_sum", "vehicle_count"))


def upsert_batch(cells: DataFrame, path: str, batch_id: int, files: int = BATCH_FILES) -> None:
    """Write one batch's touched cells under its batch id, idempotently.

    ``cells`` holds monitor_id, minute, window_end, speed_sum, vehicle_count
    for windows updated in this batch; only the latest window per (monitor,
    minute) of the batch is kept.  Each day gets at most ``files`` files.
    """
    latest = (
        cells.groupBy("monitor_id", F.date_trunc("minute", "window_end").alias("minute"))
        .agg(F.max(F.struct("window_end", "speed_sum", "vehicle_count")).alias("c"))
        .select(
            "monitor_id",
            "minute",
            F.col("c.window_end").alias("window_end"),
            F.col("c.speed_sum").alias("speed_sum"),
            F.col("c.vehicle_count").alias("vehicle_count"),
        )
        .where(F.col("vehicle_count") > 0)
    )
    (
        with_day(latest)
        .repartition(files, "monitor_id")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(batch_folder(path, batch_id))
    )


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The cells that one batch touched."""
    return spark.read.schema(BATCHED_SCHEMA).option("basePath", path).parquet(batch_folder(path, batch_id))


def upserts(path: str, every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts window totals and folds old batches."""

    def fold(live: DataFrame, folded: int) -> None:
        upsert_batch(_latest_cells(live), path, folded)

    return folding(path, lambda batch, n: upsert_batch(batch, path, n), fold, BATCHED_SCHEMA, every)


def resolve(spark: SparkSession, path: str) -> DataFrame:
    """The upserted table read back: one row per (monitor, minute).

    The cell with the latest window end wins; on a tie, the later batch.
    """
    return _latest_cells(read_live(spark, path, BATCHED_SCHEMA))


def _latest_cells(batches: DataFrame) -> DataFrame:
    return (
        batches.groupBy("monitor_id", "minute")
        .agg(F.max(F.struct("window_end", "batch_id", "speed_sum", "vehicle_count")).alias("c"))
        .select(
            "monitor_id",
            "minute",
            F.col("c.window_end").alias("window_end"),
            F.col("c.speed_sum").alias("speed_sum"),
            F.col("c.vehicle_count").alias("vehicle_count"),
        )
    )


def compact(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Fold the batch folders at ``path`` into a day-partitioned table at ``out``."""
    write_days(resolve(spark, path), out)
    return read_days(spark, out)


def as_date(d) -> dt.date:
    """A day given as a date, an ISO text or a moment (naive ones are UTC)."""
    if isinstance(d, dt.datetime):
        if d.tzinfo is not None:
            d = d.astimezone(dt.timezone.utc)
        return d.date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d)
    return d
