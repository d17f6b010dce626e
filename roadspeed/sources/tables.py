"""Batch readers for the stored tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadspeed.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (a Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema.

    Only the columns a plan uses are read, and filters on them reach the Parquet
    scan, because the plan stays declarative from here on.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files make up less than one split.

    Such a feed is often a single row group, which one task would read and
    decode alone.  A larger feed is left exactly as it is, with no extra
    shuffle, however many cores the cluster has.
    """
    spark = df.sparkSession
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def speed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message feed, spread over all cores when it is small."""
    return spread(read_table(spark, folder, "speed_messages"))


def monitor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's ordered neighbour list."""
    return read_table(spark, folder, "monitor_links")


def cell_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The export of the legacy key-value minute store."""
    return read_table(spark, folder, "cell_dump")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The log of training runs."""
    return read_table(spark, folder, "model_runs")
