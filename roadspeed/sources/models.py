"""Model storage and the registry table.

A saved model is a one-row Parquet table (target_id, num_features,
coefficients, trained_at, accuracy) in its versioned folder, written to any
Hadoop-compatible file system and read back with ``spark.read``.

The registry is an append-only Parquet table of accepted runs; an entry that is
already present (same target and training time) is never written twice, and
earlier entries are never rewritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("path", T.StringType()),
    ]
)

MODEL_SCHEMA = "target_id string, num_features int, coefficients array<double>, trained_at timestamp, accuracy double"

SAVE_THREADS = 8


def save_models(models: DataFrame, paths: list[tuple[str, str]]) -> None:
    """Save each target's model row to its own folder.

    ``models`` should be a stored table (it is filtered once per target);
    ``paths`` pairs target ids with folders.  The writes are independent small
    jobs, submitted concurrently.
    """

    def save(item: tuple[str, str]) -> None:
        target_id, path = item
        models.where(F.col("target_id") == target_id).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    with ThreadPoolExecutor(max_workers=SAVE_THREADS) as pool:
        list(pool.map(save, paths))


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model back as its one-row model table."""
    return spark.read.parquet(path)


def published_models(spark: SparkSession, registry: str) -> DataFrame:
    """The model table of every target's newest registered model, read from the saved folders.

    Without registered models it is empty.
    """
    newest = read_registry(spark, registry).groupBy("target_id").agg(F.max_by("path", "trained_at").alias("path"))
    # One short path per target of the neighbour lists.
    paths = [r["path"] for r in newest.select("path").collect()]
    return spark.read.schema(MODEL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], MODEL_SCHEMA)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """All registry entries (empty when nothing was registered yet)."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    except Exception as err:  # a registry that was never written has no files yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        raise


def append_registry(spark: SparkSession, entries: DataFrame, path: str) -> DataFrame:
    """Append entries not yet in the registry; returns the entries written.

    An entry is identified by target and training time (its model folder);
    re-registering the same run changes nothing.
    """
    existing = read_registry(spark, path).select("target_id", "trained_at")
    new = entries.select(*REGISTRY_SCHEMA.fieldNames()).join(
        existing, ["target_id", "trained_at"], "left_anti"
    )
    # The existing files are listed when the plan is analysed, so the anti-join
    # reads only entries written before this append.
    new.write.mode("append").parquet(path)
    return entries
