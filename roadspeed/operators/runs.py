"""Training-run log, publication gate and the model registry.

A run is published when its hold-out accuracy is strictly above the threshold.
Accepted models live at ``<root>/model<target_id>_<yyyyMMddHHmmss>`` (training
time in UTC), and the registry points each target at its newest accepted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.operators.training import THRESHOLD, gate

ROOT = "models"
ACCEPTED = "accepted"
BELOW_THRESHOLD = "below_threshold"
NO_ACCURACY = "no_accuracy"


def model_path(root: str, target_id: Column, trained_at: Column) -> Column:
    """``<root>/model<target_id>_<trained_at as yyyyMMddHHmmss>``."""
    return F.concat(
        F.lit(root.rstrip("/") + "/model"),
        target_id,
        F.lit("_"),
        F.date_format(trained_at, "yyyyMMddHHmmss"),
    )


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Log lines without repeats (repeated lines are identical rows)."""
    return runs.distinct()


def gated_runs(runs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every distinct run with ``accepted`` and ``reason``."""
    acc = F.col("accuracy")
    no_accuracy = acc.isNull() | F.isnan(acc)
    return distinct_runs(runs).select(
        "*",
        gate(acc, threshold).alias("accepted"),
        F.when(no_accuracy, F.lit(NO_ACCURACY))
        .when(gate(acc, threshold), F.lit(ACCEPTED))
        .otherwise(F.lit(BELOW_THRESHOLD))
        .alias("reason"),
    )


def accepted_paths(runs: DataFrame, root: str = ROOT, threshold: float = THRESHOLD) -> DataFrame:
    """Accepted distinct runs with their versioned model folder."""
    return (
        gated_runs(runs, threshold)
        .where("accepted")
        .withColumn("path", model_path(root, F.col("target_id"), F.col("trained_at")))
    )


def with_versions(entries: DataFrame) -> DataFrame:
    """Add ``version``: the entry's rank among its target's entries by
    trained_at, then run_id, from 1.  The window is per target over registry
    entries, a table that grows with training runs, not with the feed."""
    order = Window.partitionBy("target_id").orderBy("trained_at", "run_id")
    return entries.withColumn("version", F.row_number().over(order).cast("int"))


def registry_entries(runs: DataFrame, root: str = ROOT, threshold: float = THRESHOLD) -> DataFrame:
    """Registry rows of accepted runs with their version per target."""
    return with_versions(
        accepted_paths(runs, root, threshold).select(
            "run_id", "target_id", "trained_at", "accuracy", "path"
        )
    )


def latest_per_target(entries: DataFrame) -> DataFrame:
    """Each target's entry with the latest trained_at, ties to the larger run_id."""
    newest = F.max(F.struct("trained_at", "run_id", "accuracy", "path")).alias("m")
    return entries.groupBy("target_id").agg(newest).select(
        "target_id",
        F.col("m.run_id").alias("run_id"),
        F.col("m.trained_at").alias("trained_at"),
        F.col("m.accuracy").alias("accuracy"),
        F.col("m.path").alias("path"),
    )


def registered_as_of(entries: DataFrame, at) -> DataFrame:
    """The model each target had registered at moment ``at``."""
    return latest_per_target(entries.where(F.col("trained_at") <= F.lit(at)))


def run_summary(runs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per target: runs, accepted runs, failed evaluations, accuracy range."""
    acc = F.col("accuracy")
    scored = acc.isNotNull() & ~F.isnan(acc)
    return (
        gated_runs(runs, threshold)
        .groupBy("target_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if("accepted").alias("accepted_runs"),
            F.count_if(~scored).alias("no_accuracy_runs"),
            F.max(F.when(scored, acc)).alias("best_accuracy"),
            F.avg(F.when(scored, acc)).alias("mean_accuracy"),
            F.min("trained_at").alias("first_run"),
            F.max("trained_at").alias("last_run"),
        )
    )
