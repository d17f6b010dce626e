"""Jobs over the training-run log: gate, model folders, registry, summaries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.operators import runs as RU
from roadspeed.plans import feed
from roadspeed.session import job_folder, prepare_session
from roadspeed.sources import models as MS, tables

REGISTRY_AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """The training-run log, read with its declared schema in a UTC session."""
    prepare_session(spark)
    return tables.model_runs(spark, folder)


def accuracy_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct run with its publication decision and reason."""
    return RU.gated_runs(runs(spark, folder)).select(
        "run_id", "target_id", "accuracy", "accepted", "reason"
    )


def versioned_model_paths(spark: SparkSession, folder: str, root: str = RU.ROOT) -> DataFrame:
    """The storage folder of every accepted run."""
    return RU.accepted_paths(runs(spark, folder), root).select(
        "run_id", "target_id", "trained_at", "path"
    )


def register_accepted_models(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Append accepted runs to the registry table and return it with versions.

    Appending is idempotent per run: a run already registered is not written
    again, and earlier entries are never rewritten.
    """
    registry = registry or os.path.join(job_folder(spark, "registry"), "registry")
    entries = RU.accepted_paths(runs(spark, folder)).select(
        "run_id", "target_id", "trained_at", "accuracy", "path"
    )
    existing = MS.read_registry(spark, registry).select("run_id")
    entries.join(existing, "run_id", "left_anti").write.mode("append").parquet(registry)
    stored = MS.read_registry(spark, registry)
    return RU.with_versions(stored)


def latest_registered_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's newest accepted run and its model folder."""
    return RU.latest_per_target(RU.accepted_paths(runs(spark, folder)))


def registry_as_of(spark: SparkSession, folder: str, at=REGISTRY_AT) -> DataFrame:
    """The model each target had registered at moment ``at``."""
    return RU.registered_as_of(RU.accepted_paths(runs(spark, folder)), at)


def registry_model_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """How old each target's registered model is against the newest traffic.

    Per target with a registered model: that run, the newest minute of the
    minute table, and the whole minutes from the run's training time to that
    minute, to spot targets whose model should be retrained.
    """
    newest = feed.latest_minute(spark, folder)
    latest = RU.latest_per_target(RU.accepted_paths(runs(spark, folder)))
    return latest.select(
        "target_id",
        "run_id",
        "trained_at",
        "accuracy",
        F.lit(newest).cast("timestamp").alias("feed_minute"),
        F.floor(
            (F.unix_seconds(F.lit(newest).cast("timestamp")) - F.unix_seconds("trained_at")) / 60
        ).cast("bigint").alias("staleness_minutes"),
    )


def model_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: runs, accepted runs, failed evaluations and accuracy range."""
    return RU.run_summary(runs(spark, folder))
