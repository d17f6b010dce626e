"""Session settings the jobs rely on.

Every time in this package is UTC: minutes, days and hours of day are UTC clock
values.  Jobs call :func:`prepare_session` before building plans, because Spark resolves
time-zone-aware expressions when a DataFrame is analysed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Prepare the session for the jobs.

    Makes the session time zone UTC so day, hour and minute are UTC values,
    and makes sure the context has a checkpoint folder (see
    :func:`checkpoint_root`) so ``DataFrame.checkpoint()`` can write.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a member name is still one complete object.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored intermediates, job outputs and models.

    The context's checkpoint folder when set; else the folder the session
    names in ``spark.checkpoint.dir``.  A cluster must name one, since executors
    cannot share a machine's own folders; a local session without one uses a
    folder below Spark's warehouse directory.  The chosen folder is handed to
    the context so ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadspeed_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "roadspeed", job, uuid.uuid4().hex)
