"""One speed-class model for all monitors, those without a neighbour list included.

A forecast looks only at the monitor's own past: its last speeds and how old
they are, and where its speeds lay in the last minutes, the last hour and so
far.  These mean the same for every monitor, so a random forest learns from all
of them together and also serves monitors it has never seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.speed import NUM_CLASSES

LAST_CELLS = 3
TREES, DEPTH = 40, 8
#: Stands for what a monitor's past doesn't tell; no cell has this speed.
UNKNOWN = -1000.0

_KEPT = ["monitor_id", "minute", "speed_class"]


def with_past(summary: DataFrame) -> DataFrame:
    """Each cell with what was known of its monitor in the minutes before it, in numeric columns.

    ``summary`` has monitor_id, minute, avg_speed and speed_class; a row without
    a speed, as for a minute yet to come, gets its past too.
    """
    at = F.unix_seconds("minute")
    cells = summary.select(*_KEPT, "avg_speed", at.alias("at"))
    order = Window.partitionBy("monitor_id").orderBy("at")
    recent, hour = order.rangeBetween(-600, -60), order.rangeBetween(-3600, -60)
    ever = order.rangeBetween(Window.unboundedPreceding, -60)
    past = {}
    for i in range(1, LAST_CELLS + 1):
        past[f"speed_{i}"] = F.lag("avg_speed", i).over(order)
        past[f"age_{i}"] = (F.col("at") - F.lag("at", i).over(order)) / 60
    for name, frame in (("recent", recent), ("ever", ever)):
        past[f"mean_{name}"] = F.avg("avg_speed").over(frame)
        past[f"least_{name}"] = F.min("avg_speed").over(frame)
        past[f"most_{name}"] = F.max("avg_speed").over(frame)
    for percent in (25, 50, 75):
        past[f"percentile_{percent}"] = F.percentile("avg_speed", F.lit(percent / 100)).over(hour)
    return cells.select(*_KEPT, *(F.coalesce(c.cast("double"), F.lit(UNKNOWN)).alias(n) for n, c in past.items()))


def fit(cells: DataFrame) -> PipelineModel:
    """Learn speed classes from cells that :func:`with_past` made."""
    # The metadata fixes the number of classes, however few of them occur.
    classes = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": NUM_CLASSES}}
    gathered = VectorAssembler(inputCols=[c for c in cells.columns if c not in _KEPT], outputCol="past")
    forest = RandomForestClassifier(featuresCol="past", numTrees=TREES, maxDepth=DEPTH, seed=1)
    rows = gathered.transform(cells).select("past", F.col("speed_class").cast("double").alias("label", metadata=classes))
    return PipelineModel([gathered, forest.fit(rows)])


def forecast(cells: DataFrame, model: PipelineModel) -> DataFrame:
    """``monitor_id``, ``minute``, ``actual_class`` and ``predicted_class`` of each row of ``cells``."""
    return model.transform(cells).select(
        "monitor_id", "minute", F.col("speed_class").alias("actual_class"), F.col("prediction").cast("int").alias("predicted_class"))
