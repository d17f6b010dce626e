"""Declared schemas of the input tables and of the tables the jobs write.

Sources are read with these schemas instead of inferring them, so a stream
can start on an empty folder and a changed file cannot silently change types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message feed: one JSON text per passing vehicle, identified by its
# source position (partition_id, msg_offset).
SPEED_MESSAGES = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Which monitors feed each target's features, in list order.
MONITOR_LINKS = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("neighbour_id", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# Export of the legacy key-value minute store.
CELL_DUMP = T.StructType(
    [
        T.StructField("cell_key", T.StringType()),
        T.StructField("cell_field", T.StringType()),
        T.StructField("cell_value", T.StringType()),
    ]
)

# Log of training runs.
MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)

TABLES = {
    "speed_messages": SPEED_MESSAGES,
    "monitor_links": MONITOR_LINKS,
    "cell_dump": CELL_DUMP,
    "model_runs": MODEL_RUNS,
}
