"""Next-minute speed classes, forecast from published models while the feed is read.

The ingest keeps the minute cells.  Every micro-batch hands the cells it touched
to the targets that list their monitor, as files which a second query streams.
That query holds each target's recent cells in state and puts out a feature
vector for every minute that a changed cell bears on, with the class that came
true once the target's own cell arrives; so a late reading corrects earlier
forecasts.  State covers the lateness allowance and no more.  The models are
read from their saved folders and applied in Spark SQL.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadspeed.operators import training as TR
from roadspeed.operators.features import LAGS, MISSING, usable_links
from roadspeed.operators.windows import with_speed
from roadspeed.sources import minute_store
from roadspeed.sources.batch_folders import batch_folder
from roadspeed.streaming import ingest

KEYS = ["target_id", "forecast_minute"]
# The place of a target's own cell, which gives the class that came true.
OWN = -1

_CELLS = (
    "target_id string, n int, pos int, minute bigint, window_end timestamp, avg_speed double, "
    "speed_class int, batch_id bigint"
)
_COLUMNS = ["pos", "minute", "version", "avg_speed", "speed_class"]
_STATE = (
    "pos array<int>, minute array<bigint>, version array<bigint>, avg_speed array<double>, speed_class array<int>"
)
_VECTORS = "target_id string, minute bigint, features array<double>, actual_class int"


def listeners(links: DataFrame, models: DataFrame) -> DataFrame:
    """Which targets with a model each monitor's cells matter to, and at which position of their list."""
    lists = usable_links(links).join(models.select("target_id"), "target_id", "left_semi")
    own = lists.select("target_id", "n").distinct()
    return lists.select(F.col("neighbour_id").alias("monitor_id"), "target_id", "n", "pos").unionAll(
        own.select("target_id", "target_id", "n", F.lit(OWN)))


def _vectors(lags: int, keep_minutes: int):
    """The state function: a target's recent cells in, its changed feature vectors out."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches))
        # A minute's cell is the one of the latest window; on a tie the later batch knew more readings.
        new["version"] = new["window_end"].astype("datetime64[s]").astype("int64") * (1 << 31) + new["batch_id"]
        n = int(new["n"].iloc[0])
        kept = [pd.DataFrame(dict(zip(_COLUMNS, state.get)))] if state.exists else []
        cells = pd.concat([*kept, new[_COLUMNS]]).sort_values("version").drop_duplicates(["pos", "minute"], keep="last")

        own = cells["pos"] == OWN
        actual = dict(zip(cells["minute"][own], cells["speed_class"][own]))
        speeds = dict(zip(zip(cells["minute"][~own], cells["pos"][~own]), cells["avg_speed"][~own]))
        touched = new["minute"][new["pos"] == OWN].tolist()
        touched += [m + lag for m in new["minute"][new["pos"] != OWN].unique() for lag in range(1, lags + 1)]
        rows = []
        for minute in sorted(set(touched)):
            slots = [(minute - lag, pos) for lag in range(lags, 0, -1) for pos in range(n)]
            if any(slot in speeds for slot in slots):
                rows.append((key[0], minute, [speeds.get(slot, MISSING) for slot in slots], actual.get(minute)))

        recent = cells[cells["minute"] >= cells["minute"].max() - keep_minutes]
        state.update(tuple(recent[c].tolist() for c in _COLUMNS))
        found = pd.DataFrame(rows, columns=["target_id", "minute", "features", "actual_class"])
        yield found.astype({"actual_class": "Int32"})

    return update


def start_forecasts(
    messages: DataFrame,
    links: DataFrame,
    models: DataFrame,
    path: str,
    checkpoint: str,
    after,
    trigger: dict | None = None,
    lateness: str = ingest.LATENESS,
    lags: int = LAGS,
) -> list[StreamingQuery]:
    """Ingest ``messages`` and forecast the minutes after ``after`` for every target of ``models``.

    ``models`` is the model table, ``links`` the neighbour lists they were
    trained with.  Cells, their copies for the targets and the forecasts go
    below ``path``; :func:`read_forecasts` reads the result.  Run again with the
    same path and checkpoint, the queries resume where they stopped.
    """
    spark = messages.sparkSession
    wanted = listeners(links, models).checkpoint()
    dealt = os.path.join(path, "target_cells")

    def deal(cells: DataFrame, batch_id: int) -> None:
        near = cells.where(F.col("minute") >= F.lit(after) - F.make_dt_interval(mins=F.lit(lags)))
        rows = with_speed(near).join(wanted, "monitor_id").select(
            "target_id", "n", "pos", (F.unix_seconds("minute") / 60).cast("bigint").alias("minute"),
            "window_end", "avg_speed", "speed_class")
        # All cells of one target share a file, so the next query never sees half of a batch.
        rows.repartition(minute_store.BATCH_FILES, "target_id").write.mode("overwrite").parquet(
            batch_folder(dealt, batch_id))

    queries = ingest.start_ingest(
        messages, os.path.join(path, "cells"), checkpoint, os.path.join(path, "staged"), trigger, lateness, also=deal)
    if ingest.finite(trigger):
        ingest.finish(queries)
    spark.createDataFrame([], _CELLS).write.mode("append").partitionBy("batch_id").parquet(dealt)

    # A replayed batch rewrites its files; the new ones hold the same cells.
    cells = spark.readStream.schema(_CELLS).option("ignoreMissingFiles", "true").parquet(dealt)
    keep = int(pd.Timedelta(lateness).total_seconds() // 60) + lags + 2
    vectors = cells.groupBy("target_id").applyInPandasWithState(
        _vectors(lags, keep), _VECTORS, _STATE, "update", GroupStateTimeout.NoTimeout)
    due = vectors.withColumn("forecast_minute", F.timestamp_seconds(F.col("minute") * 60)).where(
        F.col("forecast_minute") > F.lit(after))
    forecasts = TR.predict(due, models).select(*KEYS, F.col("prediction").alias("predicted_class"), "actual_class")
    return [*queries, ingest.start_updates(
        forecasts, os.path.join(path, "forecasts"), os.path.join(checkpoint, "forecasts"), KEYS, trigger)]


def read_forecasts(spark, path: str) -> DataFrame:
    """One row per target and minute, up to the minute after the newest cell.

    A cell also gives features of the second and third minute after it; these
    forecasts are withheld until the feed has reached the minute before them.
    """
    newest = minute_store.resolve(spark, os.path.join(path, "cells")).agg(F.max("minute").alias("newest"))
    found = ingest.latest_updates(spark, os.path.join(path, "forecasts"), KEYS)
    limit = F.col("newest") + F.expr("INTERVAL 1 MINUTE")
    return found.join(F.broadcast(newest), F.col("forecast_minute") <= limit).drop("newest")
