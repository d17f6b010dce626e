"""Stored cells and messages survive reruns, late arrivals and odd texts (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadspeed.functions import messages as M
from roadspeed.operators import readings as R
from roadspeed.plans import feed, training
from roadspeed.session import prepare_session
from roadspeed.sources import minute_store, models

MESSAGES = "partition_id int, msg_offset bigint, arrival_time timestamp, event_time timestamp, value string"
CELLS = "monitor_id string, minute timestamp, window_end timestamp, speed_sum bigint, vehicle_count bigint"


def message(offset, time, value='{"monitor_id":"0005","speed":"047"}'):
    return (0, offset, time, time, value)


def test_backfill_of_one_day_keeps_the_next(spark, scratch):
    late, next_day = dt.datetime(2024, 5, 14, 23, 59, 55), dt.datetime(2024, 5, 15, 8, 0, 5)
    first, both = os.path.join(scratch, "first"), os.path.join(scratch, "both")
    rows = [message(1, late), message(2, next_day)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(os.path.join(both, "speed_messages.parquet"))
    spark.createDataFrame(rows[:1], MESSAGES).write.parquet(os.path.join(first, "speed_messages.parquet"))
    out = os.path.join(scratch, "out")
    before = sorted(feed.backfill_minute_stats(spark, both, out).collect())
    assert len(before) >= 2
    assert sorted(feed.backfill_minute_stats(spark, first, out).collect()) == before


def test_imported_cells_never_replace_stream_cells(spark, scratch):
    prepare_session(spark)
    schema = "monitor_id string, minute timestamp, window_end timestamp, speed_sum bigint, vehicle_count bigint"
    minute = dt.datetime(2024, 5, 14, 8, 0)
    later = minute + dt.timedelta(minutes=1)
    path = os.path.join(scratch, "table")
    minute_store.merge_days(spark.createDataFrame([("1", minute, minute + dt.timedelta(seconds=50), 90, 2)], schema), path)
    minute_store.merge_days(spark.createDataFrame([("1", minute, minute, 10, 1), ("1", later, later, 20, 1)], schema), path)
    found = minute_store.read_days(spark, path).select("speed_sum").orderBy("minute").collect()
    assert [r[0] for r in found] == [90, 20]


@pytest.mark.parametrize(
    ("value", "outcome"),
    [
        ('{"monitor_id":"1","speed":"5"}', M.VALID),
        (' {"monitor_id":"1","speed":5} ', M.VALID),
        ('{"monitor_id":"1","speed":"5","lane":1,"lane":2}', M.VALID),
        ('{"monitor_id":"1","speed":"5"} garbage', M.NOT_JSON),
        ('{"monitor_id":"1","speed":"5"}{"monitor_id":"1","speed":"5"}', M.NOT_JSON),
        ('{"monitor_id":"1","speed":"5"},{"monitor_id":"1"}', M.NOT_JSON),
        ('[{"monitor_id":"1","speed":"5"}]', M.NOT_JSON),
        ("", M.NOT_JSON),
    ],
)
def test_a_message_is_exactly_one_object(spark, value, outcome):
    prepare_session(spark)
    rows = spark.createDataFrame([message(1, dt.datetime(2024, 5, 14), value)], MESSAGES)
    assert R.classify(rows).first()["outcome"] == outcome
    assert (rows.select(M.parse_fields(F.col("value"))).first()[0] is None) == (outcome == M.NOT_JSON)


def test_a_second_training_run_replaces_the_first(spark, medium, scratch):
    runs = [training.train_models(spark, medium, scratch)[0].collect() for _ in range(2)]
    assert len(runs[0]) == len(runs[1]) > 0
    accepted = [r["target_id"] for r in runs[1] if r["accepted"]]
    registry = models.read_registry(spark, os.path.join(scratch, "registry")).collect()
    assert sorted(r["target_id"] for r in registry) == sorted(accepted)
    assert spark.read.parquet(os.path.join(scratch, "metrics")).count() == len(runs[1])
