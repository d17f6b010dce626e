"""The streaming jobs survive stops and restarts and honour the lateness allowance."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from roadspeed.sources import minute_store
from roadspeed.sources.models import published_models
from roadspeed.streaming import outcomes

ONCE = {"availableNow": True}
UTC = dt.timezone.utc
ARROW_SCHEMA = pa.schema([
    ("partition_id", pa.int32()), ("msg_offset", pa.int64()),
    ("arrival_time", pa.timestamp("us", tz="UTC")), ("event_time", pa.timestamp("us", tz="UTC")),
    ("value", pa.string()),
])


def drop_file(folder, name, rows):
    table = pa.Table.from_pylist(
        [dict(zip(ARROW_SCHEMA.names, r)) for r in rows], schema=ARROW_SCHEMA)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.rename(tmp, os.path.join(folder, f"{name}.parquet"))


def run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def feed_rows(folder):
    table = pq.read_table(os.path.join(folder, "speed_messages.parquet")).to_pylist()
    return [tuple(r[c] for c in ARROW_SCHEMA.names) for r in table]


@given(st.lists(st.lists(st.integers(-40, 40)), max_size=6))
def test_seen_places_are_kept_as_separate_ranges(chunks):
    first = last = np.zeros(0, np.int64)
    seen: set[int] = set()
    for chunk in chunks:
        places = np.unique(np.array(chunk, dtype=np.int64))
        first, last, new = outcomes.add_places(first, last, places)
        assert set(places[new].tolist()) == set(chunk) - seen
        seen |= set(chunk)
        assert [p for a, b in zip(first, last) for p in range(a, b + 1)] == sorted(seen)
        assert len(first) == sum(p - 1 not in seen for p in seen)


def at(s, m=0):
    return dt.datetime(2024, 1, 1, 10, m, s, tzinfo=UTC)


def msg(offset, monitor, speed, when):
    # A made-up message for the test, stamped by its sensor.
    return (0, offset, when, when, f'{{"monitor_id":"{monitor}","speed":"{speed:03d}"}}')


def test_upsert_replay_changes_nothing_and_ties_go_to_the_later_batch(spark, scratch):
    path = os.path.join(scratch, "cells")
    schema = "monitor_id string, window_start timestamp, window_end timestamp, speed_sum bigint, vehicle_count bigint"
    end = at(50)
    first = spark.createDataFrame([("0001", at(30), end, 30, 2), ("0001", at(20), at(40), 10, 1)], schema)
    second = spark.createDataFrame([("0001", at(30), end, 90, 3)], schema)
    minute_store.upsert_batch(first, path, 0)
    minute_store.upsert_batch(second, path, 1)
    before = sorted(map(tuple, minute_store.resolve(spark, path).collect()))
    minute_store.upsert_batch(second, path, 1)  # replay of batch 1
    after = sorted(map(tuple, minute_store.resolve(spark, path).collect()))
    assert before == after
    assert [(r[0], r[3], r[4]) for r in after] == [("0001", 90, 3)]
    compacted = minute_store.compact(spark, path, os.path.join(scratch, "compacted"))
    assert [(r["speed_sum"], r["vehicle_count"]) for r in compacted.collect()] == [(90, 3)]
