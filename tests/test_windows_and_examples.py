"""Sliding windows, minute cells and example vectors on hand-built readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadspeed.operators import features as X
from roadspeed.operators import split as SP
from roadspeed.operators import windows as W
from roadspeed.plans.training import export_lines

UTC = dt.timezone.utc


def at(h, m, s=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def readings(spark, rows):
    data = [(0, i, mid, speed, ts) for i, (mid, ts, speed) in enumerate(rows)]
    return spark.createDataFrame(
        data, "partition_id int, msg_offset bigint, monitor_id string, speed int, event_time timestamp"
    )


# Readings made up for the test: overwrites within a minute, a reading on a
# window edge, and one whose windows end on the next day.
READINGS = [
    ("0001", at(10, 0, 5), 40), ("0001", at(10, 0, 15), 50), ("0001", at(10, 0, 35), 10),
    ("0001", at(10, 0, 45), 20), ("0001", at(10, 0, 55), 30),
    ("0002", at(10, 0, 10), 60),
    ("0003", at(23, 59, 55), 7),
]


def test_minutes_reached_are_those_of_the_windows(spark):
    # Every second around a minute's end, made up for the test.
    rows = readings(spark, READINGS + [("0004", at(10, m, s), 1) for m in (0, 1) for s in range(60)])
    ends = W.window_totals(rows).select("monitor_id", F.date_trunc("minute", "window_end").alias("minute")).distinct()
    assert sorted(W.minutes_reached(rows).collect()) == sorted(ends.collect())


def test_each_reading_lands_in_two_windows(spark):
    totals = W.window_totals(readings(spark, READINGS))
    got = {(r["monitor_id"], r["window_end"].strftime("%d %H:%M:%S")): (r["speed_sum"], r["vehicle_count"])
           for r in totals.collect()}
    assert got == {
        ("0001", "01 10:00:10"): (40, 1), ("0001", "01 10:00:20"): (90, 2),
        ("0001", "01 10:00:30"): (50, 1), ("0001", "01 10:00:40"): (10, 1),
        ("0001", "01 10:00:50"): (30, 2), ("0001", "01 10:01:00"): (50, 2),
        ("0001", "01 10:01:10"): (30, 1),
        ("0002", "01 10:00:20"): (60, 1), ("0002", "01 10:00:30"): (60, 1),
        ("0003", "02 00:00:00"): (7, 1), ("0003", "02 00:00:10"): (7, 1),
    }
    assert totals.agg(F.sum("vehicle_count")).first()[0] == 2 * len(READINGS)


def test_a_minute_keeps_its_last_window_not_its_total(spark):
    cells = W.minute_cells(readings(spark, READINGS))
    got = {(r["monitor_id"], r["minute"].strftime("%d %H%M")): (r["speed_sum"], r["vehicle_count"])
           for r in cells.collect()}
    assert got == {("0001", "01 1000"): (30, 2), ("0001", "01 1001"): (30, 1),
                   ("0002", "01 1000"): (60, 1), ("0003", "02 0000"): (7, 1)}


def test_minute_cells_are_the_last_windows_from_one_aggregation(spark):
    # Readings made up for the test: all sets of 10-second steps in which a monitor may report, and one before 1970.
    rows = [(f"{steps:03d}", at(10, 0, 0) + dt.timedelta(seconds=10 * k + steps % 10), steps + k)
            for steps in range(1, 512) for k in range(9) if steps >> k & 1]
    rows = readings(spark, rows + [("old", dt.datetime(1969, 12, 31, 23, 59, 41, 5, tzinfo=dt.timezone.utc), -3)])
    cells = W.minute_cells(rows)
    want = sorted(W.minute_last_window(W.window_totals(rows)).collect())
    assert sorted(cells.collect()) == want
    from_buckets = W.minute_cells_from_buckets(W.bucket_totals(rows))
    assert sorted(from_buckets.collect()) == want
    # One shuffle, of one row per cell: windows are not kept apart before it.
    assert cells._jdf.queryExecution().sparkPlan().toString().count("keys=[monitor_id") == 2


def test_exact_minute_totals_count_each_reading_once(spark):
    totals = W.exact_minute_totals(readings(spark, READINGS))
    got = {(r["monitor_id"], r["minute"].strftime("%H%M")): (r["speed_sum"], r["vehicle_count"])
           for r in totals.collect()}
    assert got[("0001", "1000")] == (150, 5)
    assert totals.agg(F.sum("vehicle_count")).first()[0] == len(READINGS)


def test_late_readings_change_only_the_cells_they_touch(spark):
    rows = readings(spark, READINGS).withColumn("late", F.col("speed") == 20)
    changed = {(r["monitor_id"], r["minute"].strftime("%H%M")): tuple(r[2:])
               for r in W.late_reading_impact(rows).collect()}
    # Without the 10:00:45 reading the window ending 10:00:50 holds only the
    # 10:00:35 reading; minute 10:01 keeps its window ending 10:01:10.
    assert changed == {("0001", "1000"): (30, 2, 10, 1)}


def summary_of(spark, cells):
    rows = [(m, t, s, c) for m, t, s, c in cells]
    return W.minute_summary(spark.createDataFrame(
        rows, "monitor_id string, minute timestamp, speed_sum bigint, vehicle_count bigint"))


# A neighbour configuration and minute cells made up for the test.
LINKS = [("0005", "0003", 0), ("0005", "0004", 1), ("0005", "0005", 2), ("0005", "0006", 3),
         ("0005", "0007", 4), ("0015", "0013", 0), ("0015", "0014", 1), ("0015", "0015", 2),
         ("0015", "0016", 3), ("0015", "0017", 4)]

CELLS = [("0003", at(10, 0), 100, 2), ("0005", at(10, 0), 88, 3), ("0004", at(10, 1), 30, 1),
         ("0005", at(10, 1), 45, 1), ("0007", at(10, 2), 15, 2), ("0005", at(10, 3), 250, 2)]


def test_examples_follow_the_slot_layout(spark):
    links = spark.createDataFrame(LINKS + LINKS[:5], "target_id string, neighbour_id string, pos int")
    examples = X.build_examples(summary_of(spark, CELLS), links, at(10, 3))
    lines = [r["line"] for r in export_lines(examples).orderBy("target_id", "line_no").collect()]
    assert lines == [
        "(2.0,[-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0])",
        "(4.0,[-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,50.0,-1.0,29.33333396911621,-1.0,-1.0])",
        "(10.0,[50.0,-1.0,29.33333396911621,-1.0,-1.0,-1.0,30.0,45.0,-1.0,-1.0,-1.0,-1.0,-1.0,-1.0,7.5])",
    ]


def brute_force_examples(cells, links, as_of, hours=1, lags=3):
    """Examples by direct lookup: loop over targets, label minutes, lags, positions."""
    table = {(m, t): s / c for m, t, s, c in cells}
    by_target = {}
    for t, n, p in links:
        by_target.setdefault(t, {})[p] = n
    out = {}
    for target, positions in by_target.items():
        n = len(positions)
        for back in range(60 * hours - lags, -1, -1):
            label_minute = as_of - dt.timedelta(minutes=back)
            if (target, label_minute) not in table:
                continue
            feats = []
            for k in range(lags):
                minute = label_minute - dt.timedelta(minutes=lags - k)
                for pos in range(n):
                    v = table.get((positions[pos], minute))
                    feats.append(-1.0 if v is None else v)
            out[(target, label_minute)] = feats
    return out


def test_examples_equal_a_brute_force_lookup_on_a_random_hour(spark):
    import random

    rng = random.Random(7)
    monitors = ["0003", "0004", "0005", "0006", "0007", "0013", "0014", "0015", "0016", "0017"]
    cells = []
    for minute in range(0, 75):
        t = at(22, 50, day=1) + dt.timedelta(minutes=minute)  # crosses midnight
        for m in monitors:
            if rng.random() < 0.7:
                cells.append((m, t, rng.randint(0, 900), rng.randint(1, 9)))
    as_of = at(23, 59)
    links = spark.createDataFrame(LINKS, "target_id string, neighbour_id string, pos int")
    got = {(r["target_id"], r["label_minute"].replace(tzinfo=UTC)): r["features"]
           for r in X.build_examples(summary_of(spark, cells), links, as_of).collect()}
    want = brute_force_examples(cells, LINKS, as_of)
    assert set(got) == set(want)
    import struct

    for key, feats in want.items():
        rounded = [v if v == -1.0 else struct.unpack("f", struct.pack("f", v))[0] for v in feats]
        assert got[key] == rounded, key


def test_hash_split_is_independent_of_partitioning(spark):
    rows = [("0005", at(10, 0) + dt.timedelta(minutes=i), 1, [1.0]) for i in range(200)]
    ex = spark.createDataFrame(rows, "target_id string, label_minute timestamp, label int, features array<double>")
    one = {(r[0], r[1]): r[2] for r in SP.split_examples(ex.coalesce(1)).select(
        "target_id", "label_minute", "is_train").collect()}
    many = {(r[0], r[1]): r[2] for r in SP.split_examples(ex.repartition(7)).select(
        "target_id", "label_minute", "is_train").collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert 0.45 < share < 0.75


def test_split_hash_matches_the_stated_digest(spark):
    import hashlib

    minute = dt.datetime.fromtimestamp(1715731200, tz=UTC)
    ex = spark.createDataFrame([("0005", minute, 1, [1.0])],
                               "target_id string, label_minute timestamp, label int, features array<double>")
    digest = hashlib.md5(b"11|0005|1715731200").hexdigest()
    expected = int(digest[:8], 16) % 100 < 60
    assert SP.split_examples(ex).first()["is_train"] == expected


def test_neighbour_lists_are_checked(spark):
    links = spark.createDataFrame(
        LINKS + [("0012", "0011", 1), ("0012", "0011", 3), ("0012", "0010", 0), ("0012", "0012", 2),
                 ("0020", "0019", 0), ("0020", "0021", 0), ("0030", "0031", 1), ("0030", "0032", 2)],
        "target_id string, neighbour_id string, pos int")
    got = {r["target_id"]: (r["n_positions"], r["lags_x_n"], r["includes_self"], r["status"])
           for r in X.validate_links(links).collect()}
    assert got == {"0005": (5, 15, True, "ok"), "0015": (5, 15, True, "ok"),
                   "0012": (4, 12, True, "duplicate_neighbour"),
                   "0020": (1, 3, False, "position_conflict"),
                   "0030": (2, 6, False, "position_gap")}


def test_windows_from_buckets_equal_windows_from_readings(spark):
    import random

    rng = random.Random(11)
    rows = [(f"{rng.randint(0, 3):04d}", at(10, 0) + dt.timedelta(seconds=rng.uniform(0, 600)),
             rng.randint(-5, 130)) for _ in range(3000)]
    r = readings(spark, rows)
    direct = sorted(map(tuple, W.window_totals(r).collect()))
    via = sorted(map(tuple, W.windows_from_buckets(W.bucket_totals(r)).collect()))
    assert direct == via
