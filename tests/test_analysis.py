"""Correlated neighbours, quantiles of periods, missing minutes and speed levels against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from roadspeed.operators import correlation, gaps, levels
from roadspeed.operators.features import build_examples
from roadspeed.plans import analysis, feed
from roadspeed.session import prepare_session
from roadspeed.sources import minute_store

START = dt.datetime(2024, 5, 13, 22, 0)
SUMMARY = "monitor_id string, minute timestamp, avg_speed double"


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def test_partners_over_several_blocks_and_days(spark):
    """Made-up series: followers of monitor 0, one that never changes, one that doesn't where others have cells."""
    prepare_session(spark)
    draw = random.Random(3)
    lead = [draw.uniform(5, 90) for _ in range(3000)]
    series = {"0": dict(enumerate(lead))}
    for i in range(1, 9):
        series[str(i)] = {t: float(np.float32(lead[t - i % 3 - 1] + draw.gauss(0, 4 * i))) for t in range(3, 3000) if draw.random() < 0.6}
    series["same"] = {t: 50.0 for t in range(0, 3000, 2)}
    series["rare"] = {t: 20.0 + (t >= 40) for t in range(40)} | {5000: 90.0}
    rows = [(name, at(t), v) for name, values in series.items() for t, v in values.items()]
    got = collections.defaultdict(list)
    for r in correlation.best_partners(spark.createDataFrame(rows, SUMMARY), block=4).collect():
        got[r["target_id"]].append((-r["correlation"], r["neighbour_id"]))
    for name, own in series.items():
        want = []
        for other, values in series.items():
            found = []
            for lag in (1, 2, 3):
                common = [t for t in own if t - lag in values]
                x, y = [own[t] for t in common], [values[t - lag] for t in common]
                if other != name and len(common) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                    found.append(round(float(np.corrcoef(x, y)[0, 1]), 6))
            want += [(-max(found), other)] if found else []
        assert sorted(got[name]) == sorted(want)[:4], name
    assert not got["same"] and not got["rare"]


def test_quantiles_of_periods_keep_their_error_bound(spark, small, scratch):
    speeds = collections.defaultdict(list)
    for r in feed.readings(spark, small).collect():
        for period, start in (("hour", r["event_time"].replace(minute=0, second=0, microsecond=0)),
                              ("day", r["event_time"].replace(hour=0, minute=0, second=0, microsecond=0))):
            speeds[r["monitor_id"], period, start].append(r["speed"])
    found = analysis.speed_quantiles_by_period(spark, small, scratch).collect()
    assert {(r["monitor_id"], r["period"], r["period_start"]) for r in found} == set(speeds)
    for r in found:
        own = np.array(speeds[r["monitor_id"], r["period"], r["period_start"]])
        assert r["readings"] == len(own)
        for value, q in ((r["p50"], 0.5), (r["p90"], 0.9)):
            assert value in own
            assert (own < value).sum() <= (q + 0.01) * len(own) and (own <= value).sum() >= (q - 0.01) * len(own)


def test_missing_minutes_are_filled_and_better_than_the_mean(spark, small, scratch):
    cells = {(r["monitor_id"], r["minute"]): r["avg_speed"] for r in feed.minute_summary_all(spark, small).collect()}
    rows = analysis.estimate_missing_minutes(spark, small, scratch).collect()
    spans = collections.defaultdict(list)
    for monitor, minute in cells:
        spans[monitor].append(minute)
    step = dt.timedelta(minutes=1)
    missing = {(m, min(t) + i * step) for m, t in spans.items() for i in range((max(t) - min(t)) // step)} - set(cells)
    assert {(r["monitor_id"], r["minute"]) for r in rows if r["actual_speed"] is None} == missing
    tested = {(r["monitor_id"], r["minute"]): r for r in rows if r["actual_speed"] is not None}
    assert 0.05 < len(tested) / len(cells) < 0.15
    others = collections.defaultdict(list)
    for (monitor, minute), speed in cells.items():
        if (monitor, minute) not in tested:
            others[monitor].append(speed)
    errors = [(abs(r["estimated_speed"] - r["actual_speed"]), abs(np.mean(others[m]) - r["actual_speed"]))
              for (m, _), r in tested.items() if others[m]]
    own, mean = np.mean(errors, axis=0)
    assert own < 0.6 * mean
    history = minute_store.read_days(spark, os.path.join(scratch, "minute_history")).collect()
    assert {(r["monitor_id"], r["minute"]): r["avg_speed"] for r in history if not r["estimated"]} == cells
    assert {(r["monitor_id"], r["minute"]) for r in history if r["estimated"]} == missing


def test_no_held_out_cell_affects_an_estimate(spark):
    """A monitor whose cells are all held out gets the mean of the others."""
    prepare_session(spark)
    rows = [("a", at(i), float(i)) for i in range(60)]
    table = spark.createDataFrame(rows, SUMMARY)
    out = {r["minute"] for r in table.where(gaps.held_out()).collect()}
    only = [("b", at(i), 1000.0) for i in range(200)]
    only = spark.createDataFrame(only, SUMMARY).where(gaps.held_out()).limit(1)
    found = {(r["monitor_id"], r["minute"]): r["estimated_speed"] for r in gaps.held_out_minutes(table.unionAll(only)).collect()}
    kept = [float(i) for i in range(60) if at(i) not in out]
    alone = next(v for (m, _), v in found.items() if m == "b")
    assert alone == pytest.approx(np.mean(kept)) and len(found) == len(out) + 1


def plain_cut(values, penalty):
    """Every possible cut, the cheapest by the stated order."""
    n = len(values)
    options = []
    for k in range(n):
        for inner in itertools.combinations(range(1, n), k):
            starts = [0, *inner]
            runs = [values[a:b] for a, b in zip(starts, [*inner, n])]
            cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * len(runs)
            options.append((round(cost, 6), len(runs), starts))
    return min(options)[2]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=9), st.sampled_from([0.5, 2.0, 9.0]))
def test_levels_are_the_cheapest_cut(values, penalty):
    values = np.array(values, dtype=float)
    assert levels.cut(values, penalty) == plain_cut(values, penalty)


def test_every_cell_is_in_one_run(spark, small):
    cells = collections.defaultdict(list)
    for r in feed.minute_summary_all(spark, small).collect():
        cells[r["monitor_id"]].append((r["minute"], min(max(r["avg_speed"], 0.0), 100.0)))
    runs = collections.defaultdict(list)
    for r in analysis.find_speed_level_changes(spark, small).collect():
        runs[r["monitor_id"]].append(r)
    assert set(runs) == set(cells) and any(len(r) > 1 for r in runs.values())
    for monitor, own in cells.items():
        inside = [[v for t, v in own if r["start_minute"] <= t <= r["end_minute"]] for r in runs[monitor]]
        assert [len(v) for v in inside] == [r["cells"] for r in runs[monitor]] and sum(map(len, inside)) == len(own)
        assert [r["mean_speed"] for r in runs[monitor]] == pytest.approx([np.mean(v) for v in inside])
