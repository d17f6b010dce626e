"""Reports over a few minute cells and messages, against rows worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import  spark_rows
from roadspeed.operators import features as X
from roadspeed.operators import jams, profiles as P, readings as R, windows as W
from roadspeed.session import prepare_session

START = dt.datetime(2024, 5, 14, 23, 58, tzinfo=dt.timezone.utc)


def minute(n):
    return f"{START + dt.timedelta(minutes=n):%Y-%m-%dT%H:%M}:00.000000"


def summary(spark, speeds):
    prepare_session(spark)
    rows = [(m, START + dt.timedelta(minutes=n), v, 1) for m, cells in speeds.items() for n, v in cells.items()]
    return W.minute_summary(spark.createDataFrame(
        rows, "monitor_id string, minute timestamp, speed_sum bigint, vehicle_count bigint"))


@pytest.fixture()
def cells(spark):
    """One monitor crosses midnight in a jam, falls silent for six minutes and comes back."""
    return summary(spark, {"a": {0: 30, 1: 10, 2: 5, 3: 25, 10: 15}, "b": {0: 50}})


def rows(df):
    return set(spark_rows(df, df.columns).elements())


def test_episodes_join_consecutive_congested_minutes(cells):
    assert rows(P.congestion_episodes(cells)) == {
        ("a", minute(1), minute(2), 2, 5.0), ("a", minute(10), minute(10), 1, 15.0)}


def test_silence_is_reported_from_five_minutes_on(cells):
    assert rows(P.silent_gaps(cells)) == {("a", minute(4), minute(9), 6)}
    assert rows(P.silent_gaps(cells, 7)) == set()


def test_coverage_counts_both_ends_of_the_span(cells):
    assert rows(P.coverage(cells)) == {
        ("a", minute(0), minute(10), 11, 5, round(5 / 11, 9)), ("b", minute(0), minute(0), 1, 1, 1.0)}


def test_top_monitors_are_ranked_by_congested_minutes(cells):
    assert rows(P.top_congested(cells)) == {(1, "a", 3, 5), (2, "b", 0, 1)}


def test_transitions_need_consecutive_minutes(cells):
    assert rows(P.class_transitions(cells)) == {("a", 3, 1, 1), ("a", 1, 0, 1), ("a", 0, 2, 1)}


def test_smoothing_looks_back_over_clock_minutes(cells):
    got = {(r[0], r[1]): r[3:] for r in rows(P.smoothed_speeds(cells))}
    assert got[("a", minute(3))] == (17.5, 4)
    assert got[("a", minute(10))] == (15.0, 1)


def test_neighbour_speed_leads_by_one_minute(spark):
    lead = {0: 10, 1: 40, 2: 20, 3: 90, 4: 30}
    both = summary(spark, {"n": lead, "t": {n + 1: v for n, v in lead.items()}})
    links = spark.createDataFrame([("t", "n", 0)], "target_id string, neighbour_id string, pos int")
    found = {r["lag_minutes"]: (r["pairs"], r["correlation"]) for r in X.lag_correlation(both, links).collect()}
    assert found[1] == (5, pytest.approx(1.0))
    assert found[2][0] == 4 and found[2][1] < 1


def message(partition, offset, late=0, speed=40):
    value = f'{{"monitor_id":"a","speed":"{speed}"}}'
    return (partition, offset, START + dt.timedelta(seconds=late), START, value)


def test_offsets_copies_and_lateness(spark):
    prepare_session(spark)
    sent = [message(0, 5), message(0, 5), message(0, 8, late=30), message(0, 9), message(1, 1, late=20)]
    feed = spark.createDataFrame(
        sent, "partition_id int, msg_offset bigint, arrival_time timestamp, event_time timestamp, value string")
    assert rows(R.offset_gaps(feed)) == {(0, 6, 7, 2)}
    assert R.dedup_messages(feed).count() == 4
    assert rows(R.lateness_stats(feed)) == {("a", 4, 30.0, 1, 0.25)}


def test_daily_and_hourly_reports_split_at_midnight(spark):
    prepare_session(spark)
    times = [(0, 10), (30, 20), (150, 60)]
    readings = spark.createDataFrame(
        [("a", v, START + dt.timedelta(seconds=s)) for s, v in times],
        "monitor_id string, speed int, event_time timestamp")
    table = W.minute_cells(readings)
    # Cells end at 23:58:20, 23:58:50 (the later one stays) and 00:00:50.
    assert rows(P.daily_activity(W.bucket_totals(readings), table)) == {
        ("a", "2024-05-14", 2, 15.0, 10, 20, 1), ("a", "2024-05-15", 1, 60.0, 60, 60, 1)}
    hourly = rows(P.hourly_profile(W.bucket_totals(readings), W.minute_summary(table)))
    assert hourly == {("a", 23, 2, 15.0, 1, 0, 0.0), ("a", 0, 1, 60.0, 1, 0, 0.0)}


LINKS = [("b", "a", 0), ("b", "c", 1), ("b", "b", 2), ("b", "a", 0)]


def test_a_jam_spreads_over_linked_monitors(spark):
    table = summary(spark, {
        "a": {0: 5, 1: 5, 9: 5},          # starts the jam; minute 9 is a jam of its own
        "b": {2: 19, 3: 10},              # follows a directly
        "c": {3: 10, 4: 20, 5: 10},       # 20 km/h isn't congested, so minute 5 stands apart
        "z": {2: 5},                      # not linked to anything
    })
    links = spark.createDataFrame(LINKS, "target_id string, neighbour_id string, pos int")
    assert rows(jams.trace_jams(table, links)) == {
        (minute(0), "a", minute(3), 3, 5), (minute(5), "c", minute(5), 1, 1),
        (minute(9), "a", minute(9), 1, 1), (minute(2), "z", minute(2), 1, 1)}
    assert jams.trace_jams(table.limit(0), links).count() == 0


def test_congestion_arrives_one_link_a_minute(spark):
    table = summary(spark, {
        "a": {0: 5, 1: 5, 2: 5, 9: 5},    # two outbreaks
        "b": {2: 5, 3: 5, 4: 5},          # entered from a at minute 2
        "c": {2: 5, 3: 5},                # breaks out by itself at minute 2, and is entered from b at 3
        "z": {0: 5, 2: 5},                # linked to nothing, with a minute in between
    })
    links = spark.createDataFrame(LINKS, "target_id string, neighbour_id string, pos int")
    assert rows(jams.jam_arrivals(table, links)) == {
        ("a", minute(0), "a", minute(0), 0), ("a", minute(0), "b", minute(2), 2), ("a", minute(0), "c", minute(3), 3),
        ("c", minute(2), "c", minute(2), 0), ("c", minute(2), "b", minute(3), 1),
        ("a", minute(9), "a", minute(9), 0), ("z", minute(0), "z", minute(0), 0), ("z", minute(2), "z", minute(2), 0)}
    assert jams.jam_arrivals(table.limit(0), links).count() == 0
