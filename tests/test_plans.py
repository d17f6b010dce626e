"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io


from roadspeed.operators import readings as R
from roadspeed.plans import feed, training
from roadspeed.sources import tables


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_each_message_is_parsed_once(spark, small):
    text = plan_text(feed.readings(spark, small), "extended")
    physical = text[text.index("== Physical Plan =="):]
    assert physical.count("parseJson(") == 1


def test_each_message_is_matched_once(spark, small):
    text = plan_text(feed.readings(spark, small), "extended")
    physical = text[text.index("== Physical Plan =="):]
    assert physical.count('"monitor_id":"(') == 1


def test_look_back_range_reaches_the_parquet_scan(spark, small):
    as_of = dt.datetime(2024, 5, 15, 0, 30, tzinfo=dt.timezone.utc)
    text = plan_text(training.lookback_summary(spark, small, as_of))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "event_time" in pushed and "arrival_time" in pushed


def test_readings_shuffle_narrow_rows_only(spark, small):
    text = plan_text(feed.readings(spark, small))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert exchanges and all("value" not in line for line in exchanges)


def test_only_inputs_of_less_than_one_split_are_spread(spark):
    large = spark.range(0, 10**9, 1, numPartitions=2)
    assert tables.spread(large) is large
    small = spark.range(0, 1000, 1, numPartitions=2)
    assert tables.spread(small).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_offset_gaps_never_order_a_whole_partition(spark, small):
    text = plan_text(R.offset_gaps(feed.messages(spark, small)))
    windows = [line for line in text.splitlines() if "Arguments:" in line and "windowspecdefinition" in line]
    # One window orders offsets inside a block, the other orders block summaries.
    assert any("block" in line for line in windows)


def test_configuration_joins_are_broadcast(spark, small):
    as_of = dt.datetime(2024, 5, 15, 0, 30, tzinfo=dt.timezone.utc)
    summary = training.lookback_summary(spark, small, as_of)
    from roadspeed.operators import features as X

    examples = X.build_examples(summary, training.links(spark, small), as_of)
    examples.collect()  # adaptive execution settles the joins by measured sizes
    text = plan_text(examples)
    text = text[:text.index("Initial Plan")]
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_window_totals_use_partial_aggregation(spark, small):
    text = plan_text(feed.window_speed_totals(spark, small))
    assert "partial_sum" in text and "partial_count" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
