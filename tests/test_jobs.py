"""Whole jobs over the stored tables: bounds, round trips, side effects."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import duck
from roadspeed.operators import readings as R
from roadspeed.plans import feed, feed_sql, training
from roadspeed.sources import minute_store, models as MS


def test_quantiles_are_within_the_rank_bound(spark, medium):
    approx = {r["monitor_id"]: r for r in feed.approx_speed_quantiles(spark, medium).collect()}
    speeds = {}
    for r in feed.readings(spark, medium).select("monitor_id", "speed").collect():
        speeds.setdefault(r[0], []).append(r[1])
    for monitor, values in speeds.items():
        values.sort()
        n = len(values)
        row = approx[monitor]
        assert row["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (monitor, col)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (monitor, col)


def test_active_monitor_estimates_are_within_five_percent(spark, medium):
    con = duck(medium)
    exact = dict(con.sql(
        "WITH " + feed_sql.READINGS_CTE + " SELECT t_us // 60000000 * 60, "
        "count(DISTINCT monitor_id) FROM readings GROUP BY ALL").fetchall())
    for r in feed.approx_active_monitors_per_minute(spark, medium).select(
            F.unix_seconds("minute").alias("m"), "active_monitors").collect():
        want = exact[r["m"]]
        assert abs(r["active_monitors"] - want) <= max(1, 0.05 * want)


def test_backfill_twice_gives_the_same_table(spark, small, scratch):
    first = feed.backfill_minute_stats(spark, small, scratch)
    rows = sorted(map(tuple, first.collect()))
    second = feed.backfill_minute_stats(spark, small, scratch)
    assert sorted(map(tuple, second.collect())) == rows
    days = sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "minute_stats", "day=*")))
    assert days == ["day=2024-05-14", "day=2024-05-15"]
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() > 0
    one_day = minute_store.scan(spark, os.path.join(scratch, "minute_stats"), days=["2024-05-15"],
                                monitors=["0005", "no-such-monitor"])
    assert {r["monitor_id"] for r in one_day.collect()} == {"0005"}


def test_published_messages_read_back_to_the_same_readings(spark, small):
    published = feed.publish_speed_messages(spark, small)
    back = R.to_readings(published.select(
        F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("msg_offset"),
        F.col("event_time").alias("arrival_time"), "event_time", "value"))
    want = sorted(map(tuple, feed.readings(spark, small).select("monitor_id", "speed").collect()))
    assert sorted(map(tuple, back.select("monitor_id", "speed").collect())) == want


def test_training_run_writes_everything_it_promises(spark, medium, scratch):
    metrics, models, as_of, workspace, _ = training.train_models(spark, medium, scratch)
    rows = metrics.collect()
    assert rows, "at least one target trains at this size"
    for r in rows:
        assert r["n_train"] > 0 and r["n_test"] > 0
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["accepted"] == (r["accuracy"] > 0.4)
    accepted = [r for r in rows if r["accepted"]]
    stamp = as_of.strftime("%Y%m%d%H%M%S")
    for r in accepted:
        path = os.path.join(workspace, "models", f"model{r['target_id']}_{stamp}")
        assert MS.load_model(spark, path).count() == 1
    registry = MS.read_registry(spark, os.path.join(workspace, "registry"))
    assert {r["target_id"] for r in registry.collect()} == {r["target_id"] for r in accepted}
    texts = glob.glob(os.path.join(workspace, "examples", "target_id=*"))
    assert len(texts) >= len(rows)
    for folder in texts:
        lines = spark.read.text(folder).collect()
        assert all(line[0].startswith("(") and line[0].endswith("])") for line in lines)


def test_forecasts_come_only_from_accepted_targets(spark, medium):
    forecasts = training.forecast_next_minute(spark, medium).collect()
    for r in forecasts:
        assert 0 <= r["predicted_class"] <= 10
    metrics = training.train_congestion_models(spark, medium).collect()
    accepted = {r["target_id"] for r in metrics if r["accepted"]}
    assert {r["target_id"] for r in forecasts} <= accepted


def test_holdout_accuracy_is_correct_over_n_test(spark, medium):
    for r in training.holdout_accuracy(spark, medium).collect():
        assert r["n_test"] > 0
        assert r["accuracy"] == r["correct"] / r["n_test"]


def test_fitted_models_have_eleven_classes_per_slot(spark, medium):
    coefficients = training.fit_speed_class_model(spark, medium)
    counts = coefficients.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("slot").alias("max_slot"),
        F.countDistinct("class").alias("classes")).collect()
    trainable = {r["target_id"] for r in training.trainable_targets(spark, medium).collect()
                 if r["trainable"]}
    assert {r["target_id"] for r in counts} == trainable
    for r in counts:
        assert r["classes"] == 11 and r["n"] == 11 * (r["max_slot"] + 1)


def test_training_from_the_stored_minute_table_matches_the_feed(spark, medium, scratch):
    from roadspeed.operators import features as X

    feed.backfill_minute_stats(spark, medium, scratch)
    as_of = training.resolve_as_of(spark, medium)
    store = os.path.join(scratch, "minute_stats")
    from_store = training.lookback_summary(spark, medium, as_of, store=store)
    from_feed = training.lookback_summary(spark, medium, as_of)
    assert sorted(map(tuple, from_store.collect())) == sorted(map(tuple, from_feed.collect()))
    links = training.links(spark, medium)
    a = X.build_examples(from_store, links, as_of).collect()
    b = X.build_examples(from_feed, links, as_of).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_backtest_compares_models_with_persistence_on_the_same_minutes(spark, medium):
    rows = training.forecast_accuracy_backtest(spark, medium).collect()
    accepted = {r["target_id"]: r for r in training.train_congestion_models(spark, medium).collect()
                if r["accepted"]}
    assert {r["target_id"] for r in rows} == set(accepted)
    for r in rows:
        assert 0 <= r["model_correct"] <= r["examples"]
        assert 0 <= r["persistence_correct"] <= r["examples"]
        assert r["model_accuracy"] == r["model_correct"] / r["examples"]
    for target, metric in accepted.items():
        assert sum(r["examples"] for r in rows if r["target_id"] == target) == metric["n_test"]
        correct = sum(r["model_correct"] for r in rows if r["target_id"] == target)
        assert correct / metric["n_test"] == metric["accuracy"]
