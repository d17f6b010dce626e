"""Model fitting, scoring, gating, saving and the registry on hand-built data."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspeed.operators import features as X
from roadspeed.operators import runs as RU, shared_model
from roadspeed.operators import split as SP
from roadspeed.operators import training as TR
from roadspeed.operators import windows as W
from roadspeed.plans import feed, training as P
from roadspeed.sources import models as MS

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC)
LINKS = [("0005", m, p) for p, m in enumerate(["0003", "0004", "0005", "0006", "0007"])]


def summary(spark, cells):
    return W.minute_summary(spark.createDataFrame(
        cells, "monitor_id string, minute timestamp, speed_sum bigint, vehicle_count bigint"))


def links(spark, rows=LINKS):
    return spark.createDataFrame(rows, "target_id string, neighbour_id string, pos int")


def cyclic_cells(minutes=61, speeds=(5, 45, 85)):
    """Made-up minute cells whose speeds repeat 5, 45, 85 km/h at every monitor."""
    return [(m, START + dt.timedelta(minutes=i), speeds[i % len(speeds)], 1)
            for i in range(minutes) for m in ("0003", "0004", "0005", "0006", "0007")]


def test_fit_separates_separable_classes(spark):
    # Without an intercept, classes must differ in direction, not only in scale.
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, size=(20, 4)) + 10 * np.eye(4)[c] for c in range(3)])
    y = np.repeat([0, 4, 8], 20)
    rows = [(t, START + dt.timedelta(minutes=i), int(c), v.tolist())
            for t in ("0005", "it's") for i, (c, v) in enumerate(zip(y, x))]
    train = spark.createDataFrame(
        rows, "target_id string, label_minute timestamp, label int, features array<double>")
    models = TR.fit_models(train).cache()
    assert {r["target_id"]: len(r["coefficients"]) for r in models.collect()} == {"0005": 44, "it's": 44}
    assert all(1 <= r["iterations"] <= TR.MAX_ITER for r in models.collect())
    assert TR.predict(train, models).where("prediction != label").count() == 0


def test_learnable_pattern_is_learned_saved_and_reloaded(spark, scratch):
    as_of = START + dt.timedelta(minutes=60)
    ex = X.build_examples(summary(spark, cyclic_cells()), links(spark), as_of)
    assert ex.count() == 58
    assert {r[0] for r in ex.select("label").distinct().collect()} == {0, 4, 8}
    sp = SP.split_examples(ex)
    models = TR.fit_models(sp.where("is_train"))
    test = sp.where(~F.col("is_train"))
    acc = TR.accuracy(TR.predict(test, models)).first()
    assert acc["accuracy"] == 1.0
    path = os.path.join(scratch, "model0005")
    MS.save_models(models, [("0005", path)])
    reloaded = MS.load_model(spark, path)
    fresh = {r["label_minute"]: r["prediction"] for r in TR.predict(test, models).collect()}
    again = {r["label_minute"]: r["prediction"] for r in TR.predict(test, reloaded).collect()}
    assert fresh == again


def test_predictions_are_the_argmax_of_weights_times_features(spark):
    coefficients = [float(v) for v in np.arange(33) % 7 - 3]
    models = spark.createDataFrame([("t", 3, coefficients, 1)], TR.MODEL_SCHEMA)
    feats = [[1.0, 2.0, 3.0], [-1.0, -1.0, -1.0], [0.0, 0.0, 0.0], [5.0, -2.0, 0.5]]
    ex = spark.createDataFrame([("t", i, f) for i, f in enumerate(feats)],
                               "target_id string, label_minute int, features array<double>")
    got = {r["label_minute"]: r["prediction"] for r in TR.predict(ex, models).collect()}
    w = np.array(coefficients).reshape(11, 3)
    for i, f in enumerate(feats):
        assert got[i] == int(np.argmax(w @ np.array(f)))


def test_single_class_targets_still_fit_eleven_classes(spark):
    cells = [(m, START + dt.timedelta(minutes=i), 25, 1)
             for i in range(20) for m in ("0003", "0004", "0005", "0006", "0007")]
    as_of = START + dt.timedelta(minutes=19)
    ex = X.build_examples(summary(spark, cells), links(spark), as_of)
    models = TR.fit_models(ex)
    assert TR.coefficient_rows(models).count() == 11 * 15
    predicted = [r["prediction"] for r in TR.predict(ex, models).collect()]
    # The all-missing vector is exactly opposite the all-25 one, so without an
    # intercept one of them ties; every other example gets the only class seen.
    assert all(0 <= p <= 10 for p in predicted)
    assert sum(p == 2 for p in predicted) >= len(predicted) - 1


def test_targets_with_an_empty_side_are_not_trainable(spark):
    rows = [("a", START, 1, [1.0]), ("b", START, 1, [1.0]), ("b", START + dt.timedelta(minutes=1), -1, [1.0])]
    split = spark.createDataFrame(rows, "target_id string, label_minute timestamp, label int, features array<double>")
    split = split.withColumn("is_train", F.lit(True))
    targets = spark.createDataFrame([("a",), ("b",), ("c",)], "target_id string")
    got = {r["target_id"]: (r["n_train"], r["n_test"], r["trainable"])
           for r in SP.trainable_targets(split, targets).collect()}
    assert got == {"a": (1, 0, False), "b": (1, 0, False), "c": (0, 0, False)}


def test_gate_accepts_only_numbers_above_the_threshold(spark):
    values = [(0.25,), (0.4,), (0.75,), (math.nan,), (None,)]
    df = spark.createDataFrame(values, "accuracy double")
    assert [r[0] for r in df.select(TR.gate(F.col("accuracy"))).collect()] == [
        False, False, True, False, False]


def runs(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, target_id string, trained_at timestamp, n_train bigint, "
              "n_test bigint, accuracy double")


def test_registry_points_at_the_newest_accepted_model(spark):
    t = [dt.datetime(2024, 1, 2, 0, 30, tzinfo=UTC) + dt.timedelta(hours=h) for h in range(3)]
    log = runs(spark, [(1, "0005", t[0], 10, 5, 0.6), (2, "0005", t[1], 10, 5, 0.8),
                       (3, "0005", t[2], 10, 5, 0.2), (3, "0005", t[2], 10, 5, 0.2)])
    latest = RU.latest_per_target(RU.accepted_paths(log)).collect()
    assert [(r["run_id"], r["path"]) for r in latest] == [(2, "models/model0005_20240102013000")]
    entries = RU.registry_entries(log).orderBy("version").collect()
    assert [(r["run_id"], r["version"]) for r in entries] == [(1, 1), (2, 2)]
    assert RU.accepted_paths(log).where("run_id = 1").first()["path"] == "models/model0005_20240102003000"


def test_ties_on_training_time_go_to_the_larger_run(spark):
    t = dt.datetime(2024, 1, 2, 0, 30, tzinfo=UTC)
    log = runs(spark, [(7, "0005", t, 10, 5, 0.9), (9, "0005", t, 10, 5, 0.5)])
    assert RU.latest_per_target(RU.accepted_paths(log)).first()["run_id"] == 9
    before = RU.registered_as_of(RU.accepted_paths(log), t - dt.timedelta(seconds=1))
    assert before.count() == 0


def test_appending_the_same_entries_twice_keeps_one_copy(spark, scratch):
    t = dt.datetime(2024, 1, 2, 0, 30, tzinfo=UTC)
    entries = spark.createDataFrame([(None, "0005", t, 0.9, "models/model0005_20240102003000")],
                                    MS.REGISTRY_SCHEMA)
    path = os.path.join(scratch, "registry")
    MS.append_registry(spark, entries, path)
    MS.append_registry(spark, entries, path)
    assert MS.read_registry(spark, path).count() == 1


@pytest.mark.parametrize("share", [60])
def test_chronological_split_never_tests_before_training(spark, share):
    rows = [("0005", START + dt.timedelta(minutes=i), i % 3, [1.0]) for i in range(10)]
    ex = spark.createDataFrame(rows, "target_id string, label_minute timestamp, label int, features array<double>")
    sp = SP.chronological_split(ex, share).collect()
    train = [r["label_minute"] for r in sp if r["is_train"]]
    test = [r["label_minute"] for r in sp if not r["is_train"]]
    assert len(train) == 6 and max(train) < min(test)


def test_the_chance_of_heads(spark):
    cases = [(0, 0), (0, 5), (5, 5), (3, 7), (12, 16), (900, 2000), (1100, 2000)]
    found = spark.createDataFrame(cases, "heads bigint, tosses bigint").select(TR.heads_at_least(F.col("heads"), F.col("tosses"))).collect()
    for (heads, tosses), row in zip(cases, found):
        assert row[0] == pytest.approx(sum(math.comb(tosses, k) for k in range(heads, tosses + 1)) / 2**tosses, rel=1e-9)


def test_only_better_models_replace_registered_ones(spark, medium, scratch):
    found = {r["target_id"]: r for r in P.promote_better_models(spark, medium, out=scratch).collect()}
    before = MS.read_registry(spark, os.path.join(scratch, "candidates", "registry")).collect()
    after = MS.read_registry(spark, os.path.join(scratch, "registry")).collect()
    times = sorted({r["trained_at"] for r in after} | {r["trained_at"] for r in before})
    first = {r["target_id"] for r in after if r["trained_at"] == times[0]}
    candidates = {r["target_id"] for r in before}
    assert set(found) == first & candidates
    promoted = {t for t, r in found.items() if r["promoted"]}
    assert {r["target_id"] for r in after if r["trained_at"] > times[0]} == promoted | candidates - first
    for r in found.values():
        assert r["registered_correct"] - r["registered_only"] == r["candidate_correct"] - r["candidate_only"]
        assert r["n_test"] >= r["registered_correct"] + r["candidate_only"] and r["promoted"] == (r["p_value"] < 0.05)


def test_promotion_reads_the_feed_once(spark, small, scratch, monkeypatch):
    read, messages = [], feed.messages
    monkeypatch.setattr(feed, "messages", lambda *a: read.append(a) or messages(*a))
    P.promote_better_models(spark, small, out=scratch).collect()
    assert len(read) == 1


def test_shared_model_beats_the_last_and_the_usual_class(spark, medium):
    cells = collections.defaultdict(dict)
    for r in feed.minute_summary_all(spark, medium).collect():
        cells[r["monitor_id"]][r["minute"]] = r["speed_class"]
    first, last = min(min(c) for c in cells.values()), max(max(c) for c in cells.values())
    step = dt.timedelta(minutes=1)
    split_at = first + ((last - first) // step + 1) * 6 // 10 * step
    found = {(r["monitor_id"], r["minute"]): r for r in P.forecast_all_monitors(spark, medium).collect()}
    want = {(m, t): c for m, own in cells.items() for t, c in own.items() if t >= split_at and c >= 0}
    assert {k: r["actual_class"] for k, r in found.items()} == want | {(m, last + step): None for m in cells}
    assert all(0 <= r["predicted_class"] <= 10 for r in found.values())
    right = [0, 0, 0]
    for (monitor, minute), actual in want.items():
        own = cells[monitor]
        usual = collections.Counter(c for t, c in own.items() if t < split_at).most_common(1)
        before = [t for t in own if t < minute]
        right[0] += found[monitor, minute]["predicted_class"] == actual
        right[1] += bool(before) and own[max(before)] == actual
        right[2] += bool(usual) and usual[0][0] == actual
    assert right[0] > 1.1 * max(right[1:])


def test_only_earlier_cells_tell_a_monitors_past(spark):
    """Made-up speeds: changing a minute and all later ones leaves what was known before it."""
    rows = [("a", dt.datetime(2024, 5, 14, 8, i), 10.0 * i, i) for i in range(0, 12, 2)]
    changed = rows[:3] + [(m, t, 99.0, 9) for m, t, *_ in rows[3:]]
    schema = "monitor_id string, minute timestamp, avg_speed double, speed_class int"
    one, two = (shared_model.with_past(spark.createDataFrame(r, schema)).drop("speed_class").orderBy("minute").collect() for r in (rows, changed))
    assert one[:4] == two[:4] and one[4] != two[4]
    assert (one[3]["speed_1"], one[3]["age_1"], one[3]["mean_ever"], one[0]["speed_1"]) == (40.0, 2.0, 20.0, shared_model.UNKNOWN)
