"""Jobs that build examples and train, score, gate and publish per-target models.

The look-back ends at ``as_of`` (default: the newest minute of the minute
table).  Only the readings that can reach that hour are scanned, the examples
of all targets come out of one plan, and every table used more than once is
cut from its lineage with ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.functions.formats import example_line
from roadspeed.operators import correlation, shared_model
from roadspeed.operators import features as X
from roadspeed.operators import runs as RU
from roadspeed.operators import split as SP
from roadspeed.operators import training as TR
from roadspeed.plans import feed
from roadspeed.session import job_folder, prepare_session
from roadspeed.sources import minute_store, models as MS, tables


def links(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbour configuration, read with its declared schema in a UTC session."""
    prepare_session(spark)
    return tables.monitor_links(spark, folder)


def resolve_as_of(spark: SparkSession, folder: str, as_of=None) -> dt.datetime:
    """The look-back end: ``as_of`` truncated to the minute, by default the newest minute."""
    if as_of is None:
        as_of = feed.latest_minute(spark, folder)
        if as_of is None:
            raise ValueError("the feed has no valid reading, so there is no as_of minute")
    return X.utc_minute(as_of)


def lookback_summary(
    spark: SparkSession, folder: str, as_of, hours=X.HOURS, lags=X.LAGS, store: str | None = None
):
    """Minute cells (with averages) that the look-back ending at ``as_of`` uses.

    From the stored day-partitioned minute table at ``store`` when given (only
    the touched days are read), else derived from the messages of that range.
    """
    lo, hi = X.cells_needed(as_of, hours, lags)
    if store is not None:
        return minute_store.scan_range(spark, store, lo, hi)
    return feed.minute_summary_between(spark, folder, lo, hi)


def examples(
    spark: SparkSession, folder: str, as_of=None, hours: int = X.HOURS, lags: int = X.LAGS
) -> DataFrame:
    """Training examples of every usable target over the look-back ending at ``as_of``."""
    as_of = resolve_as_of(spark, folder, as_of)
    # Labels and lagged features both read the look-back cells: store them once.
    summary = lookback_summary(spark, folder, as_of, hours, lags).checkpoint()
    return X.build_examples(summary, links(spark, folder), as_of, hours, lags)


def split(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Examples with their hash-split side."""
    return SP.split_examples(examples(spark, folder, as_of))


# ---------------------------------------------------------------- examples


def validate_neighbour_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's neighbour list, usable or not, with why."""
    return X.validate_links(links(spark, folder))


def build_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged-neighbour feature vectors labelled with the next minute's class."""
    return examples(spark, folder)


def align_neighbour_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Each example's neighbour averages laid out by lag and position."""
    as_of = resolve_as_of(spark, folder)
    summary = lookback_summary(spark, folder, as_of).checkpoint()
    ex = X.build_examples(summary, links(spark, folder), as_of)
    return X.align_lags(ex, summary, links(spark, folder))


def neighbour_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each neighbour's earlier speed with the target's, over the
    whole minute table, per target, position and lag."""
    summary = feed.minute_summary_all(spark, folder).checkpoint()
    return X.lag_correlation(summary, links(spark, folder))


def propose_neighbour_lists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A neighbour list for every monitor, found from the data and written for training.

    Lists itself and the four monitors whose speeds one to three minutes earlier
    correlate best with its own.  The table in ``out`` has the columns of
    ``monitor_links`` and is read like it.
    """
    out = out or job_folder(spark, "neighbour_lists")
    lists = correlation.neighbour_lists(feed.minute_summary_all(spark, folder).checkpoint()).checkpoint()
    lists.select("target_id", "neighbour_id", "pos").write.mode("overwrite").parquet(tables.table_path(out, "monitor_links"))
    return lists


def example_sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many feature slots fell back to the missing-value sentinel."""
    return X.sentinel_counts(examples(spark, folder))


def export_lines(ex: DataFrame) -> DataFrame:
    """Examples as numbered text lines per target, oldest first."""
    order = Window.partitionBy("target_id").orderBy("label_minute")
    return ex.select(
        "target_id",
        "label_minute",
        F.row_number().over(order).cast("bigint").alias("line_no"),
        example_line(F.col("label"), F.col("features")).alias("line"),
    )


def write_example_text(ex: DataFrame, path: str) -> None:
    """One text folder per target, lines in label-minute order.

    Rows are clustered by target and sorted by label minute within each
    task; the partitioned writer keeps that order inside every file.
    """
    (
        ex.select("target_id", "label_minute",
                  example_line(F.col("label"), F.col("features")).alias("line"))
        .repartition("target_id")
        .sortWithinPartitions("target_id", "label_minute")
        .drop("label_minute")
        .write.mode("overwrite")
        .partitionBy("target_id")
        .text(path)
    )


def export_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write each target's examples as text and return the numbered lines."""
    ex = examples(spark, folder).checkpoint()
    write_example_text(ex, os.path.join(job_folder(spark, "export"), "examples"))
    return export_lines(ex).select("target_id", "line_no", "line")


def split_examples_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of every example, from a hash of seed, target and minute."""
    return split(spark, folder).select("target_id", "label_minute", "label", "is_train")


def label_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Examples per target and label, with training counts and shares."""
    return SP.label_balance(split(spark, folder))


def trainable_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with at least one usable example on each side of the split."""
    return SP.trainable_targets(split(spark, folder), links(spark, folder))


# ---------------------------------------------------------------- models


def _fit_split(sp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Side counts of trainable targets and the models fitted on their train side."""
    counts = SP.side_counts(sp).where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    train = SP.usable(sp).where("is_train").join(counts.select("target_id"), "target_id", "left_semi")
    return counts, TR.fit_models(train)


def _test_side(sp: DataFrame) -> DataFrame:
    return SP.usable(sp).where(~F.col("is_train"))


def fitted_models(spark: SparkSession, folder: str, out: str | None = None):
    """Fit models of all trainable targets, save them, return (split, models)."""
    out = out or job_folder(spark, "fit")
    sp = split(spark, folder).checkpoint()
    _, models = _fit_split(sp)
    path = os.path.join(out, "models")
    models.write.mode("overwrite").parquet(path)
    return sp, spark.read.parquet(path)


def fit_speed_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of every trainable target's saved model, read back."""
    _, models = fitted_models(spark, folder)
    return TR.coefficient_rows(models).select("target_id", "class", "slot", "coefficient")


def predict_speed_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every held-out example, from the saved models."""
    sp, models = fitted_models(spark, folder)
    return TR.predict(_test_side(sp), models).select(
        "target_id", "label_minute", "label", "prediction"
    )


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each target's held-out examples predicted exactly."""
    sp, models = fitted_models(spark, folder)
    return TR.accuracy(TR.predict(_test_side(sp), models))


def publish(models: DataFrame, workspace: str) -> None:
    """Save each model under its versioned folder in ``workspace`` and append it to the registry there."""
    models = models.checkpoint()
    path = RU.model_path(os.path.join(workspace, "models"), F.col("target_id"), F.col("trained_at"))
    entries = models.select(F.lit(None).cast("bigint").alias("run_id"), "target_id", "trained_at", "accuracy", path.alias("path"))
    # One small row per target: the list of folders to write.
    MS.save_models(models, [(r["target_id"], r["path"]) for r in entries.select("target_id", "path").collect()])
    MS.append_registry(models.sparkSession, entries, os.path.join(workspace, "registry"))


def train_models(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of=None,
    threshold: float = TR.THRESHOLD,
    store: str | None = None,
    cells: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, dt.datetime, str, DataFrame]:
    """The full training run for every target.

    Builds the examples, exports them as text, splits them, fits one model per
    trainable target, scores the held-out side, gates on accuracy, saves each
    accepted model under ``<workspace>/models/model<id>_<yyyyMMddHHmmss>``,
    appends it to the registry and writes the metrics of every trained target.
    A second run for the same ``as_of`` replaces the metrics of the first.
    With ``store`` (a day-partitioned minute table such as a backfill or a
    compacted ingest writes) the look-back cells are read from it, with ``cells``
    (the minute table with averages) they are taken from there.
    Returns (metrics, models, as_of, workspace, summary), the last being the
    look-back's minute table, stored so later steps reuse it.
    """
    workspace = workspace or job_folder(spark, "train")
    as_of = resolve_as_of(spark, folder, as_of)
    if cells is None:
        summary = lookback_summary(spark, folder, as_of, store=store)
    else:
        summary = cells.where(F.col("minute").between(*map(F.lit, X.cells_needed(as_of))))
    summary = summary.checkpoint()
    ex = X.build_examples(summary, links(spark, folder), as_of).where(F.col("label") >= 0)
    ex = ex.checkpoint()
    write_example_text(ex, os.path.join(workspace, "examples"))
    sp = SP.split_examples(ex).checkpoint()
    counts, models = _fit_split(sp)
    models_path = os.path.join(workspace, "fitted")
    models.write.mode("overwrite").parquet(models_path)
    models = spark.read.parquet(models_path)

    acc = TR.accuracy(TR.predict(_test_side(sp), models)).select("target_id", "accuracy")
    metrics = (
        counts.join(acc, "target_id", "left")
        .select(
            "target_id",
            F.lit(as_of).alias("trained_at"),
            F.col("n_train").cast("bigint").alias("n_train"),
            F.col("n_test").cast("bigint").alias("n_test"),
            "accuracy",
        )
        .withColumn("accepted", TR.gate(F.col("accuracy"), threshold))
    )
    metrics_path = os.path.join(workspace, "metrics")
    run_path = os.path.join(metrics_path, f"run={as_of:%Y%m%d%H%M%S}")
    metrics.write.mode("overwrite").parquet(run_path)
    metrics = spark.read.parquet(run_path)

    accepted = metrics.where("accepted").select("target_id", "trained_at", "accuracy")
    publish(models.join(accepted, "target_id"), workspace)
    return metrics, models, as_of, workspace, summary


def train_congestion_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, gate and publish one model per target; the run's metrics."""
    metrics = train_models(spark, folder)[0]
    return metrics.select("target_id", "trained_at", "n_train", "n_test", "accuracy", "accepted")


def forecast_next_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Next-minute speed class of every accepted target from its fresh model."""
    metrics, models, as_of, _, summary = train_models(spark, folder)
    published = models.join(metrics.where("accepted"), "target_id", "left_semi")
    label_minute = as_of + dt.timedelta(minutes=1)
    vectors = X.feature_vector(summary, links(spark, folder), label_minute)
    return TR.predict(vectors, published).select(
        "target_id",
        F.col("label_minute").alias("forecast_minute"),
        F.col("prediction").alias("predicted_class"),
    )


def forecast_accuracy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted models against the persistence forecast, per target and UTC day.

    Runs a training run, then scores each accepted target's model and the
    forecast "the next minute keeps the current class" on the same held-out
    label minutes (a missing previous cell counts as wrong).  One row per
    accepted target and day of label minute: examples, correct forecasts of
    each kind and both accuracies, so a model that does not beat persistence
    stands out.
    """
    metrics, models, as_of, _, summary = train_models(spark, folder)
    accepted = metrics.where("accepted").select("target_id")
    ex = X.build_examples(summary, links(spark, folder), as_of).join(
        accepted, "target_id", "left_semi"
    )
    test = _test_side(SP.split_examples(ex))
    previous = summary.select(
        F.col("monitor_id").alias("target_id"),
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("label_minute"),
        F.col("speed_class").alias("persisted"),
    )
    scored = TR.predict(test, models).join(previous, ["target_id", "label_minute"], "left")
    return (
        scored.groupBy("target_id", F.to_date("label_minute").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("examples"),
            F.count_if(F.col("prediction") == F.col("label")).alias("model_correct"),
            F.count_if(F.col("persisted") == F.col("label")).alias("persistence_correct"),
        )
        .withColumn("model_accuracy", F.col("model_correct") / F.col("examples"))
        .withColumn("persistence_accuracy", F.col("persistence_correct") / F.col("examples"))
    )


def chronological_split_training(spark: SparkSession, folder: str) -> DataFrame:
    """Per-target models trained on the older 60% of examples, tested on the rest."""
    ex = SP.usable(examples(spark, folder))
    sp = SP.chronological_split(ex).checkpoint()
    counts, models = _fit_split(sp)
    last_train = sp.where("is_train").groupBy("target_id").agg(
        F.max("label_minute").alias("last_train_minute")
    )
    acc = TR.accuracy(TR.predict(_test_side(sp), models)).select("target_id", "accuracy")
    return (
        counts.join(last_train, "target_id")
        .join(acc, "target_id", "left")
        .select(
            "target_id",
            F.col("n_train").cast("bigint").alias("n_train"),
            F.col("n_test").cast("bigint").alias("n_test"),
            "last_train_minute",
            "accuracy",
        )
        .withColumn("accepted", TR.gate(F.col("accuracy")))
    )


def persistence_baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of 'the next minute keeps the current class' on the test side."""
    as_of = resolve_as_of(spark, folder)
    summary = lookback_summary(spark, folder, as_of).checkpoint()
    ex = X.build_examples(summary, links(spark, folder), as_of)
    test = _test_side(SP.split_examples(ex))
    previous = summary.select(
        F.col("monitor_id").alias("target_id"),
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("label_minute"),
        F.col("speed_class").alias("baseline"),
    )
    scored = test.join(previous, ["target_id", "label_minute"], "left")
    return (
        scored.groupBy("target_id")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count_if(F.col("baseline") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n_test"))
        .withColumn("accepted", TR.gate(F.col("accuracy")))
    )


def promote_better_models(
    spark: SparkSession, folder: str, registered_at=None, candidate_at=None, out: str | None = None
) -> DataFrame:
    """Replace registered models by newer ones that forecast later minutes better beyond chance.

    Models are trained at ``registered_at`` (default: an hour after the first
    minute) and registered in ``out``, then again at ``candidate_at`` (default:
    half an hour later).  Both are tested on all minutes after that.  A better
    candidate is saved and registered, as is one whose target has no model yet;
    all other registered models stay.  One row per tested target.
    """
    out = out or job_folder(spark, "promotion")
    # Both training runs and the test use these cells, so the feed is decoded once.
    cells = feed.minute_summary_all(spark, folder).checkpoint()
    bounds = cells.agg(F.unix_seconds(F.min("minute")), F.unix_seconds(F.max("minute"))).first()
    if bounds[0] is None:
        raise ValueError("the feed has no valid reading, so there is nothing to train on")
    first, latest = (dt.datetime.fromtimestamp(t, tz=dt.timezone.utc) for t in bounds)
    registered_at = first + dt.timedelta(hours=1) if registered_at is None else X.utc_minute(registered_at)
    candidate_at = registered_at + dt.timedelta(minutes=30) if candidate_at is None else X.utc_minute(candidate_at)
    apart = os.path.join(out, "candidates")
    train_models(spark, folder, out, registered_at, cells=cells)
    train_models(spark, folder, apart, candidate_at, cells=cells)
    registered, candidates = (MS.published_models(spark, os.path.join(w, "registry")) for w in (out, apart))

    hours = int((latest - candidate_at) / dt.timedelta(hours=1)) + 2
    later = cells.where(F.col("minute") >= F.lit(candidate_at - dt.timedelta(minutes=X.LAGS)))
    # Only targets with both models are tested.
    tested = links(spark, folder).join(registered, "target_id", "left_semi").join(candidates, "target_id", "left_semi")
    test = X.build_examples(later, tested, latest, hours).where(F.col("label_minute") > F.lit(candidate_at))
    found = TR.compare_models(SP.usable(test), registered, candidates).checkpoint()

    better = candidates.join(found.where("promoted"), "target_id", "left_semi")
    publish(better.unionByName(candidates.join(registered, "target_id", "left_anti")), out)
    return found


def forecast_all_monitors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Forecast speed classes of every monitor with one model that learned from all of them.

    The model learns from the older 60% of the feed's minutes, is saved in
    ``out`` and loaded again.  It forecasts every later cell, for comparison
    with what came true, and each monitor's minute after the end of the feed.
    """
    cells = feed.minute_summary_all(spark, folder).select("monitor_id", "minute", "avg_speed", "speed_class").checkpoint()
    minute = F.unix_seconds("minute") / 60
    first, last = cells.agg(F.min(minute).cast("bigint"), F.max(minute).cast("bigint")).first()
    if first is None or first == last:
        raise ValueError("a shared model needs readings of at least two minutes")
    split_at = F.timestamp_seconds(F.lit((first + (last - first + 1) * 6 // 10) * 60))
    coming = cells.select("monitor_id", F.timestamp_seconds(F.lit((last + 1) * 60)).alias("minute")).distinct()
    known = shared_model.with_past(cells.unionByName(coming, allowMissingColumns=True)).checkpoint()

    path = os.path.join(out or job_folder(spark, "shared_model"), "model")
    shared_model.fit(known.where((F.col("minute") < split_at) & (F.col("speed_class") >= 0))).save(path)
    later = known.where((F.col("minute") >= split_at) & (F.col("speed_class").isNull() | (F.col("speed_class") >= 0)))
    return shared_model.forecast(later, PipelineModel.load(path))
