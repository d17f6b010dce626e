"""Lagged-neighbour feature vectors labelled with the next minute's speed class.

For a target monitor and a label minute ``t``, the features are the average
speeds of the monitors in the target's neighbour list at minutes ``t - lags``
to ``t - 1``, oldest minute first: slot ``k * n + pos`` holds the neighbour at
position ``pos`` in minute ``t - lags + k``.  A missing cell is ``-1.0``; cells
of other minutes never stand in for it.  The label is the speed class of the
target's own cell at ``t``; without that cell there is no example.

All targets are built in one set-based plan: each minute cell is fanned out to
the ``lags`` label minutes it feeds (a bounded range join turned into an
equi-join), and one aggregation per (target, label minute) assembles the vector
by slot, so the order of collected values never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HOURS = 1
LAGS = 3
MISSING = -1.0

OK = "ok"
DUPLICATE_NEIGHBOUR = "duplicate_neighbour"
POSITION_CONFLICT = "position_conflict"
POSITION_GAP = "position_gap"


def _checked_lists(links: DataFrame, lags: int = LAGS) -> DataFrame:
    """One row per target: its distinct (pos, neighbour) entries and status.

    A single aggregation per target; every check is an array function over
    that target's handful of entries.  Among distinct entries, more entries
    than distinct neighbours means a monitor sits at two positions, and more
    entries than distinct positions means a position holds two monitors.
    """
    per_target = links.groupBy("target_id").agg(
        F.array_distinct(F.collect_list(F.struct("pos", "neighbour_id"))).alias("entries")
    )
    positions = F.array_distinct(F.transform("entries", lambda e: e["pos"]))
    neighbours = F.array_distinct(F.transform("entries", lambda e: e["neighbour_id"]))
    n = F.size(positions)
    status = (
        F.when(F.size("entries") > F.size(neighbours), F.lit(DUPLICATE_NEIGHBOUR))
        .when(F.size("entries") > n, F.lit(POSITION_CONFLICT))
        .when(
            (F.array_min(positions) != 0) | (F.array_max(positions) != n - 1),
            F.lit(POSITION_GAP),
        )
        .otherwise(F.lit(OK))
    )
    return per_target.select(
        "target_id",
        "entries",
        n.cast("int").alias("n_positions"),
        (n * lags).cast("int").alias("lags_x_n"),
        F.exists("entries", lambda e: e["neighbour_id"] == F.col("target_id")).alias("includes_self"),
        status.alias("status"),
    )


def validate_links(links: DataFrame, lags: int = LAGS) -> DataFrame:
    """Check each target's neighbour list.

    Columns: target_id, n_positions, lags_x_n, includes_self, status.  Status is
    the first that applies of duplicate_neighbour (one monitor at two or more
    positions), position_conflict (two monitors at one position), position_gap
    (positions are not exactly 0 to n-1), else ok.  Repeated rows count once.
    """
    return _checked_lists(links, lags).drop("entries")


def usable_links(links: DataFrame) -> DataFrame:
    """Neighbour rows of targets whose list defines a feature layout, with its length ``n``.

    A list needs one monitor per position and each monitor once; other targets
    get no examples.  Positions are renumbered 0 to n-1 in their order, so gaps
    in them don't matter.
    """
    checked = _checked_lists(links).where(F.col("status").isin(OK, POSITION_GAP))
    places = F.array_sort(F.transform("entries", lambda e: e["pos"]))
    return checked.select(
        "target_id", F.col("n_positions").alias("n"), F.explode("entries").alias("e"), places.alias("places")
    ).select(
        "target_id",
        F.col("e.neighbour_id").alias("neighbour_id"),
        (F.array_position("places", F.col("e.pos")) - 1).cast("int").alias("pos"),
        "n",
    )


def label_window(as_of, hours: int = HOURS, lags: int = LAGS) -> tuple:
    """First and last label minute for a look-back of ``hours`` ending at ``as_of``."""
    as_of = utc_minute(as_of)
    return as_of - dt.timedelta(minutes=60 * hours - lags), as_of


def cells_needed(as_of, hours: int = HOURS, lags: int = LAGS) -> tuple:
    """Range ``[lo, hi]`` of minutes whose cells can enter an example."""
    first_label, last_label = label_window(as_of, hours, lags)
    return first_label - dt.timedelta(minutes=lags), last_label


def build_examples(
    summary: DataFrame,
    links: DataFrame,
    as_of,
    hours: int = HOURS,
    lags: int = LAGS,
) -> DataFrame:
    """Examples for every usable target over the look-back ending at ``as_of``.

    ``summary`` is the minute table with avg_speed and speed_class.  Columns:
    target_id, label_minute, label, features (array<double> of lags * n).
    """
    first_label, last_label = label_window(as_of, hours, lags)
    lo, hi = cells_needed(as_of, hours, lags)
    cells = summary.where(F.col("minute").between(F.lit(lo), F.lit(hi))).select(
        "monitor_id", "minute", "avg_speed", "speed_class"
    )
    neighbours = usable_links(links)
    targets = neighbours.select("target_id", "n").distinct()

    labels = cells.where(F.col("minute").between(F.lit(first_label), F.lit(last_label))).join(
        targets, F.col("monitor_id") == F.col("target_id")
    )
    label_rows = labels.select(
        "target_id",
        F.col("minute").alias("label_minute"),
        "n",
        F.col("speed_class").alias("label"),
        F.lit(None).cast("int").alias("slot"),
        F.lit(None).cast("double").alias("value"),
    )
    k = F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("k")
    fanned = cells.join(neighbours, F.col("monitor_id") == F.col("neighbour_id")).select(
        "target_id", "minute", "pos", "n", "avg_speed", k
    )
    feature_rows = (
        fanned.withColumn(
            "label_minute",
            F.col("minute") + F.make_dt_interval(mins=(F.lit(lags) - F.col("k"))),
        )
        .where(F.col("label_minute").between(F.lit(first_label), F.lit(last_label)))
        .select(
            "target_id",
            "label_minute",
            "n",
            F.lit(None).cast("int").alias("label"),
            (F.col("k") * F.col("n") + F.col("pos")).cast("int").alias("slot"),
            F.col("avg_speed").alias("value"),
        )
    )
    grouped = (
        label_rows.unionByName(feature_rows)
        .groupBy("target_id", "label_minute")
        .agg(
            F.max("label").alias("label"),
            F.max("n").alias("n"),
            F.map_from_entries(
                F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "value")))
            ).alias("by_slot"),
        )
        .where(F.col("label").isNotNull())
    )
    features = F.transform(
        F.sequence(F.lit(0), F.col("n") * lags - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("by_slot"), i), F.lit(MISSING)),
    )
    return grouped.select(
        "target_id", "label_minute", F.col("label").cast("int").alias("label"),
        features.alias("features"),
    )


def feature_vector(
    summary: DataFrame, links: DataFrame, label_minute, lags: int = LAGS
) -> DataFrame:
    """Unlabelled feature vectors of every usable target for one label minute.

    Used to forecast the minute after the newest data.  Columns: target_id,
    label_minute, features.
    """
    label_minute = utc_minute(label_minute)
    lo = label_minute - dt.timedelta(minutes=lags)
    cells = summary.where(
        (F.col("minute") >= F.lit(lo)) & (F.col("minute") < F.lit(label_minute))
    ).select("monitor_id", "minute", "avg_speed")
    neighbours = usable_links(links)
    slots = cells.join(neighbours, F.col("monitor_id") == F.col("neighbour_id")).select(
        "target_id",
        "n",
        (
            (F.lit(lags) - (F.unix_seconds(F.lit(label_minute)) - F.unix_seconds("minute")) / 60)
            * F.col("n")
            + F.col("pos")
        ).cast("int").alias("slot"),
        "avg_speed",
    )
    targets = neighbours.select("target_id", "n").distinct()
    by_slot = slots.groupBy("target_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "avg_speed"))).alias("by_slot")
    )
    features = F.transform(
        F.sequence(F.lit(0), F.col("n") * lags - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("by_slot"), i), F.lit(MISSING)),
    )
    return targets.join(by_slot, "target_id", "left").select(
        "target_id", F.lit(label_minute).alias("label_minute"), features.alias("features")
    )


def align_lags(
    examples: DataFrame, summary: DataFrame, links: DataFrame, lags: int = LAGS
) -> DataFrame:
    """One row per example, lag and neighbour position, with that cell's average.

    Columns: target_id, label_minute, k, pos, slot, neighbour_id, lag_minute,
    avg_speed (null where the neighbour has no cell in that exact minute).
    Ordering avg_speed by slot and replacing null by -1.0 gives the features.
    """
    neighbours = usable_links(links)
    k = F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("k")
    grid = (
        examples.select("target_id", "label_minute")
        .join(neighbours, "target_id")
        .select("target_id", "label_minute", "neighbour_id", "pos", "n", k)
        .withColumn(
            "lag_minute",
            F.col("label_minute") - F.make_dt_interval(mins=(F.lit(lags) - F.col("k"))),
        )
    )
    cells = summary.select(
        F.col("monitor_id").alias("neighbour_id"),
        F.col("minute").alias("lag_minute"),
        "avg_speed",
    )
    return grid.join(cells, ["neighbour_id", "lag_minute"], "left").select(
        "target_id",
        "label_minute",
        F.col("k").cast("int").alias("k"),
        "pos",
        (F.col("k") * F.col("n") + F.col("pos")).cast("int").alias("slot"),
        "neighbour_id",
        "lag_minute",
        "avg_speed",
    )


def lag_correlation(summary: DataFrame, links: DataFrame, lags: int = LAGS) -> DataFrame:
    """How well each neighbour's speed ``k`` minutes earlier tracks the target's.

    For every usable target, neighbour position and k = 1..lags, the Pearson
    correlation between the neighbour's avg_speed at minute t - k and the
    target's own avg_speed at t, over all minutes where both cells exist, and
    the number of such pairs.  Each neighbour cell is fanned out to the
    ``lags`` minutes it can explain and equi-joined with the target's cells,
    so the work is a few shuffles over the minute table, never a per-target
    loop or a cross join.
    """
    neighbours = usable_links(links)
    k = F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("k")
    fanned = summary.join(neighbours, F.col("monitor_id") == F.col("neighbour_id")).select(
        "target_id", "pos", "neighbour_id", k, "minute", F.col("avg_speed").alias("x")
    ).withColumn("minute", F.col("minute") + F.make_dt_interval(mins=F.col("k")))
    target = summary.select(
        F.col("monitor_id").alias("target_id"), "minute", F.col("avg_speed").alias("y")
    )
    return (
        fanned.join(target, ["target_id", "minute"])
        .groupBy("target_id", "pos", "neighbour_id", "k")
        .agg(F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("correlation"))
        .select("target_id", "pos", "neighbour_id", F.col("k").cast("int").alias("lag_minutes"),
                "pairs", "correlation")
    )


def sentinel_counts(examples: DataFrame) -> DataFrame:
    """Per target: examples, all-missing and partly-missing vectors, missing slots."""
    missing = F.size(F.filter("features", lambda x: x == F.lit(MISSING)))
    return (
        examples.withColumn("missing", missing)
        .withColumn("slots", F.size("features"))
        .groupBy("target_id")
        .agg(
            F.count(F.lit(1)).alias("examples"),
            F.count_if(F.col("missing") == F.col("slots")).alias("all_missing"),
            F.count_if(F.col("missing") > 0).alias("any_missing"),
            F.sum("missing").cast("bigint").alias("missing_slots"),
            F.sum("slots").cast("bigint").alias("slots"),
        )
    )


def utc_minute(ts) -> dt.datetime:
    """A UTC-aware datetime truncated to the minute (naive values are UTC).

    Literals are built from aware values so Spark never reads them in the
    local zone of the Python process.
    """
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc).replace(second=0, microsecond=0)
