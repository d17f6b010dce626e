"""Exact running counts of valid and rejected messages per source partition.

A re-delivered message may come at any time, so which offsets were seen has to
be remembered for good.  They are kept as ranges, which grow with the gaps in
the offsets and not with the messages.  Offsets are dealt over stripes, so that
a partition with much of the feed is counted by many tasks: stripe ``s`` of
``STRIPES`` holds the offsets ``s, s + STRIPES, ...``, numbered 0, 1, ...  so
that unbroken offsets are one range in every stripe.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadspeed.operators.readings import classify
from roadspeed.streaming import ingest

STRIPES = 32
KEYS = ["partition_id", "stripe", "outcome"]

_STATE = "first array<bigint>, last array<bigint>, outcomes array<string>, counts array<bigint>"
_COUNTS = "partition_id int, stripe int, outcome string, messages bigint"


def add_places(first: np.ndarray, last: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add distinct ``places`` to the ranges ``first[i]..last[i]``.

    Returns the joined ranges and which places were new; all are in ascending order.
    """
    before = np.searchsorted(first, places, side="right") - 1
    new = np.ones(len(places), dtype=bool)
    new[before >= 0] = places[before >= 0] > last[before[before >= 0]]
    first, last = np.concatenate([first, places[new]]), np.concatenate([last, places[new]])
    order = np.argsort(first)
    first, last = first[order], last[order]
    apart = first[1:] > last[:-1] + 1
    starts, ends = np.append(True, apart), np.append(apart, True)
    return (first[starts], last[ends], new) if len(first) else (first, last, new)


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = last = np.zeros(0, np.int64)
    counts: Counter = Counter()
    if state.exists:
        kept_first, kept_last, outcomes, numbers = state.get
        first, last = np.array(kept_first, np.int64), np.array(kept_last, np.int64)
        counts.update(dict(zip(outcomes, numbers)))
    for rows in batches:
        places, at = np.unique(rows["place"].to_numpy(), return_index=True)
        first, last, new = add_places(first, last, places)
        counts.update(rows["outcome"].to_numpy()[at[new]].tolist())
    state.update((first.tolist(), last.tolist(), list(counts), list(counts.values())))
    yield pd.DataFrame({
        "partition_id": key[0], "stripe": key[1], "outcome": list(counts), "messages": list(counts.values()),
    })


def stream_outcome_counts(messages: DataFrame) -> DataFrame:
    """Running counts of distinct messages per source partition, stripe and outcome (output mode ``update``)."""
    dealt = classify(messages).select(
        "partition_id",
        F.pmod("msg_offset", F.lit(STRIPES)).cast("int").alias("stripe"),
        F.expr(f"(msg_offset - pmod(msg_offset, {STRIPES})) div {STRIPES}").alias("place"),
        "outcome",
    )
    return dealt.groupBy("partition_id", "stripe").applyInPandasWithState(
        _count, _COUNTS, _STATE, "update", GroupStateTimeout.NoTimeout)


def start_outcome_counts(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the running counts below ``path``; :func:`read_outcome_counts` reads them."""
    return ingest.start_updates(stream_outcome_counts(messages), path, checkpoint, KEYS, trigger)


def read_outcome_counts(spark, path: str) -> DataFrame:
    """Distinct messages per source partition and outcome, as counted so far."""
    stripes = ingest.latest_updates(spark, path, KEYS)
    return stripes.groupBy("partition_id", "outcome").agg(F.sum("messages").alias("messages"))
