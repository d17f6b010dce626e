"""Lasting changes in a monitor's speed, found without a speed threshold.

A series of speeds is cut into runs with a constant level so that squared
differences from each run's mean plus a penalty per run are least.  The best cut
up to each cell follows from the best cuts before it; starts that can't begin
the last run of any longer series are dropped on the way, so the work stays near
the length of the series.  A monitor's series holds one value a minute at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 5000.0
HIGHEST = 100.0
# Costs this close count as equal.
DECIMALS = 6

_RUNS = "monitor_id string, start_minute timestamp, end_minute timestamp, cells bigint, mean_speed double"


def cut(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of the cheapest cut start; of equally cheap ones, the cut with fewest runs, then earliest starts."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred**2))
    cost, runs, last = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    starts = np.zeros(1, dtype=int)

    def path(end: int) -> list[int]:
        found = []
        while end:
            end = last[end]
            found.append(int(end))
        return found[::-1]

    for end in range(1, n + 1):
        total = sums[end] - sums[starts]
        fit = cost[starts] + squares[end] - squares[starts] - total**2 / (end - starts)
        best = fit.min()
        tied = starts[fit <= best + 0.5 * 10.0**-DECIMALS]
        tied = tied[runs[tied] == runs[tied].min()]
        last[end] = tied[0] if len(tied) == 1 else min(tied, key=lambda s: [*path(s), int(s)])
        cost[end], runs[end] = best + penalty, runs[last[end]] + 1
        starts = np.append(starts[fit <= cost[end] + 10.0**-DECIMALS], end)
    return path(n)


def _runs(penalty: float):
    def find(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("minute")
        minutes, values = cells["minute"].to_numpy(), cells["speed"].to_numpy()
        first = np.array(cut(values, penalty))
        ends = np.append(first[1:], len(values))
        return pd.DataFrame({
            "monitor_id": cells["monitor_id"].iloc[0], "start_minute": minutes[first], "end_minute": minutes[ends - 1],
            "cells": ends - first, "mean_speed": [values[a:b].mean() for a, b in zip(first, ends)],
        })

    return find


def level_runs(summary: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each monitor's cells cut into runs of one speed level.

    ``summary`` is the minute table; averages outside 0 to 100 count as these
    bounds, and minutes without a cell don't end a run.  Columns: monitor_id,
    start_minute, end_minute, cells, mean_speed.
    """
    speed = F.greatest(F.least("avg_speed", F.lit(HIGHEST)), F.lit(0.0)).alias("speed")
    return summary.select("monitor_id", "minute", speed).groupBy("monitor_id").applyInPandas(_runs(penalty), _RUNS)
