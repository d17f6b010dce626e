"""For every monitor, the monitors whose earlier speeds track its own best.

All pairs of monitors are compared, so series are never joined pair by pair:
monitors are dealt into blocks, each block's speeds of a day become one matrix,
and a task sums matrix products over the days for one pair of blocks.  What a
task holds is bounded by the block size, and it puts out only the best partners
of each monitor in the other block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.operators.features import LAGS

# Monitors in a block and minutes in a piece of their series.
BLOCK = 256
PIECE = 1440
# Fewest common minutes that a correlation is based on, and partners in a list.
LEAST_MINUTES = 30
PARTNERS = 4

_SERIES = "block int, piece bigint, ids array<string>, means array<double>, speeds binary"
_PARTNERS = "target_id string, neighbour_id string, correlation double"


def _series(lags: int):
    """One block's cells of a piece as a matrix: a row per monitor, after ``lags`` minutes of the piece before."""

    def build(cells: pd.DataFrame) -> pd.DataFrame:
        first = cells.drop_duplicates("monitor_id").sort_values("monitor_id")
        speeds = np.full((len(first), lags + PIECE), np.nan, dtype=np.float32)
        speeds[np.searchsorted(first["monitor_id"].to_numpy(), cells["monitor_id"].to_numpy()), cells["column"]] = cells["avg_speed"]
        return pd.DataFrame({
            "block": cells["block"].iloc[:1], "piece": cells["piece"].iloc[:1], "ids": [first["monitor_id"].tolist()],
            "means": [first["mean"].tolist()], "speeds": [speeds.tobytes()],
        })

    return build


class _Sums:
    """Sums over common minutes for every monitor of one block (x) and another (y), per lag of y."""

    def __init__(self, lags: int) -> None:
        self.lags = lags
        self.x: dict[str, int] = {}
        self.y: dict[str, int] = {}
        self.totals = np.zeros((lags, 10, 0, 0))

    def _rows(self, known: dict[str, int], ids: list[str]) -> list[int]:
        return [known.setdefault(i, len(known)) for i in ids]

    def add(self, x: pd.Series, y: pd.Series) -> None:
        rows, columns = self._rows(self.x, x["ids"]), self._rows(self.y, y["ids"])
        grown = np.zeros((self.lags, 10, len(self.x), len(self.y)))
        grown[:, :, : self.totals.shape[2], : self.totals.shape[3]] = self.totals
        self.totals = grown
        of_x = _terms(x, self.lags)[:, :, self.lags :]
        of_y = _terms(y, self.lags)
        for lag in range(1, self.lags + 1):
            earlier = of_y[:, :, self.lags - lag : self.lags - lag + PIECE]
            products = [*(of_x @ earlier[0].T), *(of_x[0] @ earlier[1:].transpose(0, 2, 1)), of_x[1] @ earlier[1].T]
            self.totals[lag - 1][np.ix_(range(10), rows, columns)] += products

    def best(self, least: int, partners: int) -> Iterator[tuple[str, str, float]]:
        n, x, xx, code_x, codes_x, y, yy, code_y, codes_y, xy = self.totals.transpose(1, 0, 2, 3)
        with np.errstate(all="ignore"):
            spread_x, spread_y = n * xx - x * x, n * yy - y * y
            found = (n * xy - x * y) / np.sqrt(spread_x * spread_y)
        # A side is constant if its codes are all equal, which whole numbers tell exactly.
        constant = _constant(n, code_x, codes_x, spread_x) | _constant(n, code_y, codes_y, spread_y)
        found[(n < least) | constant | ~np.isfinite(found)] = -np.inf
        found = np.round(np.clip(found, -np.inf, 1.0).max(axis=0), 6)
        x_ids, y_ids = np.array(list(self.x), dtype=object), np.array(list(self.y), dtype=object)
        order = np.argsort(y_ids)
        found, y_ids = found[:, order], y_ids[order]
        found[x_ids[:, None] == y_ids[None, :]] = -np.inf
        for i, row in enumerate(found):
            for j in np.argsort(-row, kind="stable")[:partners]:
                if np.isfinite(row[j]):
                    yield x_ids[i], y_ids[j], float(row[j])


def _terms(block: pd.Series, lags: int) -> np.ndarray:
    """Per monitor and minute: presence, speed (off the monitor's mean), its square, a code of the speed, its square."""
    raw = np.frombuffer(block["speeds"], dtype=np.float32).reshape(-1, lags + PIECE)
    here = ~np.isnan(raw)
    speed = np.where(here, raw - np.asarray(block["means"])[:, None], 0.0)
    code = np.where(here, ((raw + np.float32(0)).view(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(20), 0).astype(float)
    return np.stack([here.astype(float), speed, speed * speed, code, code * code])


def _constant(n: np.ndarray, code: np.ndarray, codes: np.ndarray, spread: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        mean = code / n
        # Different speeds can share a code, but then they aren't as close as rounding errors.
        return (mean == np.floor(mean)) & (codes == code * mean) & (spread < 1e-6 * n * n)


def _compare(lags: int, least: int, partners: int):
    """Go through the series of pairs of blocks, which come sorted by pair, piece and side."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, sums, x = None, _Sums(lags), None
        for batch in batches:
            for _, row in batch.iterrows():
                if (row["a"], row["b"]) != pair:
                    yield pd.DataFrame(sums.best(least, partners), columns=["target_id", "neighbour_id", "correlation"])
                    pair, sums, x = (row["a"], row["b"]), _Sums(lags), None
                if row["side"] == 0:
                    x = row
                elif x is not None and x["piece"] == row["piece"]:
                    sums.add(x, row)
        yield pd.DataFrame(sums.best(least, partners), columns=["target_id", "neighbour_id", "correlation"])

    return compare


def best_partners(
    summary: DataFrame, lags: int = LAGS, least: int = LEAST_MINUTES, partners: int = PARTNERS, block: int = BLOCK
) -> DataFrame:
    """Up to ``partners`` other monitors for each monitor, those that correlate highest.

    ``summary`` is the minute table with avg_speed.  A correlation is that of a
    monitor's speed at minute t with the other's at t - lag, the highest over
    lags 1 to ``lags``, rounded to 6 decimals; it needs ``least`` common minutes
    in which neither is constant.  Ties go to the smaller id.  Columns:
    target_id, neighbour_id, correlation.
    """
    cells = summary.select("monitor_id", (F.unix_seconds("minute") / 60).cast("long").alias("m"), "avg_speed").checkpoint()
    monitors = cells.groupBy("monitor_id").agg(F.avg("avg_speed").alias("mean")).checkpoint()
    blocks = -(-monitors.count() // block)
    if not blocks:
        return summary.sparkSession.createDataFrame([], _PARTNERS)
    # A piece also needs the last minutes of the one before it.
    lead = F.explode(F.array(F.lit(0), F.lit(1))).alias("next")
    start = F.expr(f"m - pmod(m, {PIECE})")
    placed = (
        cells.join(monitors, "monitor_id")
        .select("monitor_id", "mean", "avg_speed", F.pmod(F.xxhash64("monitor_id"), F.lit(blocks)).cast("int").alias("block"),
                start.alias("start"), (F.col("m") - start).cast("int").alias("minute"), lead)
        .select("monitor_id", "mean", "avg_speed", "block", (F.col("start") + F.col("next") * PIECE).alias("piece"),
                (F.col("minute") + lags - F.col("next") * PIECE).alias("column"))
        .where("column >= 0")
    )
    series = placed.groupBy("block", "piece").applyInPandas(_series(lags), _SERIES).checkpoint()
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = series.select("*", F.col("block").alias("a"), others.alias("b"), F.lit(0).alias("side")).unionByName(
        series.select("*", F.col("block").alias("b"), others.alias("a"), F.lit(1).alias("side")))
    found = (
        pairs.drop("block").repartition("a", "b").sortWithinPartitions("a", "b", "piece", "side")
        .mapInPandas(_compare(lags, least, partners), _PARTNERS)
    )
    order = Window.partitionBy("target_id").orderBy(F.desc("correlation"), "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners).drop("rank")


def neighbour_lists(summary: DataFrame, lags: int = LAGS) -> DataFrame:
    """A neighbour list for every monitor: itself and its best partners, ordered by id.

    Columns: target_id, pos (from 0), neighbour_id, correlation (null for itself).
    """
    own = summary.select("monitor_id").distinct().select(
        F.col("monitor_id").alias("target_id"), F.col("monitor_id").alias("neighbour_id"), F.lit(None).cast("double").alias("correlation"))
    pos = F.row_number().over(Window.partitionBy("target_id").orderBy("neighbour_id")) - 1
    return own.unionByName(best_partners(summary, lags)).select("target_id", pos.alias("pos"), "neighbour_id", "correlation")
