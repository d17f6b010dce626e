"""A mix of sources at target weights, drawn by the cube method.

Each source has a target size in words.  A document is taken a fixed number of
times plus, with the probability left over, once more.  Those last takes are
drawn together, not one by one: the cube method moves the probabilities of
three documents at a time along the one direction that changes neither the
words nor the documents expected from the source, until one of them is 0 or 1.

Blocks of a source are worked on side by side.  A block leaves two documents
undecided at most; they meet in the blocks of the next round, and the last
block decides the final two by words alone.  The longest documents go first,
so what is left to chance at the end is short.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.llm.texts import documents, free_name, stored

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MOST_REPEATS = 3.0
#: Documents of a block, and so the most that one task must hold together.
BLOCK_ROWS = 1000

#: A document so many times longer than the usual one is decided by words alone, while others can still make up for it.
GIANT = 8

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(units: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Each source's ``source_size`` and ``target``, the words to take from it.

    The targets share out the words of all sources by weight; what exceeds
    ``most`` times a source's own words goes to the others by weight.  ``units``
    holds ``source`` and ``size``.  The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    sources = (
        units.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
        .withColumns({"weight": weight, "number": F.row_number().over(ordered)})
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    )
    # Sources reach their cap in the order of cap / weight; the level is what the rest gets per unit of weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return sources.withColumn("target", F.coalesce(F.least("cap", reached * F.col("weight")), F.col("cap"))).select(
        "source", "number", "source_size", "source_rows", "target"
    )


def fly(sizes: Sequence[float], chances: Sequence[float], draw: np.random.Generator, land: bool) -> list[float]:
    """Round ``chances`` to 0 or 1, keeping the expected words and documents in balance.

    Two documents at most keep a chance in between; with ``land`` they are
    decided too, keeping the words in balance only as far as possible.
    """
    p = list(chances)
    luck = iter(draw.random(2 * len(p) + 4).tolist())
    held: list[int] = []

    def move(direction: Sequence[float]) -> None:
        ahead = min(((1 - p[k]) / d if d > 0 else -p[k] / d) for k, d in zip(held, direction, strict=True) if d)
        behind = min((p[k] / d if d > 0 else (p[k] - 1) / d) for k, d in zip(held, direction, strict=True) if d)
        step = ahead if next(luck) * (ahead + behind) < behind else -behind
        for k, d in zip(held, direction, strict=True):
            moved = p[k] + step * d
            p[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held[:] = [k for k in held if 0 < p[k] < 1]

    usual = float(np.median(sizes)) if len(sizes) else 0.0
    for i, chance in enumerate(p):
        if not 0 < chance < 1:
            continue
        held.append(i)
        if len(held) == 2 and sizes[held[0]] > GIANT * usual > 0:
            move((sizes[held[1]], -sizes[held[0]]))
        elif len(held) == 3:
            a, b, c = (sizes[k] for k in held)
            move((b - c, c - a, a - b) if not a == b == c else (1, -1, 0))
    if land:
        while held:
            sized = len(held) == 2 and all(sizes[k] for k in held)
            move((sizes[held[1]], -sizes[held[0]]) if sized else (1,) + (0,) * (len(held) - 1))
    return p


def _round(units: DataFrame, seed: int) -> DataFrame:
    """Fly every block of every source once; the last block of a source lands."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "unit"], ascending=[False, True], ignore_index=True)
        draw = np.random.default_rng([seed, int(rows["number"][0]), int(rows["block"][0])])
        rows["chance"] = fly(rows["size"].tolist(), rows["chance"].tolist(), draw, int(rows["blocks"][0]) == 1)
        return rows

    wanted = F.pmod(F.xxhash64("unit", F.lit(seed)), F.col("blocks"))
    return units.withColumn("block", wanted).groupBy("number", "block").applyInPandas(block, units.withColumn("block", wanted).schema).drop("block")


def take(units: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each unit: adds ``source_size``, ``target`` and ``takes``.

    ``units`` has ``unit`` (a long that no other row has), ``source`` (may be
    null) and ``size`` in words, and is read twice.  Sources without words have
    a target of 0.  The same units give the same takes in any order.
    """
    sources = source_targets(units, weights, most)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    matched = units.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    flying = matched.drop("_source").select(
        "unit",
        "size",
        "number",
        "source_size",
        "target",
        F.floor(share).alias("fixed"),
        (share - F.floor(share)).alias("chance"),
        F.ceil(F.col("source_rows") / BLOCK_ROWS).alias("blocks"),
    )
    largest = sources.agg(F.max("source_rows")).first()[0] or 0
    blocks, seed, decided = max(1, -(-largest // BLOCK_ROWS)), 0, []
    while True:
        flown = _round(flying, seed)
        if blocks == 1:
            decided.append(flown)
            break
        flown = stored(flown)
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(flown.where(~undecided))
        flying = flown.where(undecided).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_ROWS))
        blocks, seed = -(-2 * blocks // BLOCK_ROWS), seed + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result.select("unit", "size", "source_size", "target", (F.col("fixed") + F.col("chance")).cast("int").alias("takes"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed documents: each row as often as it is taken, with its columns unchanged.

    Rows that share a doc_id, null included, are taken together.  Null texts
    have no words; they come along as their source's documents do.
    """
    unit = F.xxhash64("doc_id")
    sized = docs.select(unit.alias("unit"), "source", word_count(F.col("text")).alias("size"))
    units = stored(sized.groupBy("unit").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    mark, times, copy = (free_name(docs, name) for name in ("_unit", "_takes", "_copy"))
    takes = take(units, weights, most).where("takes > 0").select(F.col("unit").alias(mark), F.col("takes").alias(times))
    kept = docs.withColumn(mark, unit).join(takes, mark)
    return kept.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, for all documents."""
    docs = documents(spark, folder)
    units = stored(docs.select(F.col("doc_id").alias("unit"), "source", word_count(F.col("text")).alias("size")))
    return take(units).select(
        F.col("unit").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("takes")).alias("taken")
    )
