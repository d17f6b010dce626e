"""Shards of near-equal bytes whose documents are alike in their metadata.

A k-d tree is grown over the documents: each node is cut at the weighted median
of the dimension in which it is widest, until a leaf holds the bytes wanted for
a shard.  Medians are found by counting: a round sums the weights of 4096
slices of every node at once and keeps the slice with the median, so the driver
sees one row per node, whatever the number of documents.

Only DataFrame functions are used, and texts are never shuffled: the tree is an
array of cuts per level, and a document finds its shard by looking up its node's
cut at each level, where it lies.  So the work per document grows with the
number of levels only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.llm.texts import documents, stored

SHARDS = 8

#: A position has 60 bits: the coordinate, then the text, then the row.  Rounds look at 12 each.
COORDINATE_BITS, TEXT_BITS, ROW_BITS, ROUND_BITS = 24, 24, 12, 12
_POSITION_BITS = COORDINATE_BITS + TEXT_BITS + ROW_BITS
#: A slice this light, as a share of its node, isn't looked into further.
SLICE_SHARE = 0.002

_CUTS = "array<array<struct<axis:int,cut:bigint,right:int>>>"
_OPEN = "array<struct<axis:int,prefix:bigint>>"


@dataclass(frozen=True)
class Tree:
    """Cuts by level and node; ``low`` and ``high`` are each dimension's range over all documents.

    A node is named by its first shard, and a node without a cut is a shard.
    """

    dimensions: tuple[str, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]
    levels: tuple[tuple[dict | None, ...], ...] = ()


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_dimensions(docs: DataFrame) -> DataFrame:
    """Add what the tree needs: ``_weight``, ``_text``, ``_row`` and the dimensions.

    The dimensions follow from the text alone (its length on a log scale and
    its bytes per character, which tells scripts and languages apart), so
    equal texts always share a place in the tree.
    """
    chars = F.coalesce(F.char_length("text"), F.lit(0))
    size = text_bytes(F.col("text"))
    return docs.withColumns(
        {
            "_weight": size + 1,
            "_text": F.xxhash64(F.coalesce("text", F.lit(""))),
            "_row": F.xxhash64("doc_id", F.lit("row")),
            "_length": F.log1p(chars.cast("double")),
            "_width": F.when(chars > 0, size / chars).otherwise(1.0),
        }
    )


DIMENSIONS = ("_length", "_width")


def _constant(rows: Sequence, schema: str) -> Column:
    """A literal of any type; Spark reads it once, when it plans."""
    return F.from_json(F.lit(json.dumps(rows)), schema)


def _positions(tree: Tree) -> Column:
    """Where a row lies along each dimension: by coordinate, then by text, then by row."""
    top = (1 << COORDINATE_BITS) - 1
    low_bits = F.shiftleft(F.pmod("_text", F.lit(1 << TEXT_BITS)), ROW_BITS) + F.pmod("_row", F.lit(1 << ROW_BITS))
    found = []
    for name, least, most in zip(tree.dimensions, tree.low, tree.high, strict=True):
        share = (F.coalesce(F.col(name).cast("double"), F.lit(least)) - least) / ((most - least) or 1.0)
        scaled = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * top).cast("long")
        found.append(F.shiftleft(scaled, TEXT_BITS + ROW_BITS) + low_bits)
    return F.array(*found)


def assign(points: DataFrame, tree: Tree) -> DataFrame:
    """Add each row's ``shard``; nothing is joined or shuffled."""

    def step(shard: Column, cuts: Column) -> Column:
        cut = F.get(cuts, shard)
        beyond = F.get(F.col("_positions"), cut["axis"]) >= cut["cut"]
        return F.when(beyond, cut["right"]).otherwise(shard)

    placed = points.withColumn("_positions", _positions(tree))
    if not tree.levels:
        return placed.withColumn("shard", F.lit(0))
    return placed.withColumn("shard", F.aggregate(_constant(tree.levels, _CUTS), F.lit(0), step))


def _medians(points: DataFrame, nodes: dict[int, dict], leaves: int) -> None:
    """Give every node its ``cut``: the position below which ``want`` of its weight lies."""
    open_nodes = {k: n | {"prefix": 0, "before": 0} for k, n in nodes.items()}
    for shift in range(_POSITION_BITS - ROUND_BITS, -1, -ROUND_BITS):
        table = [{"axis": n["axis"], "prefix": n["prefix"]} if (n := open_nodes.get(k)) else None for k in range(leaves)]
        node = F.get(_constant(table, _OPEN), F.col("shard"))
        inside = points.select("shard", "_weight", node["prefix"].alias("prefix"), F.shiftright(F.get("_positions", node["axis"]), shift).alias("slice"))
        slices = (
            inside.where(F.shiftright("slice", ROUND_BITS) == F.col("prefix"))
            .groupBy("shard", "slice")
            .agg(F.sum("_weight").alias("weight"))
        )
        needs = _constant([n["want"] - n["before"] if (n := open_nodes.get(k)) else None for k in range(leaves)], "array<double>")
        upto = F.sum("weight").over(Window.partitionBy("shard").orderBy("slice"))
        sums = slices.select("*", upto.alias("upto"), F.get(needs, F.col("shard")).alias("need"))
        for row in sums.where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("weight") < F.col("need"))).collect():
            node = open_nodes[row["shard"]]
            below = row["upto"] - row["weight"]
            nearer = row["slice"] + int(row["upto"] - row["need"] < row["need"] - below)
            nodes[row["shard"]]["cut"] = nearer << shift
            node |= {"prefix": row["slice"], "before": node["before"] + below}
            # Equal texts part only where they outweigh a whole shard.
            if row["weight"] <= (node["shard_weight"] if shift <= ROW_BITS else node["total"] * SLICE_SHARE):
                del open_nodes[row["shard"]]
        if not open_nodes:
            return


def grow(points: DataFrame, leaves: int, dimensions: Sequence[str] = DIMENSIONS) -> Tree:
    """The tree that cuts ``points`` into ``leaves`` shards of near-equal weight.

    ``points`` holds the columns of :func:`with_dimensions`; it is read some
    times per level, so give it stored.  A node is cut where it is widest, as a
    share of the dimension's whole range.  An empty table gives a tree without cuts.
    """
    bounds = [f(d).alias(f"{name}{i}") for i, d in enumerate(dimensions) for name, f in (("low", F.min), ("high", F.max))]
    whole = points.agg(*bounds).first()
    low = tuple(float(whole[f"low{i}"] or 0) for i in range(len(dimensions)))
    high = tuple(float(whole[f"high{i}"] or 0) for i in range(len(dimensions)))
    tree, parts = Tree(tuple(dimensions), low, high), {0: leaves}
    while any(n > 1 for n in parts.values()):
        placed, nodes = assign(points, tree), {}
        for row in placed.groupBy("shard").agg(F.sum("_weight").alias("total"), *bounds).collect():
            n = parts[row["shard"]]
            if n > 1:
                widths = [(float(row[f"high{i}"] or 0) - float(row[f"low{i}"] or 0)) / ((high[i] - low[i]) or 1.0) for i in range(len(dimensions))]
                nodes[row["shard"]] = {"axis": widths.index(max(widths)), "total": row["total"], "want": row["total"] * (n // 2) / n, "shard_weight": row["total"] / n}
        if not nodes:
            break
        _medians(placed, nodes, leaves)
        cuts = tuple({"axis": n["axis"], "cut": n["cut"], "right": k + parts[k] // 2} if (n := nodes.get(k)) else None for k in range(leaves))
        tree = replace(tree, levels=(*tree.levels, cuts))
        parts = {k: v for node, n in parts.items() for k, v in ([(node, n // 2), (node + n // 2, n - n // 2)] if n > 1 else [(node, n)])}
    return tree


def number_slots(rows: DataFrame, blocks: int = 64) -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without gaps.

    Rows are numbered inside blocks of a shard, and each block starts where the
    ones before it end, so no task holds a whole shard.
    """
    rows = rows.withColumn("_block", F.pmod("_row", F.lit(blocks)))
    counts = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row", "doc_id"))
    numbered = rows.withColumn("_inside", inside).join(starts, ["shard", "_block"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_inside") - 1).drop("_block", "_inside", "_start")


def shard(docs: DataFrame, target_bytes: int | None = None, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, from 0.

    There are ``shards`` of them, or as many as ``target_bytes`` each asks for.
    Null and empty texts weigh one byte and count as equal; equal texts stay
    together unless they outweigh a whole shard; repeated rows are placed like their
    first.  Other columns pass through; a column ``shard`` is replaced, and
    names starting with an underscore are the operator's own.
    """
    docs = docs.drop("shard")
    held = stored(with_dimensions(docs).select("_weight", "_text", "_row", *DIMENSIONS))
    if target_bytes:
        shards = max(1, math.ceil((held.agg(F.sum("_weight")).first()[0] or 0) / target_bytes))
    placed = assign(with_dimensions(docs), grow(held, shards))
    return placed.select(*docs.columns, "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes, with a slot for each in its shard."""
    docs = with_dimensions(documents(spark, folder))
    held = stored(
        docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "_weight", "_text", "_row", *DIMENSIONS)
    )
    placed = number_slots(assign(held, grow(held, SHARDS)))
    return placed.select(
        "doc_id",
        F.col("_weight").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
