"""Logged conversations as training texts, without the snapshots that longer ones contain.

A chat that is logged after every turn leaves one conversation per turn, each
the beginning of the next.  Every conversation's beginnings get a rolling hash;
one whose whole hash is a beginning of a longer conversation is dropped, and of
equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.llm.texts import stored
from roadspeed.sources.tables import table_path


def with_beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` from 1, and ``beginning``, a hash of all turns up to it.

    Repeated rows count once; turns of one number go by role and text.  A null
    role or text counts as an empty one; turns without a conversation are left out.
    """
    empty = F.lit("")
    turns = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.where(F.col("conv_id").isNotNull()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each hash knows its place, so their sum knows the order; two sums make chance matches negligible.
    sums = [F.sum(F.xxhash64("place", "role", "text", F.lit(salt)).cast("decimal(20,0)")).over(upto) for salt in (1, 2)]
    return turns.withColumn("beginning", F.concat_ws(":", "place", *(s.cast("string") for s in sums)))


def maximal(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that no other one contains from its start."""
    turns = stored(with_beginnings(turns))
    marks = turns.select("conv_id", "place", "beginning")
    whole = marks.groupBy("conv_id").agg(F.max(F.struct("place", "beginning")).alias("last")).select("conv_id", "last.*")
    ends = whole.select("conv_id", F.col("place").alias("n_turns"))
    inner = marks.join(ends, "conv_id").where("place < n_turns").select("beginning").distinct()
    # Equal conversations become one row first, so that many of them don't meet in one task.
    kept = whole.groupBy("beginning").agg(F.min("conv_id").alias("conv_id")).join(inner, "beginning", "left_anti")
    return turns.join(kept.select("conv_id"), "conv_id", "left_semi").drop("beginning")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns`` and ``text``, each turn headed by its role."""
    said = F.array_sort(F.collect_list(F.struct("place", "role", "text")))

    def line(turn: Column) -> Column:
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))

    chats = turns.groupBy("conv_id").agg(said.alias("said"))
    return chats.select("conv_id", F.size("said").alias("n_turns"), F.array_join(F.transform("said", line), "").alias("text"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All stored conversations that no longer one contains, as texts."""
    return render(maximal(spark.read.parquet(table_path(folder, "conversations"))))
