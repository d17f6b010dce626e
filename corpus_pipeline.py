"""From stored documents to training shards, in five stages.

Each stage takes what the one before kept and is written as a table before the
next one reads it.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadspeed.llm import decontamination, mixing, near_copies, quality, sharding
from roadspeed.llm.samples import labels
from roadspeed.llm.texts import documents, stored

#: Bytes of text wanted in a shard: small enough to fetch while training, large enough to read in one go.
SHARD_BYTES = 64 << 20


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, labels(spark, folder))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return decontamination.decontaminate(docs, decontamination.benchmark_items(spark, folder))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number each document's shard; there are as many as ``SHARD_BYTES`` each asks for."""
    return sharding.shard(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
