"""Reproducible train/test split of examples and the trainability check.

Membership comes from a hash of the seed, the target and the label minute, so
it never depends on partitioning, ordering or the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.speed import TOP_CLASS

SEED = 11
TRAIN_SHARE = 60


def hash_bucket(seed: int, name: Column, minute: Column) -> Column:
    """A number from 0 to 99 for a monitor and minute: MD5 of ``seed|id|unix
    seconds``, first eight hex digits read as an unsigned number, modulo 100.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), name, F.unix_seconds(minute).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def split_examples(examples: DataFrame, seed: int = SEED, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Add ``is_train``: the hash of target and label minute is below the share."""
    return examples.withColumn("is_train", hash_bucket(seed, F.col("target_id"), F.col("label_minute")) < train_share)


def usable(examples: DataFrame) -> DataFrame:
    """Examples whose label is a trainable class (0 to 10)."""
    return examples.where(F.col("label").between(0, TOP_CLASS))


def chronological_split(examples: DataFrame, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Add ``is_train``: the first floor(share% of count) examples of each
    target by label minute train, the rest test.

    The window is per target, whose examples are bounded by the look-back.
    """
    by_target = Window.partitionBy("target_id")
    ordered = by_target.orderBy("label_minute")
    return (
        examples.withColumn("rn", F.row_number().over(ordered))
        .withColumn("cnt", F.count(F.lit(1)).over(by_target))
        .withColumn("is_train", F.col("rn") <= F.floor(F.col("cnt") * train_share / 100))
        .drop("rn", "cnt")
    )


def side_counts(split: DataFrame) -> DataFrame:
    """Per target: usable examples on each side of the split."""
    return usable(split).groupBy("target_id").agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
    )


def trainable_targets(split: DataFrame, targets: DataFrame) -> DataFrame:
    """Every target with its side sizes; trainable iff both sides are non-empty."""
    counts = side_counts(split)
    return (
        targets.select("target_id")
        .distinct()
        .join(counts, "target_id", "left")
        .select(
            "target_id",
            F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        )
        .withColumn("trainable", (F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def label_balance(split: DataFrame) -> DataFrame:
    """Per target and label (negative labels included): count, training count, share."""
    per_label = split.groupBy("target_id", "label").agg(
        F.count(F.lit(1)).alias("examples"), F.count_if("is_train").alias("in_train")
    )
    total = Window.partitionBy("target_id")
    return per_label.withColumn(
        "share", F.col("examples") / F.sum("examples").over(total)
    )
