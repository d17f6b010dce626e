"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.sources.tables import table_path

#: Documents with more bytes are left out of samples (never out of scoring).
LONGEST_BYTES = 32 << 10


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id written as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """The stored labels: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(folder, "labels"))


def labelled_texts(docs: DataFrame, marks: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` texts of each class (0 and 1) of ``label``: columns ``text`` and ``label``, in one partition.

    The documents are those whose hashed id is smallest, so a rerun takes the
    same.  Null labels, texts and ids and documents above ``LONGEST_BYTES``
    take no part.  The chosen ids, ``2 * rows`` at most, travel to the texts.
    """
    marked = marks.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [marked.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows) for value in (0, 1)]
    texts = docs.where(F.octet_length("text").between(1, LONGEST_BYTES)).select("doc_id", "text")
    return texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").repartition(1).sortWithinPartitions(order, "doc_id").select("text", "label")
