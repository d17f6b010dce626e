"""Nearest neighbours by randomly rotated one-bit codes.

Each vector is centred, scaled to length one, rotated at random, and kept as
the signs of its components: one bit per dimension, with two numbers that
correct for what the signs lose.  From these the distance to a query can be
estimated with a known error bound.  Only vectors whose lower bound reaches
into the nearest found so far are compared exactly.

Queries and vectors meet in pairs of blocks, so memory is bounded, every vector
is looked at, and a group of equal vectors is spread over all blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.sources.tables import table_path

NEIGHBOURS = 10
#: Width of the error bound in standard deviations of the estimate; more reranks more vectors.
BOUND = 3.0
#: Vectors and queries of a block.
VECTOR_BLOCK, QUERY_BLOCK = 16384, 32768
#: Queries estimated at once inside a block.
_TOGETHER = 32

_SEED = 20240514


def rotation(dimensions: int) -> np.ndarray:
    """The random rotation for vectors of this many dimensions, always the same."""
    draw = np.random.default_rng([_SEED, dimensions])
    turned, scale = np.linalg.qr(draw.normal(size=(dimensions, dimensions)))
    return turned * np.sign(np.diag(scale))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their distance from ``centre``, and how well the signs fit (0 to 1)."""
    moved = vectors - centre
    length = np.sqrt((moved**2).sum(axis=1))
    turned = (moved / np.where(length > 0, length, 1)[:, None]) @ rotation(vectors.shape[1])
    fit = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def bounds(queries: np.ndarray, centre: np.ndarray, code: np.ndarray, length: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance from each query to each vector, by the codes alone."""
    size = queries.shape[1]
    moved = queries - centre
    far = np.sqrt((moved**2).sum(axis=1))
    turned = (moved / np.where(far > 0, far, 1)[:, None]) @ rotation(size)
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    product = (turned.astype(np.float32) @ signs.T) / (math.sqrt(size) * fit)
    error = BOUND * np.sqrt(np.maximum(0, 1 - fit**2)) / (fit * math.sqrt(max(1, size - 1))) + 1e-5
    base, scale = far[:, None] ** 2 + length**2, 2 * far[:, None] * length
    slack = 1e-6 * base
    return base - scale * (product + error) - slack, base - scale * (product - error) + slack


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of a block's vectors to each query but itself: query id, vector id, distance."""
    centre = vectors.mean(axis=0)
    code, length, fit = encode(vectors, centre)
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries), _TOGETHER):
        some = slice(start, start + _TOGETHER)
        least, greatest = bounds(queries[some], centre, code, length, fit)
        own = query_ids[some][:, None] == ids
        greatest[own] = np.inf
        reach = np.partition(greatest, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(least), np.inf)
        near = (least <= reach[:, None]) & ~own
        for query_id, query, chosen in zip(query_ids[some], queries[some], near, strict=True):
            at = np.flatnonzero(chosen)
            distance = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], distance))[:k]
            found.append((np.full(len(best), query_id), ids[at[best]], distance[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``embedding``.  A vector with the query's
    own id isn't returned; equal distances go by the smaller id; where fewer
    vectors exist, all are returned.  Null, zero and non-finite vectors take no
    part, and vectors of different length are never compared.
    """
    size = F.size("embedding").alias("size")
    vectors = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", size)
    queries = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", size)
    n_vectors, n_queries = max(1, -(-vectors.count() // VECTOR_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("block", own(n_vectors)).withColumn("query_block", every(n_queries))
    right = queries.withColumn("query_block", own(n_queries)).withColumn("block", every(n_vectors))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        arrays = []
        for table in (block, asked):
            ids = table["vec_id"].to_numpy()
            values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64) if len(ids) else np.zeros(0)
            arrays += [ids, values.reshape(len(ids), -1) if len(ids) else np.zeros((0, 1))]
        found = search_block(*arrays, k) if len(arrays[0]) and len(arrays[2]) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("size", "block", "query_block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth stored vector among all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
