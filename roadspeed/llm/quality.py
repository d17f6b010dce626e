"""Text quality from learned subword embeddings.

A document is the average of the vectors of its features: its words, its runs
of three and four bytes, and whether a word repeats the one before it.  Vectors
are found by hashing, so there is no vocabulary.  A softmax over two classes
reads the average; vectors and softmax are learned together by stochastic
gradient descent on a bounded sample of labelled documents.

The score is linear in the average, so for scoring each vector shrinks to the
one number it adds, and a document costs one look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.samples import id_remainder, labelled_texts, labels
from roadspeed.llm.texts import Piece, documents, map_batches, pieces, words

BUCKET_BITS = 17
DIMENSIONS = 8
#: Labelled documents learned from, per class.
SAMPLE_ROWS = 3000
EPOCHS = 6
LEARNING_RATE = 20.0

_REPEAT = 0  # the bucket of "a word that repeats the one before it"
_EMPTY = 1  # the bucket every document has


def features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of a piece's documents, and the document of each."""
    count = len(piece)
    found = words(piece, fold=False)
    owner = found.documents()
    again = np.flatnonzero((found.hash[1:] == found.hash[:-1]) & (owner[1:] == owner[:-1])) + 1
    buckets = [np.full(count, _EMPTY), (found.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.full(len(again), _REPEAT)]
    owners = [np.arange(count), owner, owner[again]]
    data, place = piece.data.astype(np.uint32), np.repeat(np.arange(count), np.diff(piece.offsets))
    shift = np.uint32(32 - BUCKET_BITS)
    if len(data) > 2:
        gram = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        whole = place[:-2] == place[2:]
        buckets.append((gram * np.uint32(0x9E3779B1) >> shift)[whole])
        owners.append(place[:-2][whole])
        gram = gram[:-1] | data[3:] << np.uint32(24)
        whole = place[:-3] == place[3:]
        buckets.append((gram * np.uint32(0x85EBCA77) >> shift)[whole])
        owners.append(place[:-3][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def fit(texts: pa.Array, classes: np.ndarray, seed: int = 7) -> np.ndarray:
    """What each feature adds to the log odds of class 1, learned from labelled texts."""
    examples = []
    for piece in pieces(texts):
        bucket, owner = features(piece)
        key, n = np.unique(owner << BUCKET_BITS | bucket, return_counts=True)
        bounds = np.searchsorted(key >> BUCKET_BITS, np.arange(len(piece) + 1))
        for i in range(len(piece)):
            own = slice(bounds[i], bounds[i + 1])
            examples.append(((key[own] & ((1 << BUCKET_BITS) - 1)).astype(np.int32), (n[own] / n[own].sum()).astype(np.float32)))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((2, DIMENSIONS), dtype=np.float32)
    output[1] = draw.uniform(-1, 1, DIMENSIONS)
    target = np.eye(2, dtype=np.float32)[classes]
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = draw.permutation(len(examples))
        i = order[step % len(examples)]
        bucket, weight = examples[i]
        rate = LEARNING_RATE * (1 - step / steps)
        mean = weight @ vectors[bucket]
        logits = output @ mean
        share = np.exp(logits - logits.max())
        error = share / share.sum() - target[i]
        pull = error @ output
        output -= 0.01 * rate * np.outer(error, mean)
        vectors[bucket] -= rate * weight[:, None] * pull
    return vectors @ (output[1] - output[0])


def score(docs: DataFrame, model: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``quality``: from 0 to 1, higher for text like that of class 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*dict.fromkeys([*columns, "text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name in columns) + ", quality double"

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        odds = [np.zeros(0)]
        for piece in pieces(batch.column("text")):
            bucket, owner = features(piece)
            total = np.bincount(owner, weights=shared.value[bucket], minlength=len(piece))
            odds.append(total / np.bincount(owner, minlength=len(piece)))
        quality = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500)))
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in columns), pa.array(quality)], [*columns, "quality"])

    return map_batches(source, run, schema)


def learn(docs: DataFrame, marks: DataFrame) -> np.ndarray:
    """A model of ``marks.quality`` from a bounded sample of the marked documents.

    One task learns from the sample, so the driver holds only the model, not the
    texts and their features.  Without labelled texts every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [batch for batch in batches if batch.num_rows]:
            sample = pa.Table.from_batches(found).combine_chunks()
            model = fit(sample["text"].chunk(0), sample["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    learned = labelled_texts(docs, marks, "quality", SAMPLE_ROWS).mapInArrow(run, "model binary").first()
    return np.frombuffer(learned["model"], np.float32) if learned else np.zeros(1 << BUCKET_BITS, dtype=np.float32)


def good_documents(docs: DataFrame, marks: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those scored below ``least``; columns, of any names, unchanged."""
    model = learn(docs, marks)
    safe = docs.toDF(*(f"column{i}" if c != "text" else c for i, c in enumerate(docs.columns)))
    return score(safe, model, safe.columns).where(F.col("quality") >= least).select(safe.columns).toDF(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without the held-out third of the ids."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = learn(docs, labels(spark, folder).where(id_remainder(3) != 1))
    return score(docs, model, ["doc_id"]).select(
        "doc_id",
        (id_remainder(3) == 1).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
