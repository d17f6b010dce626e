"""Text probabilities from a hashed maximum-entropy model.

The probability of a token is that of its class given the tokens before it,
times that of the token within its class.  Classes go by a word's last two
bytes, so unseen words have one too.  The class is predicted by a softmax over
hashed features: each of the last three tokens for itself (two of them skips),
and the classes of the last two together.  Within a class tokens go by their counts in the training texts, each
raised by one, with one more for all unseen tokens together.

The softmax is trained in rounds.  In each, tasks take gradient steps through
their own share of the texts, starting from the same weights, and the weights
they end with are averaged.  Token counts cover all training texts: the common
ones travel to the tasks as a table of bounded size, the others meet their
counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.samples import id_remainder
from roadspeed.llm.texts import Piece, documents, lists, lower, map_batches, mix, pieces, stored, words

CLASSES = 32
FEATURES = 4096
#: Tokens before the predicted one that are looked at, each for itself.
REACH = 3
ROUNDS = 2
LEARNING_RATE = 0.15
#: Tokens of one gradient step.
STEP_TOKENS = 4096
#: Distinct tokens whose counts travel to every task, at most.
COMMON_TOKENS = 1 << 17

_END = np.uint64(0x1F83D9ABFB41BD6B)  # the token that closes a document
_NONE = np.uint64(0x5BE0CD19137E2179)  # stands before the first token
_BLOCKS = 16


@dataclass
class Tokens:
    """The tokens of a piece, each document's closed by the end token."""

    hash: np.ndarray
    kind: np.ndarray
    document: np.ndarray
    features: np.ndarray  # token x feature


def tokens(piece: Piece) -> Tokens:
    found = words(piece)
    owner, count = found.documents(), len(piece)
    data = lower(piece.data).astype(np.uint64)
    before = np.maximum(found.end - 2, found.start)
    ending = mix(data[found.end - 1] << np.uint64(8) | data[before]) % np.uint64(CLASSES - 1)
    size = len(owner) + count
    own, end = np.arange(len(owner)) + owner, found.offsets[1:] + np.arange(count)
    hashes, kind, document = np.full(size + REACH, _NONE), np.full(size, CLASSES - 1), np.empty(size, dtype=np.int64)
    hashes[REACH + own], hashes[REACH + end] = found.hash, _END
    kind[own] = ending
    document[own], document[end] = owner, np.arange(count)
    place = np.arange(size) - np.append(0, end[:-1] + 1)[:count][document]
    before = [np.where(place >= back, hashes[REACH - back : REACH - back + size], _NONE) for back in range(1, REACH + 1)]
    kinds = np.append(np.zeros(2, np.int64), kind)
    pair = np.where(place >= 2, kinds[1:-1] * CLASSES + kinds[:-2], -1 - np.minimum(place, 1) * (1 + kinds[1:-1])).astype(np.uint64)
    hashed = [mix(h + np.uint64(back)) for back, h in enumerate([pair, *before])]
    features = np.stack([1 + (h % np.uint64(FEATURES - 1)).astype(np.int64) for h in hashed], axis=1)
    return Tokens(hashes[REACH:], kind, document, features)


def log_shares(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability, for each row of features."""
    logits = weights[features[:, 0]] + weights[0]
    for column in features.T[1:]:
        logits += weights[column]
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def descend(weights: np.ndarray, spread: np.ndarray, found: Tokens) -> None:
    """Gradient steps through some tokens; ``spread`` sums each feature's squared gradients."""
    for start in range(0, len(found.kind), STEP_TOKENS):
        some = slice(start, start + STEP_TOKENS)
        features, kind = found.features[some], found.kind[some]
        error = np.exp(log_shares(weights, features))
        error[np.arange(len(kind)), kind] -= 1
        active = np.concatenate([features.T.ravel(), np.zeros(1, np.int64)])
        order = np.argsort(active[:-1], kind="stable")
        feature, first = np.unique(active[order], return_index=True)
        steps = np.add.reduceat(error[order % len(kind)], first, axis=0)
        steps, feature = np.concatenate([steps, error.sum(axis=0, keepdims=True)]), np.append(feature, 0)
        spread[feature] += (steps**2).mean(axis=1)
        weights[feature] -= LEARNING_RATE * steps / np.sqrt(spread[feature] + 1e-6)[:, None]


def _train(docs: DataFrame) -> np.ndarray:
    """The weights after all rounds; every text is learned from once."""
    weights = np.zeros((FEATURES, CLASSES), dtype=np.float32)
    schema = "block int, part int, tokens double, sums array<float>"

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(x) for x in rows["sums"].to_numpy()], axis=0, dtype=np.float64).astype(np.float32)
        return pa.table(
            {
                "block": rows["block"].slice(0, 1),
                "part": pa.array([0], pa.int32()),
                "tokens": [float(sum(rows["tokens"].to_pylist()))],
                "sums": pa.array([total], pa.list_(pa.float32())),
            }
        )

    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, spread, seen = shared.value.copy(), np.zeros(FEATURES, dtype=np.float32), 0
            for batch in batches:
                for piece in pieces(batch.column(0)):
                    found = tokens(piece)
                    descend(own, spread, found)
                    seen += len(found.kind)
            if seen:
                part = TaskContext.get().partitionId() % 64
                sums = (own * np.float32(seen)).reshape(_BLOCKS, -1)
                columns = [pa.array(np.arange(_BLOCKS), pa.int32()), pa.array([part] * _BLOCKS, pa.int32()), pa.array([float(seen)] * _BLOCKS)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, lists(sums.ravel(), np.full(_BLOCKS, sums.shape[1]), pa.float32())], ["block", "part", "tokens", "sums"]
                )

        mine = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == turn).select("text")
        parts = mine.mapInArrow(run, schema).groupBy("block", "part").applyInArrow(add, schema)
        rows = sorted(parts.groupBy("block").applyInArrow(add, schema).collect())
        if rows:
            weights = np.concatenate([np.asarray(r["sums"]) / r["tokens"] for r in rows]).astype(np.float32).reshape(FEATURES, CLASSES)
    return weights


def _counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts: ``token``, ``kind``, ``n``."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [tokens(piece) for piece in pieces(batch.column(0))]
        if found:
            hashes, kind = np.concatenate([t.hash for t in found]), np.concatenate([t.kind for t in found])
            token, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(kind[first], pa.int32()), pa.array(n)], ["token", "kind", "n"])

    counted = map_batches(docs.select("text"), run, "token long, kind int, n long")
    return counted.groupBy("token", "kind").agg(F.sum("n").alias("n"))


def _common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens, all above one count and ``COMMON_TOKENS`` at most, sorted, with their counts."""
    level = F.floor(F.log2("n") * 8)
    above = least = 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        above += row["count"]
        if above > COMMON_TOKENS:
            least = row["level"] + 1
            break
    chosen = counts.where(level >= least).select("token", "n").toArrow()
    token, n = chosen["token"].to_numpy().view(np.uint64), chosen["n"].to_numpy()
    order = np.argsort(token)
    return token[order], n[order]


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learned from those of ``training``.

    Both tables hold ``doc_id`` (different in every row) and ``text``; null
    texts count as empty, and so as one end token.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (by token counts alone) and ``score``.
    """
    counts = stored(_counts(training))
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    room = np.ones(CLASSES)
    for row in kinds:
        room[row["kind"]] += row["n"] + row["distinct"]
    train_tokens = sum(row["n"] for row in kinds)
    everything = float(train_tokens + sum(row["distinct"] for row in kinds) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((_train(training), *_common(counts), np.log10(room)))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        weights, common, n, room = shared.value
        for piece in pieces(batch.column("text")):
            found, size = tokens(piece), len(piece)
            gain = np.empty(len(found.kind))
            for start in range(0, len(gain), STEP_TOKENS):
                some = slice(start, start + STEP_TOKENS)
                shares = log_shares(weights, found.features[some])
                gain[some] = shares[np.arange(len(shares)), found.kind[some]]
            gain = gain / np.log(10) - room[found.kind]
            at = np.minimum(np.searchsorted(common, found.hash), max(0, len(common) - 1))
            known = common[at] == found.hash if len(common) else np.zeros(len(at), dtype=bool)
            raised = np.zeros(len(at))
            raised[known] = np.log10(n[at[known]] + 1.0)
            sums = [pa.array(np.bincount(found.document, weights=x, minlength=size)) for x in (known, raised, gain)]
            rare = lists(found.hash[~known].view(np.int64), np.bincount(found.document[~known], minlength=size), pa.int64())
            ids = batch.column("doc_id").slice(piece.first, size)
            n_tokens = pa.array(np.bincount(found.document, minlength=size))
            columns = [ids, n_tokens, *sums, rare]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "known", "raised", "gain", "rare"])

    schema = "doc_id long, n_tokens long, known double, raised double, gain double, rare array<long>"
    scored = stored(map_batches(docs.select("doc_id", "text"), run, schema))
    rare = scored.select("doc_id", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
    rare = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("added"))
    raised = F.col("raised") + F.coalesce("added", F.lit(0.0))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (raised - F.col("n_tokens") * F.log10(F.lit(everything))).alias("base_score"),
        (raised + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned without the held-out seventh of the ids."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = id_remainder(7) == 2
    return score(docs, docs.where(~held_out)).withColumn("held_out", held_out)
