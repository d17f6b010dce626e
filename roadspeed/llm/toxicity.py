"""Toxic documents by compression distance.

Two zstandard dictionaries are made from a bounded sample of labelled texts:
one holds the words that tell toxic texts, the other as many ordinary ones,
first those that begin alike; both end with the same common words.  A text
window that compresses better with the toxic dictionary speaks the way toxic
texts do.

A window is one word, written three times or more: short enough that a single insult
in a long text counts in full, and repeated so that the saving shows in the
length.  The dictionaries hold their words as such windows, edges included, so a
whole telling word is one match, and one that only shares syllables with it isn't.
Equal words are measured once, so the cost follows the distinct words.
The widest lead of the toxic dictionary in a document is turned into a
probability with thresholds calibrated on sample documents kept for that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.samples import id_remainder, labelled_texts, labels
from roadspeed.llm.texts import Piece, documents, lower, pieces, sequences, words

#: Labelled documents learned from, per class; every third calibrates.
SAMPLE_ROWS = 2500
#: Bytes of the part that both dictionaries share; their own parts are as long as the telling words need.
SHARED_BYTES = 6144
#: A word tells toxic texts if so many of them and this share have it, and this many times the share of ordinary ones.
TELLING_TEXTS, TELLING_SHARE, TELLING_LEAD = 3, 0.015, 20
#: Widest lead that is told apart, in bytes.
WIDEST = 12
#: Bytes of a window at least; zstandard stores shorter ones as they are.
SHORTEST_WINDOW = 40
#: Words whose lead a task remembers.
REMEMBERED = 400_000

#: Bytes of the beginning by which ordinary words resemble telling ones.
_BEGINNING = 4
#: Matches shorter than six bytes are mere syllables.
_SETTINGS = {"search_log": 7, "min_match": 6, "strategy": zstandard.STRATEGY_LAZY2}
#: Places for the word sequences seen, to tell copies by.
_SEEN_BITS = 26


@dataclass(frozen=True)
class Model:
    """The two dictionaries, and the probability for each lead from 0 to ``WIDEST`` bytes."""

    toxic: bytes
    ordinary: bytes
    chance: tuple[float, ...]


def window(word: bytes) -> bytes:
    """The word as it is measured and kept in dictionaries."""
    return (b" " + word) * max(3, SHORTEST_WINDOW // (len(word) + 1)) + b" "


class Distance:
    """How many bytes shorter a window gets with the toxic dictionary than with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        log = max(15, len(toxic).bit_length())
        logs = {"window_log": log + 1, "hash_log": log, "chain_log": log}
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS, **logs, write_content_size=False, write_checksum=False, write_dict_id=False)
        made = []
        for content in (toxic, ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        self._toxic, self._ordinary = made
        self._known: dict[int, int] = {}

    def lead(self, word: bytes) -> int:
        measured = window(word)
        return len(self._ordinary(measured)) - len(self._toxic(measured))

    def widest(self, piece: Piece) -> np.ndarray:
        """The widest lead among the words of each document; 0 without any."""
        found, data = words(piece), lower(piece.data).tobytes()
        distinct, first, number = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        leads, known = np.zeros(len(distinct), dtype=np.int64), self._known
        begin, end = found.start[first].tolist(), found.end[first].tolist()
        for i, key in enumerate(distinct.tolist()):
            lead = known.get(key)
            if lead is None:
                lead = known[key] = self.lead(data[begin[i] : end[i]])
            leads[i] = lead
        widest = np.zeros(len(piece), dtype=np.int64)
        np.maximum.at(widest, found.documents(), leads[number])
        return np.minimum(widest, WIDEST)


def _without_copies(texts: pa.Array) -> pa.Array:
    """The texts that don't mostly repeat earlier ones; the rare words of a text copied often would seem common."""
    seen, new = np.zeros(1 << _SEEN_BITS, dtype=bool), []
    for piece in pieces(texts):
        found = words(piece)
        for start, end in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
            place = np.unique(sequences(found.hash[start:end], max(1, min(3, end - start))) >> np.uint64(64 - _SEEN_BITS))
            new.append(2 * np.count_nonzero(seen[place]) <= len(place))
            seen[place] = True
    return texts.filter(pa.array(new, pa.bool_()))


def _text_counts(texts: pa.Array) -> Counter[bytes]:
    """In how many texts each word occurs."""
    count: Counter[bytes] = Counter()
    for piece in pieces(texts):
        data = lower(piece.data).tobytes()
        for start, end in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), strict=True):
            count.update(set(data[start:end].split()))
    return count


def _by_count(count: Counter[bytes]) -> list[bytes]:
    """The words, most common first."""
    return [word for word, _ in sorted(count.items(), key=lambda x: (-x[1], x[0]))]


def _telling_words(toxic: pa.Array, ordinary: Counter[bytes], ordinary_texts: int) -> list[bytes]:
    """The words that toxic texts have and ordinary ones lack, most common first."""
    least = max(TELLING_TEXTS, TELLING_SHARE * len(toxic))
    lead = TELLING_LEAD * len(toxic) / max(1, ordinary_texts)
    count = _text_counts(toxic)
    return _by_count(Counter({w: n for w, n in count.items() if n >= least and n >= lead * (ordinary[w] + 0.2)}))


def _content(parts: list[bytes], size: int) -> bytes:
    """The first parts that fit into ``size`` bytes, the first one last, where matches are cheapest."""
    chosen: list[bytes] = []
    for part in parts:
        size -= len(part) + 1
        if size < 0:
            break
        chosen.append(part)
    return b" ".join(chosen[::-1])


def _own_parts(telling: list[bytes], others: list[bytes]) -> tuple[bytes, bytes]:
    """The windows of all telling words, and as many bytes of other words' windows, first of those that begin alike."""
    toxic = b"".join(window(word) for word in reversed(telling))
    beginnings = {word[:_BEGINNING] for word in telling}
    usual, room = [], len(toxic)
    for word in sorted(others, key=lambda word: word[:_BEGINNING] not in beginnings):
        room -= len(window(word))
        if room < 0:
            break
        usual.append(window(word))
    return toxic, b"".join(reversed(usual)).rjust(len(toxic))


def fit(texts: pa.Array, classes: np.ndarray) -> Model:
    """Make the dictionaries from two thirds of the texts, and calibrate on the others."""
    kept = np.arange(len(texts)) % 3 == 0
    toxic, ordinary = (_without_copies(texts.filter(pa.array(~kept & (classes == c)))) for c in (1, 0))
    count = _text_counts(ordinary)
    common = _by_count(count)
    shared = _content(common, SHARED_BYTES)
    own, usual = _own_parts(_telling_words(toxic, count, len(ordinary)), common[shared.count(b" ") + 1 :])
    dictionaries = own + b" " + shared, usual + b" " + shared
    distance = Distance(*dictionaries)
    widest = np.concatenate([np.zeros(0, np.int64), *(distance.widest(piece) for piece in pieces(texts.filter(pa.array(kept))))])
    counts = [np.bincount(widest[classes[kept] == c], minlength=WIDEST + 1).astype(float) for c in (0, 1)]
    shares = [np.cumsum(n[::-1])[::-1] / max(1.0, n.sum()) for n in counts]
    # Where the lead reaches t bytes: toxic texts that do, against ordinary ones that do; a wider lead never counts for less.
    chance = (shares[1] + 1e-3) / (shares[0] + shares[1] + 2e-3)
    level = [(counts[1][t] + 0.02) / (counts[0][t] + counts[1][t] + 0.1) for t in range(WIDEST + 1)]
    chance = np.maximum.accumulate(np.where(np.arange(WIDEST + 1) == 0, level, np.minimum(chance, level)))
    return Model(*dictionaries, tuple(chance.tolist()))


def score(docs: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``toxicity``, from 0 to 1; texts without words get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*dict.fromkeys([*columns, "text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name in columns) + ", toxicity double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance, chance = Distance(shared.value.toxic, shared.value.ordinary), np.array(shared.value.chance)
        for batch in batches:
            widest = [np.zeros(0, np.int64), *(distance.widest(piece) for piece in pieces(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in columns), pa.array(chance[np.concatenate(widest)])], [*columns, "toxicity"]
            )

    return source.mapInArrow(run, schema)


def learn(docs: DataFrame, marks: DataFrame) -> Model:
    """A model of ``marks.toxic`` from a bounded sample; without labelled texts every score is the same."""
    sample = labelled_texts(docs, marks, "toxic", SAMPLE_ROWS).toArrow().combine_chunks()
    texts = sample["text"].chunk(0) if sample.num_rows else pa.array([], pa.string())
    return fit(texts, sample["label"].to_numpy())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out quarter of the ids."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = learn(docs, labels(spark, folder).where(id_remainder(4) != 2))
    return score(docs, model, ["doc_id"]).select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
