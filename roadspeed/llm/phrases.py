"""Collocations: phrases of two to four words that occur together more than their parts apart.

Almost all word sequences are rare, so they are sifted before they are counted.
The first pass puts hashes of all sequences into Misra-Gries summaries, one per
range of hashes: a summary has more counters than its share of the corpus
divided by the threshold, and what it subtracts when it is full stays below the
threshold, so every frequent sequence survives.  Survivors set bits in a filter
of fixed size.  The second pass counts the sequences that the filter lets
through, exactly and by their words; scores follow from these counts in SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.llm.texts import Piece, Words, documents, mix, pieces, sequences, stored, words

LONGEST = 4
THRESHOLD = 30
#: Phrases listed per language.
LISTED = 2000
#: A phrase is dropped when a longer one holds it in this share of its occurrences or more, in percent.
COVERED = 80
UNKNOWN = "und"

#: Counters of one summary, and bits of the filter that all tasks are sent (32 MB).
COUNTERS, FILTER_BITS = 1 << 20, 1 << 28
#: Fewest ranges of hashes, for parallel work on small corpora.
LEAST_RANGES = 256
#: Sequences a task combines before it passes them on.
COMBINED = 1 << 21

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Bytes of a word: all but space, tab and what ends a piece of text.
_INSIDE = ~_BREAKS
_INSIDE[[0x20, 0x09]] = False

_SUMMARY = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


@lru_cache(maxsize=1024)
def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[Piece, Words, np.ndarray, list[str]]]:
    """The batch's texts by piece: their words, the salt of each word's language, and the languages."""
    langs = [lang if lang is not None else UNKNOWN for lang in batch["lang"].to_pylist()]
    salts = np.array([_salt(lang) for lang in langs], dtype=np.uint64)
    for piece in pieces(batch["text"]):
        found = words(piece, _INSIDE)
        yield piece, found, salts[piece.first + found.documents()], langs


def _sequences(piece: Piece, found: Words, salts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the first words and hashes of all sequences that no break or document's end parts."""
    part = np.cumsum(_BREAKS[piece.data])[found.start] + found.documents()
    for size in range(1, LONGEST + 1):
        first = np.flatnonzero(part[size - 1 :] == part[: len(part) - size + 1])
        yield size, first, mix(sequences(found.hash, size)[first] ^ salts[first] ^ np.uint64(size))


@dataclass
class Summary:
    """Counters of the commonest of many keys; merging another one never loses a key of ``threshold`` occurrences."""

    threshold: int
    counters: int
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    subtracted: int = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(place, weights=counts, minlength=len(self.keys)).astype(np.int64)
        if len(self.keys) > self.counters:
            least = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            # With several very common keys the summary may have to outgrow its size to keep the guarantee.
            least = min(least, self.threshold - 1 - self.subtracted)
            kept = self.counts > least
            self.keys, self.counts = self.keys[kept], self.counts[kept] - least
            self.subtracted += least

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts >= self.threshold - self.subtracted]


def _summaries(ranges: int):
    """Per task and range of hashes: the keys (the hashes' low halves) and how often each occurred."""
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def combine(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(held)
        held.clear()
        every.sort()
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        hashes, counts = every[first], np.diff(np.append(first, len(every)))
        bounds = np.searchsorted(hashes >> shift, np.arange(ranges + 1, dtype=np.uint64))
        keys, counts = hashes.astype(np.uint32), counts.astype(np.uint32)
        cut = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        columns = [[i for i, _, _ in cut], [keys[a:b].tobytes() for _, a, b in cut], [counts[a:b].tobytes() for _, a, b in cut]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SUMMARY.types)], schema=_SUMMARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for piece, found, salts, _ in _texts(batch):
                held += [hashes for _, _, hashes in _sequences(piece, found, salts)]
                if sum(map(len, held)) > COMBINED:
                    yield combine(held)
        if held:
            yield combine(held)

    return run


def _filters(threshold: int, counters: int, bits: int):
    """Merge the summaries, sorted by range, and give each range's part of the filter."""

    def part(number: int, summary: Summary) -> pa.RecordBatch:
        marks = np.zeros(bits, dtype=bool)
        marks[summary.survivors() % np.uint32(bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["range", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, summary, waiting = None, None, []

        def merge() -> None:
            if waiting:
                summary.merge(*(np.concatenate(column) for column in zip(*waiting)))
                waiting.clear()

        for batch in batches:
            for i, keys, counts in zip(*(batch[c] for c in _SUMMARY.names)):
                if (i := i.as_py()) != number:
                    if summary is not None:
                        merge()
                        yield part(number, summary)
                    number, summary = i, Summary(threshold, counters)
                waiting.append((np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32)))
                if sum(len(k) for k, _ in waiting) > counters:
                    merge()
        if summary is not None:
            merge()
            yield part(number, summary)

    return run


def _counts(filter_bits, ranges: int, bits: int):
    """Count the sequences that pass the filter, by their words; ``size`` 0 counts all words of a language."""
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = filter_bits.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        phrases: dict[int, tuple[str, str, int]] = {}
        totals: dict[str, int] = {}
        waiting = 0

        def combine() -> None:
            """Add up what is held, so that memory follows the number of different phrases."""
            nonlocal waiting
            hashes, place = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
            held[:] = [(hashes, np.bincount(place, weights=np.concatenate([c for _, c in held])).astype(np.int64))]
            waiting = 0

        def flush() -> pa.RecordBatch:
            rows = [(lang, "", 0, n) for lang, n in totals.items()]
            if held:
                combine()
                rows += [(*phrases[h], n) for h, n in zip(*(column.tolist() for column in held[0]))]
            held.clear(), phrases.clear(), totals.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _COUNTS.types)], schema=_COUNTS)

        for batch in batches:
            for piece, found, salts, langs in _texts(batch):
                for document, n in enumerate(np.diff(found.offsets).tolist()):
                    lang = langs[piece.first + document]
                    totals[lang] = totals.get(lang, 0) + n
                text = None
                for size, first, hashes in _sequences(piece, found, salts):
                    place = (hashes >> shift).astype(np.int64) * bits + (hashes.astype(np.uint32) % np.uint32(bits)).astype(np.int64)
                    passed = (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                    hashes, at, counts = np.unique(hashes[passed], return_index=True, return_counts=True)
                    first = first[passed][at]
                    held.append((hashes, counts))
                    waiting += len(hashes)
                    new = [i for i, h in enumerate(hashes.tolist()) if h not in phrases]
                    if new and text is None:
                        text = piece.data.tobytes()
                        owner = found.documents()
                    for i in new:
                        a = int(first[i])
                        said = b" ".join(text[found.start[k] : found.end[k]] for k in range(a, a + size)).decode()
                        phrases[int(hashes[i])] = (langs[piece.first + int(owner[a])], _folded(said), size)
                if waiting > COMBINED:
                    combine()
                if len(phrases) > COMBINED // 4:
                    yield flush()
        if totals:
            yield flush()

    return run


_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def _folded(text: str) -> str:
    return text.translate(_LOWER)


def frequent_sequences(docs: DataFrame, threshold: int = THRESHOLD, counters: int = COUNTERS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Word sequences of up to four words with ``threshold`` occurrences or more in their language.

    Columns: lang, phrase (words joined by a space), size, n.  Rows of size 0
    hold the number of all words of each language.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    # Each word takes two bytes at least and begins up to four sequences.
    most = 2 * (docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)
    ranges = LEAST_RANGES
    while ranges * counters * threshold < 2 * most:
        ranges *= 2
    bits = max(8, filter_bits // ranges)
    summaries = docs.mapInArrow(_summaries(ranges), "range int, keys binary, counts binary")
    dealt = summaries.repartition("range").sortWithinPartitions("range")
    marks = np.zeros((ranges, bits // 8), dtype=np.uint8)
    # The parts of the filter, of fixed size together whatever the corpus.
    for row in dealt.mapInArrow(_filters(threshold, counters, bits), "range int, bits binary").collect():
        marks[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    sent = spark.sparkContext.broadcast(marks.ravel())
    found = docs.mapInArrow(_counts(sent, ranges, bits), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("size") == 0))


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, covered: int = COVERED) -> DataFrame:
    """Frequent phrases of two to four words with the score of their weakest cut.

    A phrase that occurs ``a`` times is cut in two parts with ``l`` and ``r``
    occurrences, which scores two million times a / (l + r), rounded down; the
    cut with the lowest score counts, the first on a tie.  Phrases that a longer
    frequent one holds in ``covered`` percent of their occurrences are left out.
    Words are lower-cased in A-Z and never joined across punctuation or lines.
    Null texts are empty, a null language is ``und``; other columns are ignored,
    and an empty table gives no rows.  Columns: lang, phrase, a, l, r, n (all
    words of the language), score.
    """
    counts = stored(frequent_sequences(docs, threshold))
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    held = candidates.where("size > 2").select(
        "lang", "a", "words", F.col("size").alias("of"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("size")
    ).select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("of") - F.col("size") + 1)).alias("first"))
    longer = held.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100BD * longer < {covered}BD * a"))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.lit(LONGEST)).alias("right"))
    known = counts.where("size > 0").select("lang", "phrase", "n")
    scored = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(2000000BD * a) div (cast(l AS decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    words_in = counts.where("size = 0").select("lang", "n")
    return weakest.join(words_in, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(spark: SparkSession, folder: str, listed: int = LISTED) -> DataFrame:
    """The best collocations of each language in the stored documents, ranked from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents(spark, folder)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
