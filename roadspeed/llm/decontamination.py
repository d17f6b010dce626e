"""Passages of benchmark items found in documents.

An item is cut into windows of 13 consecutive words (a shorter item is one
window), and a document is contaminated by the windows it contains.  This is a
containment join with a prefix filter: a window's five-word shingles are ordered
by how rare they are in the corpus, and as all of them must occur, looking for
the rarest is enough.  Where it occurs, its place in the window says where the
window would start; the document's bounds rule some starts out, and comparing
the words settles the others.

The items travel to the documents, in blocks of bounded size, so documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.texts import ALPHANUMERIC, Words, documents, lists, map_batches, pieces, ranges, sequences, words
from roadspeed.sources.tables import table_path

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Bytes of item texts that are sent to the tasks at once.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 20


@dataclass
class Windows:
    """The distinct windows of some items and the shingle by which each is found."""

    words: np.ndarray  # window x place: word hashes, 0 beyond the window's length
    length: np.ndarray
    item: np.ndarray  # of each (window, item) pair, grouped by window
    item_offsets: np.ndarray
    names: np.ndarray
    shingles: dict[int, np.ndarray]  # by shingle length: window x place


@dataclass
class Probes:
    """Per shingle length: the sorted shingles to look for, and the windows and places of each."""

    shingle: np.ndarray
    offsets: np.ndarray
    window: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a shingle of the index, and which one."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        number = np.minimum(np.searchsorted(self.shingle, hashes[at]), len(self.shingle) - 1)
        found = self.shingle[number] == hashes[at]
        return at[found], number[found]


def cut_windows(names: list[str], texts: pa.Array) -> Windows:
    """The windows of items; equal windows of several items are kept once."""
    rows, lengths, items = [], [], []
    for piece in pieces(texts):
        found = words(piece, ALPHANUMERIC)
        count = np.diff(found.offsets)
        length = np.minimum(count, WINDOW_WORDS)
        windows = np.where(count > 0, count - length + 1, 0)
        start = ranges(found.offsets[:-1], windows)
        length = np.repeat(length, windows)
        place = np.arange(WINDOW_WORDS)
        padded = np.concatenate([found.hash, np.zeros(WINDOW_WORDS, np.uint64)])
        rows.append(np.where(place < length[:, None], padded[start[:, None] + place], np.uint64(0)))
        lengths.append(length)
        items.append(piece.first + np.repeat(np.arange(len(piece)), windows))
    if not rows or not sum(map(len, rows)):
        return Windows(np.zeros((0, WINDOW_WORDS), np.uint64), *[np.zeros(0, int)] * 2, np.zeros(1, int), np.array(names), {})
    distinct, first, window = np.unique(np.concatenate(rows), axis=0, return_index=True, return_inverse=True)
    length = np.concatenate(lengths)[first]
    pairs = np.unique(np.stack([window.ravel(), np.concatenate(items)], axis=1), axis=0)
    shingles = {}
    for size in np.unique(np.minimum(length, SHINGLE_WORDS)).tolist():
        flat = sequences(distinct.ravel(), size)
        place = np.arange(WINDOW_WORDS - size + 1)
        shingles[size] = flat[np.arange(len(distinct))[:, None] * WINDOW_WORDS + place]
    return Windows(distinct, length, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), np.array(names), shingles)


def _probes(shingle: np.ndarray, window: np.ndarray, place: np.ndarray) -> Probes:
    order = np.argsort(shingle, kind="stable")
    distinct, first = np.unique(shingle[order], return_index=True)
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[distinct >> np.uint64(64 - _FILTER_BITS)] = True
    return Probes(distinct, np.append(first, len(shingle)), window[order], place[order], seen)


def _all_shingles(windows: Windows) -> dict[int, Probes]:
    """Every shingle of every window, to count them in the corpus."""
    found = {}
    for size, hashes in windows.shingles.items():
        own = np.minimum(windows.length, SHINGLE_WORDS) == size
        window, place = np.nonzero(own[:, None] & (np.arange(hashes.shape[1]) <= windows.length[:, None] - size))
        found[size] = _probes(hashes[window, place], window, place)
    return found


def _rarest(windows: Windows, every: dict[int, Probes], counts: dict[int, np.ndarray]) -> dict[int, Probes]:
    """For each window its rarest shingle, the first of equally rare ones."""
    found = {}
    for size, probes in every.items():
        count = np.repeat(counts[size], np.diff(probes.offsets))
        shingle = np.repeat(probes.shingle, np.diff(probes.offsets))
        order = np.lexsort((probes.place, count, probes.window))
        _, first = np.unique(probes.window[order], return_index=True)
        chosen = order[first]
        found[size] = _probes(shingle[chosen], probes.window[chosen], probes.place[chosen])
    return found


def _corpus_counts(docs: DataFrame, every: dict[int, Probes]) -> dict[int, np.ndarray]:
    """How often each shingle of the items occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(every)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for size, probes in shared.value.items():
            total = np.zeros(len(probes.shingle), dtype=np.int64)
            for piece in pieces(batch.column(0)):
                _, number = probes.look_up(sequences(words(piece, ALPHANUMERIC).hash, size))
                total += np.bincount(number, minlength=len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), size)), pa.array(some), pa.array(total[some])], ["size", "number", "n"])

    counts = {size: np.zeros(len(probes.shingle), dtype=np.int64) for size, probes in every.items()}
    found = map_batches(docs.select("text"), count, "size long, number long, n long").groupBy("size", "number").agg(F.sum("n").alias("n"))
    for size, number, n in zip(*(c.to_numpy() for c in found.toArrow().columns), strict=True):
        counts[size][number] = n
    return counts


def _occurrences(found: Words, windows: Windows, probes: dict[int, Probes]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in the words of a piece: first word and window of each."""
    starts, which = [np.zeros(0, int)], [np.zeros(0, int)]
    for size, index in probes.items():
        at, number = index.look_up(sequences(found.hash, size))
        each = index.offsets[number + 1] - index.offsets[number]
        entry = ranges(index.offsets[number], each)
        window, start = index.window[entry], np.repeat(at, each) - index.place[entry]
        document = np.searchsorted(found.offsets, np.repeat(at, each), side="right") - 1
        fits = (start >= found.offsets[document]) & (start + windows.length[window] <= found.offsets[document + 1])
        window, start = window[fits], start[fits]
        place = np.arange(WINDOW_WORDS)
        beyond = place >= windows.length[window][:, None]
        text = found.hash[np.minimum(start[:, None] + place, len(found.hash) - 1)] if len(start) else np.zeros((0, WINDOW_WORDS), np.uint64)
        same = (beyond | (text == windows.words[window])).all(axis=1)
        starts.append(start[same])
        which.append(window[same])
    return np.concatenate(starts), np.concatenate(which)


def _search(docs: DataFrame, windows: Windows, probes: dict[int, Probes], columns: list[str]) -> DataFrame:
    """Add a block's occurrences to ``hits`` (runs of words, start and end in turn) and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast((windows, probes))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns)
    schema += ", _n_words long, _hits array<int>, _items array<string>"

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        windows, probes = shared.value
        earlier = batch.schema.get_field_index("_hits") >= 0
        n_words, hits, hit_counts, items, item_counts = [], [], [], [], []
        for piece in pieces(batch.column("text")):
            found = words(piece, ALPHANUMERIC)
            start, window = _occurrences(found, windows, probes)
            edges = np.zeros(len(found.hash) + 1, dtype=np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + windows.length[window], -1)
            each = windows.item_offsets[window + 1] - windows.item_offsets[window]
            owner = np.repeat(np.searchsorted(found.offsets, start, side="right") - 1, each)
            names = np.unique(np.stack([owner, windows.item[ranges(windows.item_offsets[window], each)]], axis=1), axis=0)
            names, owner = windows.names[names[:, 1]].tolist() if len(names) else [], names[:, 0]
            if earlier:
                rows = range(piece.first, piece.first + len(piece))
                for i, row in enumerate(rows):
                    for k, value in enumerate(batch.column("_hits")[row].as_py()):
                        edges[found.offsets[i] + value] += -1 if k % 2 else 1
                old = [(i, x) for i, row in enumerate(rows) for x in batch.column("_items")[row].as_py()]
                both = sorted({*old, *zip(owner.tolist(), names, strict=True)})
                names, owner = [x for _, x in both], np.array([i for i, _ in both], dtype=int)
            covered = np.cumsum(edges)[:-1] > 0
            document = found.documents()
            fresh = np.ones(len(covered), dtype=bool)
            fresh[1:] = document[1:] != document[:-1]
            begins = covered & (fresh | ~np.append(False, covered[:-1])[: len(covered)])
            ends = covered & (np.append(fresh[1:], True)[: len(covered)] | ~np.append(covered[1:], False)[: len(covered)])
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            base = found.offsets[document[begins]]
            hits.append(np.stack([begins - base, ends - base], axis=1).ravel())
            hit_counts.append(2 * np.bincount(document[begins], minlength=len(piece)))
            items += names
            item_counts.append(np.bincount(owner, minlength=len(piece)))
            n_words.append(np.diff(found.offsets))
        if len(batch):
            new = [
                pa.array(np.concatenate(n_words), pa.int64()),
                lists(np.concatenate(hits), np.concatenate(hit_counts), pa.int32()),
                lists(items, np.concatenate(item_counts), pa.string()),
            ]
            kept = [n for n in batch.schema.names if n in columns]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + new, [*kept, "_n_words", "_hits", "_items"])

    return map_batches(docs, search, schema)


def _blocks(items: DataFrame) -> Iterator[tuple[bool, list[str], pa.Array]]:
    """Names and texts of the items, in blocks of about ``BLOCK_BYTES``, and whether more blocks follow."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield block < blocks - 1, part.column(0).to_pylist(), pa.chunked_array(part.column(1)).combine_chunks().cast(pa.string())


def find(docs: DataFrame, items: DataFrame, columns: list[str]) -> DataFrame:
    """What of the benchmark ``items`` (item_id, text) occurs in each document.

    Returns ``columns`` of ``docs`` with ``n_words``, ``hits`` (runs of words
    covered by windows: start and end in turn) and ``items`` (ids, as strings).
    Texts without words, null ones included, contain and are contained in
    nothing; an item without an id goes by the name ``null``.  Repeated items
    count once, repeated documents each.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select(*dict.fromkeys([*columns, "text"]))
    for more, names, texts in _blocks(items):
        windows = cut_windows(names, texts)
        every = _all_shingles(windows)
        probes = _rarest(windows, every, _corpus_counts(docs, every)) if every else {}
        found = _search(found, windows, probes, [*columns, "text"] if more else columns)
    return found.select(*columns, F.col("_n_words").alias("n_words"), F.col("_hits").alias("hits"), F.array_distinct("_items").alias("items"))


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words covered, and ``contaminated``: at least one word in twenty is."""
    ends = F.filter("hits", lambda x, i: i % 2 == 1)
    begins = F.filter("hits", lambda x, i: i % 2 == 0)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    found = found.withColumn("n_hit", total(ends) - total(begins))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; columns, of any names, unchanged."""
    safe = docs.toDF(*(f"column{i}" if c != "text" else c for i, c in enumerate(docs.columns)))
    return contamination(find(safe, items, safe.columns)).where(~F.col("contaminated")).select(safe.columns).toDF(*docs.columns)


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The stored benchmark items: item_id, text."""
    return spark.read.parquet(table_path(folder, "benchmark"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination(find(documents(spark, folder), benchmark_items(spark, folder), ["doc_id"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )
