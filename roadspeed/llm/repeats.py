"""Long passages that occur more than once, removed from texts.

A passage counts from 400 bytes.  Each window of that length is filed under the
smallest hash among its runs of 48 bytes: equal windows share it wherever they
stand, and neighbouring windows mostly do as well, so a whole stretch of them is
one row.  Stretches whose key occurs once are done with.  Those that are equal
to another are repeated throughout.  The rest, the borders of passages, is cut
from the texts and settled in blocks by an index of all their suffixes.

In a block the common prefixes of neighbouring suffixes are derived from the
Burrows-Wheeler transform: starting from single symbols, intervals of suffixes
are extended backwards, all of one length before any longer one.  The first
interval to end at a place gives the common prefix there.  At 400 bytes the
search stops; places not reached by then lie inside a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.texts import Piece, RangeHashes, documents, map_batches, pieces, ranges, stored

PASSAGE_BYTES = 400
RUN_BYTES = 48
#: Windows of a stretch at most; longer ones, of text that repeats itself, are split.
STRETCH_WINDOWS = 4096
#: Bytes of text in the suffix index of a block.
BLOCK_BYTES = 1 << 20
#: A key with more different stretches than this is settled window by window instead.
KEY_STRETCHES = 3000

#: What tells documents apart: ids may be null or repeated.
DOCUMENT = "document struct<doc_id: bigint, content: bigint>"

_WIDTH = PASSAGE_BYTES - RUN_BYTES + 1


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, fill, dtype=values.dtype)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(piece: Piece) -> tuple[np.ndarray, ...]:
    """The stretches of a piece: document, first byte, windows, key, content hash, and whether the key recurs in the document."""
    hashes = RangeHashes(piece.data)
    size = np.diff(piece.offsets)
    if not (size >= PASSAGE_BYTES).any():
        return tuple(np.zeros(0, np.int64) for _ in range(5)) + (np.zeros(0, bool),)
    runs = hashes.sliding(RUN_BYTES)
    least = sliding(runs, _WIDTH, np.minimum, np.iinfo(np.uint64).max)
    document = np.repeat(np.arange(len(piece)), np.maximum(0, size - PASSAGE_BYTES + 1))
    at = ranges(piece.offsets[:-1], np.maximum(0, size - PASSAGE_BYTES + 1))
    key = least[at]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(fresh)
    length = np.diff(np.append(first, len(at)))
    parts = -(-length // STRETCH_WINDOWS)
    step = ranges(np.zeros(len(first), int), parts) * STRETCH_WINDOWS
    first, length = np.repeat(first, parts) + step, np.minimum(np.repeat(length, parts) - step, STRETCH_WINDOWS)
    start, document, key = at[first], document[first], key[first]
    # Places that give some window its key; a key with two of them in a document may repeat inside a stretch.
    reached = sliding(np.concatenate([np.zeros(_WIDTH - 1, np.uint64), least, np.zeros(_WIDTH - 1, np.uint64)]), _WIDTH, np.maximum, 0)
    giving = np.flatnonzero(runs == reached)
    owner = np.searchsorted(piece.offsets, giving, side="right") - 1
    order = np.lexsort((owner, runs[giving]))
    value, owner = runs[giving][order], owner[order]
    twice = np.unique(value[1:][(value[1:] == value[:-1]) & (owner[1:] == owner[:-1])])
    name = hashes.of(start, start + length - 1 + PASSAGE_BYTES)
    return document, start - piece.offsets[document], length, key.view(np.int64), name.view(np.int64), np.isin(key, twice)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data``, sorted by more than their first ``PASSAGE_BYTES`` bytes."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | padded[i : i + n]
    reach = 8
    while True:
        order = np.argsort(value, kind="stable")
        ranked = value[order]
        rank = np.zeros(n, dtype=np.uint64)
        rank[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1])).astype(np.uint64) + np.uint64(1)
        if reach > PASSAGE_BYTES or int(rank[order[-1]]) == n:
            return order
        value = rank << np.uint64(32)
        value[: n - reach] |= rank[reach:] if reach < n else np.uint64(0)
        reach *= 2


def short_prefixes(data: np.ndarray, order: np.ndarray, limit: int = PASSAGE_BYTES) -> np.ndarray:
    """Common prefix of each sorted suffix with the one before it; -1 from ``limit`` bytes on."""
    n = len(data)
    symbol = data[order - 1].astype(np.int64)
    by_symbol = np.argsort(symbol.astype(np.uint8), kind="stable")
    target = np.empty(n, dtype=np.int64)
    target[by_symbol] = np.arange(n)
    same = symbol[by_symbol[1:]] == symbol[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    prefix = np.full(n + 1, -1, dtype=np.int64)
    ends = np.cumsum(np.bincount(symbol, minlength=256))
    high = np.unique(ends[ends > 0]) - 1
    low = np.append(0, high[:-1] + 1)
    prefix[0] = 0
    prefix[high + 1] = 0
    for length in range(1, limit):
        if not len(low):
            break
        row = ranges(low, high - low + 1)
        interval = np.repeat(np.arange(len(low)), high - low + 1)
        last = following[row] > high[interval]
        last[last] = prefix[target[row[last]] + 1] < 0
        first = preceding[row] < low[interval]
        wanted, known = interval[last] << 8 | symbol[row[last]], interval[first] << 8 | symbol[row[first]]
        by_key = np.argsort(known)
        starts = target[row[first]][by_key[np.searchsorted(known, wanted, sorter=by_key)]] if len(wanted) else wanted
        high = target[row[last]]
        prefix[high + 1] = length
        low = starts
    return prefix[:n]


def repeated_windows(fragments: list[bytes], windows: np.ndarray, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``fragments`` that occur again: number of the fragment and place in it.

    A fragment's own windows are its first ``windows`` ones; those of a
    ``settled`` fragment are known to occur elsewhere and aren't returned.
    """
    data = np.frombuffer(b"".join(f + b"\xff" for f in fragments), dtype=np.uint8)
    base = np.append(0, np.cumsum([len(f) + 1 for f in fragments]))[:-1]
    weight = np.zeros(len(data), dtype=np.int64)
    weight[ranges(base, windows)] = np.repeat(np.where(settled, 2, 1), windows)
    order = suffix_order(data)
    group = np.cumsum(short_prefixes(data, order) >= 0)
    often = np.bincount(group, weights=weight[order])[group] >= 2
    at = np.sort(order[often & (weight[order] == 1)])
    number = np.searchsorted(base, at, side="right") - 1
    return number, at - base[number]


def _spans(number: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted windows joined to runs: number, first window, last window."""
    new = np.ones(len(place), dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    return number[first], place[first], place[np.append(first[1:], len(place)) - 1] if len(first) else place[:0]


def _stretches(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batch.column("text")):
            document, *columns = stretches(piece)
            ids = batch.column("document").take(pa.array(piece.first + document))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["document", "start", "windows", "key", "name", "inner"])

    return map_batches(docs.select("document", "text"), run, f"{DOCUMENT}, start long, windows long, key long, name long, inner boolean")


def _settle(block: pa.Table) -> pa.Table:
    """The repeated spans among a block's fragments."""
    number, place = repeated_windows(block["bytes"].to_pylist(), block["windows"].to_numpy(), block["settled"].to_numpy())
    number, first, last = _spans(number, place)
    start = block["start"].to_numpy()[number]
    return pa.table({"document": block["document"].take(pa.array(number)), "first": start + first, "last": start + last + PASSAGE_BYTES})


def _by_window(fragments: DataFrame) -> DataFrame:
    """The same for fragments of any number: every window is counted by its hash."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column("bytes")[i].as_py(), dtype=np.uint8)
            name = RangeHashes(data).sliding(PASSAGE_BYTES).view(np.int64)
            n, start = len(name), batch.column("start")[i].as_py()
            same = [batch.column(c).take(pa.array(np.full(n, i))) for c in ("document", "settled")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(start + np.arange(n)), pa.array(name)], ["document", "settled", "first", "name"])

    windows = map_batches(fragments.select("document", "settled", "start", "bytes"), run, f"{DOCUMENT}, settled boolean, first long, name long")
    often = windows.groupBy("name").agg(F.sum(F.when(F.col("settled"), 2).otherwise(1)).alias("n")).where("n > 1").select("name")
    return windows.where("not settled").join(often, "name").select("document", "first", (F.col("first") + PASSAGE_BYTES).alias("last"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The bytes of each document that repeated passages cover: ``document``, ``first``, ``last`` (exclusive); spans may overlap."""
    rows = stored(_stretches(docs))
    keys = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner")).where("n > 1 or inner").select("key")
    rows = stored(rows.join(keys, "key"))
    names = rows.groupBy("key", "name").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("document", "start", "windows")).alias("one"), F.max("inner").alias("inner")
    )
    names = stored(names)
    equal = rows.join(names.where("copies > 1").select("key", "name"), ["key", "name"])
    spans = equal.select("document", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + PASSAGE_BYTES).alias("last"))

    # A key needs a closer look if its stretches differ or one may repeat within itself.
    open_keys = names.groupBy("key").agg(F.count(F.lit(1)).alias("different"), F.min("copies").alias("fewest"), F.max("inner").alias("inner"))
    open_keys = open_keys.where("fewest = 1 and (different > 1 or inner)").select("key", "different")
    wanted = names.join(open_keys, "key").select("one.*", "key", "different", (F.col("copies") > 1).alias("settled"))
    wanted = wanted.groupBy("document").agg(F.collect_list(F.struct("start", "windows", "key", "different", "settled")).alias("wanted"))

    def cut(x: Column) -> Column:
        same = [x[name].alias(name) for name in ("start", "windows", "key", "different", "settled")]
        bytes_of = F.substring(F.col("data"), (x["start"] + 1).cast("int"), (x["windows"] - 1 + PASSAGE_BYTES).cast("int"))
        return F.struct(*same, bytes_of.alias("bytes"))

    texts = docs.select("document", F.col("text").cast("binary").alias("data")).join(wanted, "document")
    fragments = texts.select("document", F.inline(F.transform("wanted", cut)))
    fragments = stored(fragments.dropDuplicates(["document", "start"]))  # a repeated row adds none

    blocks = max(1, -(-(fragments.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BLOCK_BYTES))
    few = fragments.where(F.col("different") <= KEY_STRETCHES).withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    settled = few.repartition(blocks, "block").groupBy("block").applyInArrow(_settle, f"{DOCUMENT}, first long, last long")
    spans = spans.unionByName(settled)
    if not fragments.where(F.col("different") > KEY_STRETCHES).isEmpty():
        spans = spans.unionByName(_by_window(fragments.where(F.col("different") > KEY_STRETCHES)))
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Every byte in a string of ``PASSAGE_BYTES`` that also starts elsewhere goes,
    in all places, judged on the texts as given.  Passages never reach from one
    document into another.  Null texts count as empty.  Every row is a document
    of its own, also where its id is null or repeated.  Cuts may fall inside a
    character, so ``kept`` is binary.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("content"))
    docs = docs.select(own.alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs).groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    both = docs.join(spans, "document", "left").select("document.doc_id", "text", "spans")

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = batch.column("spans")
        for piece in pieces(batch.column("text")):
            removed, runs, kept = [], [], []
            for i in range(len(piece)):
                data = piece.data[piece.offsets[i] : piece.offsets[i + 1]]
                own = spans[piece.first + i]
                if not own.is_valid:
                    removed.append(0)
                    runs.append(0)
                    kept.append(data.tobytes())
                    continue
                edges = np.zeros(len(data) + 2, dtype=np.int64)
                np.add.at(edges, own.values.field("first").to_numpy() + 1, 1)
                np.add.at(edges, own.values.field("last").to_numpy() + 1, -1)
                gone = np.cumsum(edges) > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[~gone[1:-1]].tobytes())
            columns = [pa.array(np.diff(piece.offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            ids = batch.column("doc_id").slice(piece.first, len(piece))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(both, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document, and a hash of the rest."""
    left = without_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
