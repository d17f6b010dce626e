"""Whole texts as arrays of UTF-8 bytes, words and hashes.

Operators that work inside texts receive them as Arrow columns.  Here a column
becomes one array of bytes with the offsets of its documents, taken in pieces
of bounded size, so the work is vectorised and no Python string is made.  A
null text counts as an empty one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadspeed.session import checkpoint_root

#: Bytes of text worked on at once; a longer document forms a piece of its own.
PIECE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _table(separators: set[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[sorted(separators)] = False
    return table


#: Bytes of a word: all but ASCII white space.
SPACED = _table({0x20, *range(0x09, 0x0E)})
#: Bytes of a word: digits, letters, and everything outside ASCII (letters lower-cased first).
ALPHANUMERIC = _table({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Piece:
    """Some consecutive documents of a column.

    ``first`` is the row of the first one, ``data`` their bytes and ``offsets``
    where each starts in ``data``, closed by the total length.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a piece in order: hash, byte range, and each document's range of words."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def documents(self) -> np.ndarray:
        """For each word the number of its document in the piece."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of ``column`` in order, about ``limit`` bytes at a time."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Piece(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        grown = np.full(max(n, 2 * PIECE_BYTES), base, dtype=np.uint64)
        grown[0] = 1
        have = np.multiply.accumulate(grown)
        if len(have) <= 64 * PIECE_BYTES:
            _powers[base] = have
    return have[:n]


class RangeHashes:
    """Hashes of any byte ranges of ``data``; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_MULTIPLIER, n), out=self._sums[1:])
        self._back = powers(_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def sliding(self, length: int) -> np.ndarray:
        """The hash of every range of ``length`` bytes."""
        return mix((self._sums[length:] - self._sums[:-length]) * self._back[: len(self._sums) - length])


def words(piece: Piece, inside: np.ndarray = SPACED, fold: bool = True) -> Words:
    """The words of each document: maximal runs of the bytes that ``inside`` marks."""
    data = lower(piece.data) if fold else piece.data
    n = len(data)
    edges = np.zeros(n + 2, dtype=bool)
    held = edges[1:-1]
    held[:] = inside[data]
    bounds = np.zeros(n + 1, dtype=bool)
    bounds[piece.offsets] = True
    start = np.flatnonzero(held & (~edges[:-2] | bounds[:-1]))
    end = np.flatnonzero(held & (~edges[2:] | bounds[1:])) + 1
    return Words(RangeHashes(data).of(start, end), start, end, np.searchsorted(start, piece.offsets))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(_MULTIPLIER) + hashes[i : i + n]
    return mix(out)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start[i] ... start[i] + length[i] - 1`` of all i, one after the other."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return shift + np.arange(total)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from the values of all rows and each row's count."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; it yields the rows that stand for the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and read it back.

    Later steps then start from the stored rows, also after executors are lost.
    The table goes when the session ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    _delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))
