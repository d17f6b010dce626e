"""Documents linked by the Jaccard similarity of their five-word shingles.

Comparing all pairs is out of the question, so sets are cut up.  The universe
of shingles is dealt by hash into segments, their number set by a band of set
sizes.  Two sets as similar as asked for differ in few shingles, each of which
spoils one segment at most: the others hold exactly the same shingles in both.
A set therefore announces the contents of so many segments that a similar set
must announce several of the same, the fullest first, as those are the hardest
to share by chance.  In the band of the smallest sets every shingle is a
segment of its own.

Who shares too few announcements with anybody is dropped.  The others are
compared exactly where they share one of their rarest announcements: first with
one set for each, then in rounds with the nearest of some sets drawn at random,
which joins a group of near copies without comparing all its pairs, and at last
across the groups that this leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.llm.components import components
from roadspeed.llm.texts import Piece, documents, free_name, lists, map_batches, mix, pieces, ranges, sequences, stored, words

SHINGLE_WORDS = 5
#: Shared shingles in percent of all shingles of both sets.
SIMILARITY = 75

#: Sizes of a band go from ``FIRST_BAND * 4 ** (k - 1)`` to four times that; below the first, single shingles are announced.
FIRST_BAND, BAND_FACTOR = 64, 4
#: Segments of a band for each shingle of its smallest sets.
SEGMENTS = 2.5
_BAND_BITS = 5
#: Longs of a set's parity sketch.
SKETCH_LONGS = 32
#: Longs that the sketch is folded to where many pairs are looked at.
FOLDED_LONGS = 8
#: Sets are joined to their nearest for another round when one in so many found a link in the last.
ROUND_SETS = 50


def shingle_sets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles, sorted by document, and the bounds of each document's share."""
    found = words(piece)
    count = np.diff(found.offsets)
    hashes = [sequences(found.hash, size) ^ np.uint64(size) for size in range(1, SHINGLE_WORDS + 1)]
    size = np.minimum(count, SHINGLE_WORDS)
    shingles, owner = [], []
    for length in range(1, SHINGLE_WORDS + 1):
        those = np.flatnonzero(size == length)
        each = count[those] - length + 1
        shingles.append(hashes[length - 1][ranges(found.offsets[those], each)])
        owner.append(np.repeat(those, each))
    shingle, document = np.concatenate(shingles), np.concatenate(owner)
    order = _grouped(document, shingle, len(piece))
    shingle, document = shingle[order], document[order]
    fresh = np.ones(len(shingle), dtype=bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (document[1:] != document[:-1])
    shingle, document = shingle[fresh], document[fresh]
    return shingle, np.searchsorted(document, np.arange(len(piece) + 1))


def _grouped(group: np.ndarray, value: np.ndarray, groups: int) -> np.ndarray:
    """The order by group, then by value (by its leading bits, as far as 64 bits hold both)."""
    bits = np.uint64(max(1, int(groups).bit_length()))
    return np.argsort(group.astype(np.uint64) << (np.uint64(64) - bits) | value >> bits)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def set_names(shingle: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each document's whole set, equal for equal sets."""
    return mix(_sums(mix(shingle + np.uint64(1)), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def spare(size: int | np.ndarray) -> int | np.ndarray:
    """Announcements beyond the differences that two similar sets can have."""
    return 1 + size // 8


def _needed() -> Column:
    """Announcements that a set shares with any similar one.

    Each of two similar sets has at least 3 / 4 of the other's to spare, all of
    which they share.  Where shingles are dealt into segments some may lie
    together, so a third less is asked for there.
    """
    return 1 + F.floor(F.when(F.col("band") == 0, F.col("size") * 3 / 32).otherwise(F.col("size") / 16))


def announcements(shingle: np.ndarray, bounds: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The announcements of sets in their ``band``, and the set of each.

    A set of n shingles differs from a similar one in n / 3 at most, when that
    one has all of them and a third more.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    segments = (SEGMENTS * FIRST_BAND * BAND_FACTOR ** np.maximum(0, band - 1)).astype(np.uint64)
    scattered = mix(shingle ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    segment = np.where(band[owner] == 0, scattered, scattered % segments[owner])
    order = _grouped(owner, np.where(band[owner] == 0, segment, segment << np.uint64(30)), len(size))
    owner, segment = owner[order], segment[order]
    starts = np.ones(len(order), dtype=bool)
    starts[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    first = np.append(np.flatnonzero(starts), len(order))
    content = _sums(mix(shingle[order] + np.uint64(2)), first)
    full = np.minimum(np.diff(first), 7).astype(np.uint64)
    owner, segment = owner[first[:-1]], segment[first[:-1]]
    key = mix(content + mix(segment + np.uint64(3)) + band[owner].astype(np.uint64))
    key = key >> np.uint64(_BAND_BITS) << np.uint64(_BAND_BITS) | band[owner].astype(np.uint64)
    order = _grouped(owner, (np.uint64(7) - full) << np.uint64(61) | key >> np.uint64(3), len(size))
    owner, key = owner[order], key[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(size)))[owner]
    chosen = place < (size // 3 + spare(size))[owner]
    return key[chosen].view(np.int64), owner[chosen]


def _bands(size: np.ndarray) -> np.ndarray:
    edges = FIRST_BAND * BAND_FACTOR ** np.arange(1 << _BAND_BITS - 1, dtype=np.float64)
    return np.searchsorted(edges, size, side="right")


def _describe(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles and the name of its set."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for piece in pieces(batch.column("text")):
            shingle, bounds = shingle_sets(piece)
            sizes.append(np.diff(bounds))
            names.append(set_names(shingle, bounds))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names))], ["doc_id", "size", "name"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, size long, name long")


def _announce(docs: DataFrame) -> DataFrame:
    """The announcements of all sets: ``key`` and the set's ``name``; each batch speaks once for equal sets."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for piece in pieces(batch.column("text")):
            shingle, bounds = shingle_sets(piece)
            size, names = np.diff(bounds), set_names(shingle, bounds)
            _, first = np.unique(names, return_index=True)
            first = first[(size[first] > 0) & ~np.isin(names[first], seen)]
            seen = np.append(seen, names[first])
            band = _bands(size[first])
            # A set whose larger partners may lie in the next band speaks there too.
            reaching = _bands(size[first] * 100 // SIMILARITY + 1) > band
            chosen, band = np.concatenate([first, first[reaching]]), np.concatenate([band, band[reaching] + 1])
            own = np.append(0, np.cumsum(size[chosen]))
            key, owner = announcements(shingle[ranges(bounds[chosen], size[chosen])], own, band)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(names[chosen][owner])], ["key", "name"])

    return map_batches(docs.select("text"), run, "key long, name long")


def parities(shingle: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A sketch of each set: bits that tell whether an odd number of its shingles falls on them.

    Every shingle that only one of two sets has flips one bit, so the sets
    differ in at least as many shingles as their sketches do in bits.
    """
    size, bits = len(bounds) - 1, 64 * SKETCH_LONGS
    place = np.repeat(np.arange(size), np.diff(bounds)) * bits + (shingle % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=size * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _contents(docs: DataFrame) -> DataFrame:
    """Per document its ``doc_id``, its shingles, their number and their sketch."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batch.column("text")):
            shingle, bounds = shingle_sets(piece)
            size = np.diff(bounds)
            sketch = parities(shingle, bounds)
            folded = np.bitwise_xor.reduce(sketch.reshape(len(piece), -1, FOLDED_LONGS), axis=1).ravel()
            columns = [
                batch.column("doc_id").slice(piece.first, len(piece)),
                pa.array(size),
                lists(folded, np.full(len(piece), FOLDED_LONGS), pa.int64()),
                lists(sketch, np.full(len(piece), SKETCH_LONGS), pa.int64()),
                lists(shingle.view(np.int64), size, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "folded", "sketch", "shingles"])

    schema = "doc_id long, size long, folded array<long>, sketch array<long>, shingles array<long>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def _possible(flipped: Column, a_size: Column, b_size: Column) -> Column:
    """Whether sets whose sketches differ in ``flipped`` bits can be similar.

    With n shingles in both sets together, d of them in one only, the
    similarity is (n - d) / (n + d).
    """
    return (100 + SIMILARITY) * flipped <= (100 - SIMILARITY) * (a_size + b_size)


def _shared(rows: DataFrame) -> DataFrame:
    """The announcements that more than one set makes."""
    same = Window.partitionBy("key")
    return rows.withColumns({"_least": F.min("name").over(same), "_most": F.max("name").over(same)}).where("_least < _most").drop("_least", "_most")


def _band() -> Column:
    return F.col("key").bitwiseAND(F.lit((1 << _BAND_BITS) - 1))


def _verify(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that are as similar as asked for, by their whole sets.

    Sketches rule out most of the others before the sets themselves are moved.
    """

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(contents.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
        return pairs

    flipped = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    pairs = with_both(pairs, "size", "sketch").where(_possible(flipped, F.col("a_size"), F.col("b_size"))).select("a", "b")
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    similar = 100 * both >= SIMILARITY * (F.size("a_shingles") + F.size("b_shingles") - both)
    return with_both(pairs, "shingles").where(similar).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The announcements that sets of more than one group share, with each set's ``group``."""
    grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    same = Window.partitionBy("key")
    return grouped.withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same)}).where("low < high").drop("low", "high")


def _flipped() -> Column:
    """In how many bits the folded sketches of a set and its partner differ."""
    return sum(F.bit_count(F.col("folded")[i].bitwiseXOR(F.col("b_folded")[i])) for i in range(FOLDED_LONGS))


def _close(flipped: Column) -> Column:
    """Whether a set and its partner are of different groups and can be similar."""
    sizes = (100 * F.col("size") >= SIMILARITY * F.col("b_size")) & (100 * F.col("b_size") >= SIMILARITY * F.col("size"))
    return sizes & _possible(flipped, F.col("size"), F.col("b_size")) & (F.col("group") != F.col("b_group"))


def _nearest(apart: DataFrame, number: int) -> DataFrame:
    """One pair ``a``, ``b`` at most for each set: with the nearest of the sets drawn for its announcements.

    Every announcement draws one of its sets, another one in each round ``number``.
    """
    drawn = F.min(F.struct(F.xxhash64("key", "node", F.lit(number)), "node", "size", "group", "folded")).over(Window.partitionBy("key"))
    partners = apart.withColumn("drawn", drawn).select("*", *(F.col(f"drawn.{c}").alias(f"b_{c}") for c in ("node", "size", "group", "folded")))
    partners = partners.withColumn("flipped", _flipped()).where(_close(F.col("flipped")))
    nearest = partners.groupBy("node").agg(F.min(F.struct("flipped", "b_node")).alias("nearest"))
    return nearest.select(F.least("node", "nearest.b_node").alias("a"), F.greatest("node", "nearest.b_node").alias("b")).distinct()


def link_groups(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Texts without words, null ones included, have no shingles
    and no links.  Documents with equal sets are linked, and only one of them
    is compared with others.  ``docs`` is read some times over.
    """
    described = stored(_describe(docs))
    named = described.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("speaker"), F.first("size").alias("size"))
    shared = stored(_shared(_announce(docs)).distinct())
    heard = shared.groupBy("name", _band().alias("band")).count().join(named, "name")
    heard = heard.where(F.col("count") >= _needed()).select("name", "band", "speaker", "size")
    members = _shared(shared.withColumn("band", _band()).join(heard, ["name", "band"])).withColumnRenamed("speaker", "node")
    # Of the announcements that similar sets share, the rarest is among these in both.
    members = members.withColumn("makers", F.count(F.lit(1)).over(Window.partitionBy("key")))
    own = Window.partitionBy("node", "band")
    place, all_own = F.row_number().over(own.orderBy("makers", "key")), F.count(F.lit(1)).over(own)
    members = members.withColumns({"place": place, "own": all_own}).where(F.col("place") <= F.col("own") - _needed() + 1)
    members = stored(members.select("key", "node", "size"))

    first = members.withColumn("a", F.min("node").over(Window.partitionBy("key"))).where("a < node").select("a", F.col("node").alias("b")).distinct()
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    contents = stored(_contents(docs.join(wanted, "doc_id", "left_semi")))
    tried = stored(first)
    groups = components(_verify(tried, contents))

    sets, number, found = wanted.count(), 0, None
    while found is None or found * ROUND_SETS > sets:
        apart = _apart(members, groups).join(contents.select(F.col("doc_id").alias("node"), "folded"), "node")
        number += 1
        nearest = stored(_nearest(apart, number).join(tried, ["a", "b"], "left_anti"))
        more = stored(_verify(nearest, contents))
        tried, found = tried.unionAll(nearest), more.count()
        groups = components(groups.toDF("a", "b").unionAll(more)) if found else groups

    apart = stored(_apart(members, groups)).join(contents.select(F.col("doc_id").alias("node"), "folded"), "node")
    other = apart.select("key", *(F.col(c).alias(f"b_{c}") for c in ("node", "size", "group", "folded")))
    across = apart.join(other, (apart["key"] == other["key"]) & _close(_flipped()) & (F.col("node") < F.col("b_node")))
    across = across.select(F.col("node").alias("a"), F.col("b_node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    groups = components(groups.toDF("a", "b").unionAll(_verify(across, contents)))

    joined = named.join(groups, F.col("speaker") == F.col("node"), "left").select("name", F.coalesce("component", "speaker").alias("component_id"))
    return described.join(joined, "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each linked group, one with the smallest id; columns unchanged.

    Rows are told apart by a number of their own, so null and repeated ids are
    fine: a null id comes after all others, and of rows with the same id and
    text one stays.  Rows without words are in no group and all stay.
    """
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = link_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    chosen = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(chosen, row, "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The linked group of every document."""
    return link_groups(documents(spark, folder))
