"""A manifest that proves each document unchanged: hash trees per language under one root.

Every document is a leaf.  Eight neighbouring nodes at a time become one by
hashing their digests together until each language has a single one, and the
languages' nodes are joined likewise into the root.  A document's proof holds
its siblings at every step; folding a document's digest with them gives the
root only if the document is as it was.

Proofs grow by pointer jumping.  Each node starts with the siblings on the way
to its parent; joined with itself, the table doubles every node's distance to the
ancestor it points at and appends that one's siblings, so a tree of any height
needs a handful of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.llm.texts import stored

WIDTH = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The tree above the languages has this number.
_TOP = -1
#: Siblings are kept as bytes, half as long as the hex text that is hashed.
_STEPS = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts, one after the other, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: of each field ``-`` if null, else its UTF-8 length, a colon and its value."""
    texts = [F.col(name).cast("string") for name in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(start: Column, proof: Column) -> Column:
    """The root that a digest leads to with the siblings of ``proof``."""
    return F.aggregate(proof, start, lambda own, step: digest(_hex(step["left"]), own, _hex(step["right"])))


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the languages (``tree``) and each one's leaves from 0 by document id, without ordering any in one task."""
    dealt = leaves.repartitionByRange("lang", "doc_id", "leaf").sortWithinPartitions("lang", "doc_id", "leaf")
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = dealt.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("lang", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row per language.
    trees = parts.groupBy("lang").agg(F.sum("n").alias("leaves")).select(
        "lang", "leaves", (F.row_number().over(Window.orderBy(F.asc_nulls_first("lang"))) - 1).alias("tree"))
    trees = stored(trees)
    found = dealt.join(starts.toDF("in_lang", "in_part", "shift"), F.expr("lang <=> in_lang AND part = in_part"))
    found = found.join(trees.select(F.col("lang").alias("of_lang"), "tree"), F.expr("lang <=> of_lang"))
    return found.select("tree", (F.col("row") + F.col("shift")).alias("pos"), "doc_id", "lang", "leaf"), trees


def _runs(nodes: DataFrame) -> DataFrame:
    """Join every eight neighbouring nodes of a tree: ``members``, their digests in order, and ``hash``."""
    members = F.transform(F.array_sort(F.collect_list(F.struct("pos", "hash"))), lambda m: m["hash"])
    runs = nodes.groupBy("tree", "nodes", (F.col("pos") - F.pmod("pos", F.lit(WIDTH))).alias("first")).agg(members.alias("members"))
    return runs.select("tree", (F.col("first") / WIDTH).cast("long").alias("pos"), "nodes", "members",
                       digest(F.array_join("members", "")).alias("hash"))


def _siblings(members: Column, place: Column) -> Column:
    """One step of a proof: the digests left and right of a member."""
    left, right = F.slice(members, 1, place), F.slice(members, place + 2, WIDTH)
    return F.array(F.struct(F.unhex(F.array_join(left, "")).alias("left"), F.unhex(F.array_join(right, "")).alias("right")))


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """All runs of some trees by level, and what remains of each tree.

    ``nodes`` holds tree, pos, hash and the tree's number of nodes, ``most`` at most.
    """
    levels, left = [], [nodes.where("nodes = 1")]
    while most > 1:
        runs = stored(_runs(nodes.where("nodes > 1")))
        levels.append(runs)
        nodes = runs.select("tree", "pos", "hash", F.ceil(F.col("nodes") / WIDTH).alias("nodes"))
        left.append(nodes.where("nodes = 1"))
        most = -(-most // WIDTH)
    roots = left[0].select("tree", "hash", F.lit(0).alias("level"))
    for level, found in enumerate(left[1:], 1):
        roots = roots.unionAll(found.select("tree", "hash", F.lit(level)))
    return levels, stored(roots)


def _pointers(levels: list[DataFrame]) -> DataFrame | None:
    """Each inner node with its parent and the siblings on the way there."""
    found = None
    for level, runs in enumerate(levels):
        steps = runs.select("tree", "pos", "members", F.posexplode("members").alias("place", "own")).select(
            F.struct("tree", F.lit(level).alias("level"), (F.col("pos") * WIDTH + F.col("place")).alias("pos")).alias("node"),
            F.struct("tree", F.lit(level + 1).alias("level"), "pos").alias("up"),
            _siblings(F.col("members"), F.col("place")).alias("proof"))
        found = steps if found is None else found.unionAll(steps)
    return found


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest of ``docs``: doc_id, lang, leaf, subroot, root and ``proof``, the siblings from leaf to root.

    One row per document, repeated and null ids included; rows with one id go by
    their digests.  Nulls in any field differ from empty texts.  Columns besides
    ``fields`` don't count, and an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    leaves, trees = _placed(stored(docs.select("doc_id", "lang", leaf(fields).alias("leaf"))))
    sizes = trees.agg(F.max("leaves").alias("leaves"), F.count(F.lit(1)).alias("trees")).first()
    rows = stored(leaves.join(trees.select("tree", F.col("leaves").alias("nodes")), "tree"))
    levels, subroots = _climb(rows.select("tree", "pos", F.col("leaf").alias("hash"), "nodes"), sizes["leaves"] or 0)
    tops = subroots.select(F.lit(_TOP).alias("tree"), F.col("tree").cast("long").alias("pos"), "hash", F.lit(sizes["trees"]).alias("nodes"))
    top_levels, root = _climb(tops, sizes["trees"])

    # Inner nodes only: leaves take their run's proof at the end.  A language's last node stands for itself in the tree above.
    none = F.array().cast(_STEPS)
    pointers = subroots.where("level > 0").select(
        F.struct("tree", "level", F.lit(0).cast("long").alias("pos")).alias("node"),
        F.struct(F.lit(_TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").cast("long").alias("pos")).alias("up"), none.alias("proof"))
    for part in (_pointers(levels), _pointers(top_levels)):
        if part is not None:
            pointers = pointers.unionAll(part.where("node.tree = -1 OR node.level > 0"))
    pointers, reach = stored(pointers), 1
    while reach < len(levels) + len(top_levels) + 1:
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("rest"))
        pointers = stored(pointers.join(further, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"), F.concat("proof", F.coalesce("rest", none)).alias("proof")))
        reach *= 2

    held = F.struct("pos", "doc_id", "lang", "leaf")
    runs = rows.groupBy("tree", "nodes", (F.col("pos") - F.pmod("pos", F.lit(WIDTH))).alias("first")).agg(F.array_sort(F.collect_list(held)).alias("rows"))
    # A lone leaf is its language's last node, so its proof begins in the tree above.
    alone = F.col("nodes") == 1
    node = F.when(alone, F.struct(F.lit(_TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").cast("long").alias("pos"))).otherwise(
        F.struct("tree", F.lit(1).alias("level"), (F.col("first") / WIDTH).cast("long").alias("pos")))
    proven = runs.withColumn("node", node).join(pointers.select("node", F.col("proof").alias("rest")), "node", "left")
    members = F.transform("rows", lambda r: r["leaf"])
    each = proven.select("tree", "nodes", "rest", members.alias("members"), F.posexplode("rows").alias("place", "row"))
    first = F.when(alone, none).otherwise(_siblings(F.col("members"), F.col("place")))
    whole = spark.createDataFrame([], "root string") if root.isEmpty() else root.select(F.col("hash").alias("root"))
    return (
        each.join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
        .join(F.broadcast(whole))
        .select("row.doc_id", "row.lang", "row.leaf", "subroot", "root", F.concat(first, F.coalesce("rest", none)).alias("proof"))
    )


def verify(manifest: DataFrame, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Hold documents against a manifest: its rows with ``folded_root`` and ``verified``.

    A manifest row is verified if a document with its id still has its digest.
    Otherwise ``folded_root`` is what the document now under that id leads to
    (of several, the one with the smallest digest), or null if it is gone.
    """
    now = stored(docs.select("doc_id", leaf(fields).alias("now")).distinct())
    other = now.groupBy("doc_id").agg(F.min("now").alias("other"))
    # Digests are compared first, so that the proofs are shuffled once.
    rows = manifest.select(F.col("doc_id").alias("row_id"), F.col("leaf").alias("row_leaf")).distinct()
    same = rows.join(now.toDF("now_id", "now"), F.expr("row_id <=> now_id AND row_leaf = now"), "left")
    found = same.join(other, F.expr("row_id <=> doc_id"), "left").select("row_id", "row_leaf", F.coalesce("now", "other").alias("now"))
    held = manifest.join(found, F.expr("doc_id <=> row_id AND leaf = row_leaf"))
    folded = held.withColumn("folded_root", fold(F.col("now"), F.col("proof"))).drop("row_id", "row_leaf", "now")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: of all its siblings in order."""
    return digest(F.array_join(F.transform(proof, lambda step: _hex(F.concat(step["left"], step["right"]))), ""))
