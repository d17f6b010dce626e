"""The manifest of hash trees against trees built step by step."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadspeed.llm import manifest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, tree int, pos long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level):
    """The last digest of a tree, and each leaf's siblings on the way to it."""
    proofs, below = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(a, min(a + 8, len(level))) for a in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(level[run.start : i]), "".join(level[i + 1 : run.stop])))
        level, below = [digest(*(level[i] for i in r)) for r in runs], [[x for i in r for x in below[i]] for r in runs]
    return level[0], proofs


def plain(rows):
    langs = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
        langs[lang].append((doc_id is not None, doc_id, digest(*fields)))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = [(lang, sorted(langs[lang]), *climb([leaf for *_, leaf in sorted(langs[lang])])) for lang in order]
    root, above = climb([subroot for _, _, subroot, _ in trees])
    return Counter(
        (doc_id, lang, leaf, subroot, root, tuple(own + top))
        for (lang, leaves, subroot, proofs), top in zip(trees, above) for (_, doc_id, leaf), own in zip(leaves, proofs))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 600, "de": 64, "ü": 65, "z": 8, None: 3}, {str(i): i for i in range(1, 12)}])
def test_manifest_equals_trees_built_by_hand(spark, sizes):
    rows = [(i, f"text {i % 50}" if i % 7 else None, lang, "s" if i % 3 else None, i) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1] * (len(rows) > 100)  # a repeated row
    rows += [(None, "", "en", None, None)] * 2 * (len(rows) > 100)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCUMENTS).repartition(4)
    built = manifest.build(docs)
    assert Counter((*r[:5], tuple((s["left"].hex(), s["right"].hex()) for s in r["proof"])) for r in built.collect()) == plain(rows)
    assert manifest.verify(built, docs).where("NOT verified").count() == 0


def test_changed_and_missing_documents_are_told(spark, empty):
    rows = [(i, f"Text {i}", "en", "s", i, 1, 2) for i in range(100)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    built = manifest.build(docs)
    # Made-up damage: one text changed, one field nulled, one document gone, one added.
    now = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 5, "text 5").otherwise(F.col("text")))
    now = now.withColumn("source", F.when(F.col("doc_id") != 6, F.col("source"))).unionAll(docs.limit(1).withColumn("doc_id", F.lit(1000).cast("long")))
    found = {r["doc_id"]: r for r in manifest.verify(built, now).collect()}
    assert {i for i, r in found.items() if not r["verified"]} == {5, 6, 7} and len(found) == 100
    assert found[7]["folded_root"] is None and found[5]["folded_root"] not in (None, found[5]["root"])
    assert manifest.build(empty).count() == 0 and manifest.verify(manifest.build(empty), docs).count() == 0
