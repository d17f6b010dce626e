"""The corpus operators against plain Python on small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadspeed.llm import decontamination, language_model, mixing, near_copies, neighbours, quality, repeats, sharding, toxicity
from roadspeed.llm.texts import pieces

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_copies_are_linked_like_in_a_full_comparison(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        w = SPACED.findall(folded(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = {r[0]: (r[1], r[2]) for r in near_copies.link_groups(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}
    assert near_copies.one_of_each(docs).count() == len(set(least.values()))
    assert near_copies.link_groups(empty).count() == 0


def test_sets_of_one_announcement_are_not_all_paired(spark):
    """Each gets its nearest drawn partner of another group, so pairs grow with the sets and not with their square."""
    rows = [(key, node, 100, node // 2, [node % 3] + [0] * 7) for key in (1, 2) for node in range(200)] + [(3, 500, 10, 500, [0] * 8), (3, 501, 90, 501, [0] * 8)]
    apart = spark.createDataFrame(rows, "key long, node long, size long, group long, folded array<long>")
    found = {(r["a"], r["b"]) for r in near_copies._nearest(apart, 1).collect()}
    assert 190 <= len(found) <= 200
    assert all(a < b < 200 and a // 2 != b // 2 for a, b in found)
    assert len({x for pair in found for x in pair}) == 200


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(None, "only here"), (None, shared), (7, shared), (5, f"{shared} more"), (5, f"{shared} more"), (9, "twice the same"), (9, "twice the same")]
    rows += [(None, "no id either time"), (None, "no id either time"), (3, "one id"), (3, "but other words"), (None, None), (4, "")]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(None, "only here"), (5, f"{shared} more"), (9, "twice the same"), (None, "no id either time"), (3, "one id"), (3, "but other words"), (None, None), (4, "")]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_repeated_passages_go_everywhere(docs, texts, empty, monkeypatch):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if count[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\x01" * 400
        expected[i] = bytes(x for x, g in zip(b, gone, strict=True) if not g)
    for most in (repeats.KEY_STRETCHES, 1):
        monkeypatch.setattr(repeats, "KEY_STRETCHES", most)
        assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_rows_with_one_id_or_none_are_documents_of_their_own(spark, monkeypatch):
    passage, alone = "".join(f"{i:04}" for i in range(120)), "".join(f"{i:04}" for i in range(5000, 5150))
    rows = [(1, f"a{passage}b"), (1, f"other {passage}"), (None, f"{passage}."), (None, alone), (2, "twice" * 20), (3, None), (3, None)]
    rows += [(4, f"{alone[:420]}4"), (4, f"{alone[:420]}4")]
    for most in (repeats.KEY_STRETCHES, 1):
        monkeypatch.setattr(repeats, "KEY_STRETCHES", most)
        found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
        expected = [(1, b"ab"), (1, b"other "), (None, b"."), (None, alone[420:].encode()), (2, b"twice" * 20), (3, b""), (3, b""), (4, b""), (4, b"")]
        assert Counter((r["doc_id"], bytes(r["kept"])) for r in found) == Counter(expected)


def test_benchmark_windows_are_found_wherever_they_occur(spark, docs, texts, empty, monkeypatch):
    part = " ".join((texts[10] or "").split()[5:25])
    items = [(1, part), (2, "One"), (3, None), (4, ""), (5, part), (None, part.upper())]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 50):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = {r["doc_id"]: r for r in decontamination.contamination(decontamination.find(docs, items, ["doc_id"])).collect()}
        assert found[10]["n_hit"] == 20 and {"1", "5"} <= set(found[10]["items"])
        assert found[73]["items"] == found[74]["items"] == ["2"]
        assert found[70]["n_words"] == found[71]["n_hit"] == 0
    clashing = docs.withColumn("hits", F.lit(1))
    assert decontamination.decontaminate(clashing, items).columns == clashing.columns
    assert decontamination.find(empty, items, ["doc_id"]).count() == 0


def test_mix_meets_targets_and_agrees_with_itself(spark, docs, empty):
    rows = [(i, "a" if i % 3 else None, 50 + i % 90) for i in range(5000)] + [(5000, "none", 0)]
    units = spark.createDataFrame(rows, "unit long, source string, size long")
    found = mixing.take(units)
    sums = found.groupBy("target", "source_size").agg(F.sum(F.col("size") * F.col("takes")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] + 1e-6 for r in sums)
    assert sorted(found.collect()) == sorted(mixing.take(units.repartition(7)).collect())
    assert found.agg(F.max("takes")).first()[0] <= 3
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, empty):
    found = sharding.shard(docs.where("doc_id <> 76"), shards=3)
    size = F.sum(sharding.text_bytes(F.col("text")) + 1).alias("size")
    sizes = [r["size"] for r in found.groupBy("shard").agg(size).collect()]
    assert len(sizes) == 3 and max(sizes) < 1.3 * min(sizes)
    assert sharding.shard(empty).count() == 0


def test_equal_texts_share_a_shard_unless_they_outweigh_one(spark):
    """A group of two thirds of a shard stays whole; only one of two shards' size is split."""
    rows = [(i, f"text number {i} " * (1 + i % 9)) for i in range(900)]
    size = sum(len(t) + 1 for _, t in rows)
    light, heavy = "light copies " * 20, "copies that weigh far more " * 20
    rows += [(1000 + i, light) for i in range(size // 8 * 2 // 3 // (len(light) + 1))]
    rows += [(5000 + i, heavy) for i in range(size // 8 * 2 // (len(heavy) + 1))] + [(None, None), (9000, ""), (9001, "")]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), shards=8)
    split = found.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").collect()
    assert [r["text"] for r in split] == [heavy]
    assert found.where("coalesce(text, '') = ''").select("shard").distinct().count() == 1


def test_shards_grow_in_number_with_the_corpus(spark, docs, texts, monkeypatch):
    size = sum(len((text or "").encode()) + 1 for text in texts.values())
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", size // 12 + 1)
    assert corpus_pipeline.cut_shards(spark, docs, "").agg(F.max("shard")).first()[0] == 11


def test_neighbours_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=16).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 420)]
    rows += [(500, None), (600, [0.0] * 16), (700, [float("nan")] * 16), (800, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    ids, data = np.arange(420), np.array([r[1] for r in rows[:420]])
    right = 0
    for query in (0, 100, 200, 300, 400):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        right += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.lexsort((ids, distance))[:10].tolist()))
    assert len(found) == 50 and right >= 45


def test_classifiers_tell_held_out_texts_apart(spark, texts):
    good = [(i, t) for i, t in texts.items() if t and 3 < len(t.split()) < 400 and i < 40]
    rows = [(i, t, 1, 0) for i, t in good]
    rows += [(1000 + i, "%% ".join(t.split()), 0, 0) for i, t in good]
    rows += [(2000 + i, t + " blockhead " + t, 1, 1) for i, t in good]  # the insult is made up for the test
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, marks = table.select("doc_id", "text"), table.drop("text").where("doc_id % 4 <> 0")
    marked = table.select("doc_id", F.col("quality").alias("good"))
    scored = quality.score(docs, quality.learn(docs, marks), ["doc_id"]).join(marked, "doc_id").where("doc_id % 4 = 0").collect()
    assert np.mean([(r["quality"] >= 0.5) == (r["good"] == 1) for r in scored]) >= 0.9
    model = toxicity.learn(docs, marks)
    toxic = toxicity.score(docs, model, ["doc_id"]).join(table, "doc_id").where("doc_id % 4 = 0").collect()
    assert np.mean([(r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in toxic]) >= 0.9
    nothing = marks.where("false")
    assert quality.score(docs, quality.learn(docs, nothing), ["doc_id"]).count() == len(rows)
    assert toxicity.score(docs, toxicity.learn(docs, nothing), ["doc_id"]).count() == len(rows)


def test_quality_is_learned_outside_the_driver(spark, monkeypatch):
    table = spark.createDataFrame([(i, "some words", i % 2) for i in range(8)], "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "fit", lambda texts, classes: np.array([os.getpid(), len(texts)], np.float32))
    process, rows = quality.learn(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert process != os.getpid() and rows == 8


@pytest.mark.parametrize("length", [1, 3])
def test_telling_words_of_ordinary_syllables_are_found(length):
    # Made up for the test: no word here means anything, and the telling ones use the same syllables as all others.
    draw = random.Random(3)
    syllables = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "nrs"][::3]

    def word(length: int = 3) -> str:
        return "".join(draw.choices(syllables, k=length))

    telling = [word(length) for _ in range(12)]
    classes = np.array([int(i % 4 == 0) for i in range(1600)])
    texts = [" ".join([*(word() for _ in range(30)), *draw.choices(telling, k=2 * c), *(word() for _ in range(30))]) for c in classes.tolist()]
    learned = np.arange(1600) < 1200
    model = toxicity.fit(pa.array(texts[:1200]), classes[learned])
    distance = toxicity.Distance(model.toxic, model.ordinary)
    widest = np.concatenate([distance.widest(piece) for piece in pieces(pa.array(texts[1200:]))])
    found = np.array(model.chance)[widest] >= 0.3
    assert found[classes[~learned] == 1].mean() >= 0.8
    assert found[classes[~learned] == 0].mean() <= 0.1


def test_token_counts_and_base_scores(docs, texts, empty):
    training = docs.where("doc_id % 3 <> 0")
    tokens = {i: [*SPACED.findall(folded(t)), None] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    room = sum(count.values()) + len(count) + 1
    for r in language_model.score(docs, training).collect():
        own = tokens[r["doc_id"]]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(count[w] > 0 for w in own)
        assert abs(r["base_score"] - sum(np.log10((count[w] + 1) / room) for w in own)) < 1e-6 * len(own)
        assert r["score"] < 0
    assert language_model.score(docs, empty).count() == len(texts)


def test_stages_keep_columns_of_any_name(spark):
    """The operators' own columns give way to those of the documents."""
    rows = [(i % 40 if i % 9 else None, f"text number {i} of many words" if i % 5 else None, "s", i, i, i, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long, _unit long, _takes long, _copy long")
    for stage in (near_copies.one_of_each, mixing.mix):
        found = stage(docs)
        assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= set(rows)


def test_a_repeated_item_counts_once(spark):
    text = " ".join(f"word{i}" for i in range(20))
    items = spark.createDataFrame([(1, text), (1, text), (1, f"{text} and more"), (2, text)], "item_id long, text string")
    found = decontamination.find(spark.createDataFrame([(5, f"{text} and more")], "doc_id long, text string"), items, ["doc_id"])
    assert sorted(found.first()["items"]) == ["1", "2"]
