"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadspeed.llm import phrases
from roadspeed.llm.phrases import Summary


def plain(rows, threshold):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= threshold}
    found = set()
    for (lang, words), a in frequent.items():
        inner = [(o, f) for (other, o), f in frequent.items() if other == lang and len(o) > len(words)]
        if len(words) == 1 or any(100 * f >= 80 * a and any(o[i : i + len(words)] == words for i in range(len(o))) for o, f in inner):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.add((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    return found


def test_collocations_equal_a_full_count(spark, empty):
    draw = random.Random(1)
    common = ["The", "the", "cät", "sat", "on", "MÄt", "x-1", " ", "'s"]
    rows = [("".join(draw.choice(common) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " \x0b"]) for _ in range(draw.randint(0, 90))),
             draw.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("on the mÄt " * 400, "de"), ("on the mÄt " * 400, "de"), ("word " * 30, "fr"), (" \t", "fr")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n long, size int").repartition(5)
    for threshold in (5, 30):
        got = phrases.collocations(docs, threshold).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == plain(rows, threshold)
    assert phrases.collocations(empty).count() == 0


@given(st.lists(st.lists(st.integers(0, 30), max_size=60), max_size=8), st.integers(2, 12))
def test_a_full_summary_keeps_every_frequent_key(parts, threshold):
    """With more counters than occurrences divided by the threshold, and even with too few."""
    total = Counter(k for part in parts for k in part)
    for counters in (sum(total.values()) // threshold + 1, 3):
        summary = Summary(threshold, counters)
        for part in parts:
            keys, counts = np.unique(np.array(part, dtype=np.uint32), return_counts=True)
            summary.merge(keys, counts)
        assert {k for k, n in total.items() if n >= threshold} <= set(summary.survivors().tolist())
    enough = Summary(threshold, sum(total.values()) // threshold + 1)
    for part in parts:
        enough.merge(*np.unique(np.array(part, dtype=np.uint32), return_counts=True))
        assert len(enough.keys) <= enough.counters
