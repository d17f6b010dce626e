"""Secret scanning; all credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from roadspeed.llm import secrets


def base(text):
    """The patterns as stated: leftmost matches, too short ones dropped."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    found = [(0, m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], s[0]))


def key(draw, letters, n):
    return "".join(draw.choice(letters) for _ in range(n))


def test_patterns_and_formats(spark, empty):
    draw = random.Random(2)
    hexadecimal, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    plain_words = ["internationalisation", "1234567890123456", "misunderstanding-of-it", "über"]
    texts = [f"é {draw.choice(plain_words)} api_key = '{key(draw, hexadecimal, 32)}' and {draw.choice(plain_words)}s {i}" for i in range(300)]
    texts += [f"{key(draw, 'abcdefghijklmnop', draw.randint(16, 22))} {key(draw, '0123456789', 16)}" for _ in range(300)]
    odd = [None, "", "secret: token: abcdefgh", "PassWord=\"x.y=zz\"", "tokenſ=abcdef", "Key secret=short", "token=ab token:  abcdef",
           "AKIA" + key(draw, upper, 15), "xAKIA" + key(draw, upper, 16) + "a", "AKIAAKIA" + key(draw, upper, 14), key(draw, hexadecimal, 23),
           "g" + key(draw, hexadecimal, 24) + "_" + key(draw, hexadecimal, 30), "token = " + key(draw, hexadecimal, 40), "word " * 50_000 + "secret=abcdef"]
    # The format of the keys above, without a name before it and too short for the pattern or in capitals.
    unnamed = [f"see {key(draw, hexadecimal, 20)}0a there", f"ID {key(draw, hexadecimal, 31).upper()}0, ok"]
    rows = list(enumerate([*texts, *odd, *unnamed, texts[0]]))
    found = secrets.find_secrets(spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string").repartition(3))
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert len(spans) == len(rows)
    for i, text in rows:
        assert [s for s in spans[i] if s[0] < 3] == base(text or ""), text
        told = [text[a:b] for kind, a, b in spans[i] if kind == 3]
        if text in texts:
            assert not told
        if text in unnamed:
            assert told == [text.split()[1].strip(",")]
    assert secrets.find_secrets(empty).count() == 0


def test_without_credentials_nothing_is_judged(spark):
    docs = spark.createDataFrame([(None, "internationalisation"), (None, None)], "doc_id string, text string")
    assert [tuple(r) for r in secrets.find_secrets(docs).collect()] == [(None, []), (None, [])]


def test_an_automaton_learns_a_format():
    """Three letters, a dash, digits: other orders are far less likely."""
    draw = random.Random(4)
    model = secrets.Automaton([[*"zzz-", *"0" * draw.randint(6, 9)] for _ in range(500)])
    good, bad = model.likelihood([*"zzz-0000000"]), model.likelihood([*"0000000-zzz"])
    assert good > -3 and bad < -20 and len(model.states) < 20
