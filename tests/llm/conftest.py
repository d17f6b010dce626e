"""Small tables of documents, made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdeéor") for _ in range(draw.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: prose, exact and near copies, shared passages, repeats, empty, null and one very long text."""
    draw = random.Random(5)
    passage = " ".join(prose(draw, 150))
    found: dict[int, str | None] = {i: " ".join(prose(draw, draw.randint(1, 300))) for i in range(40)}
    for i in range(40, 60):
        words = (found[i % 7] or "").split()
        words[draw.randrange(len(words))] = "changed"
        found[i] = " ".join(words)
    found |= {i: f"{' '.join(prose(draw, 30))} {passage} {i}" for i in range(60, 70)}
    found |= {70: None, 71: "", 72: " \n\t", 73: "One", 74: "one", 75: "der " * 900, 76: " ".join(prose(draw, 60_000))}
    found |= {i: found[3] for i in range(77, 90)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 5}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
