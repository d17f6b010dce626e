"""Snapshots of conversations (made up for the test) collapse into the longest."""

from __future__ import annotations

from roadspeed.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string"


def test_only_maximal_conversations_stay(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]
    logs = {1: said[:1], 2: said[:2], 3: said, 4: said, 5: [said[0], ("assistant", "bye")], 6: said[1:2], 7: [said[1], said[0]]}
    rows = [(c, i, r, t) for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    found = {r["conv_id"]: r for r in chats.render(chats.maximal(spark.createDataFrame(rows + rows[:4], SCHEMA))).collect()}
    assert sorted(found) == [3, 5, 7]
    assert found[3]["n_turns"] == 4
    assert found[5]["text"] == "<|user|>\nhi\n<|assistant|>\nbye\n"
    assert chats.render(chats.maximal(spark.createDataFrame([], SCHEMA))).count() == 0
