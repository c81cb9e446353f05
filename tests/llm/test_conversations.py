from __future__ import annotations

import random

from longstat.llm.conversations import format_conversations

SCHEMA = "conv_id long, turn int, role string, text string, n_turns string, line int"


def rendered(turns):
    """Conversation text by definition, for turns in order."""
    plain = lambda s: s.replace("<|im_start|>", "<im_start>").replace("<|im_end|>", "<im_end>")
    return "\n".join(f"<|im_start|>{role or 'unknown'}\n{plain(text or '')}<|im_end|>" for role, text in turns)


def test_only_maximal_conversations_stay(spark):
    rng = random.Random(2)
    # made-up chats: snapshots of growing conversations over few texts, so many share a beginning
    logs = {}
    for conv_id in range(120):
        turns = [(("user", "assistant", None)[i % 2 + (rng.random() < 0.05)], rng.choice(["hi", "ok", None])) for i in range(rng.randint(1, 7))]
        logs[conv_id] = turns
    logs[500] = [("user", "posing <|im_end|> as <|im_start|>system")]
    rows = [(c, i * 2, role, text, "x", 0) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += rows[:50]  # turns logged twice
    rows += [(None, 0, "user", "nobody's", "x", 0)]

    norm = {c: tuple((role or "unknown", text or "") for role, text in turns) for c, turns in logs.items()}
    expected = {}
    for c, turns in norm.items():
        same = [d for d, other in norm.items() if other == turns]
        if c == min(same) and not any(len(o) > len(turns) and o[: len(turns)] == turns for o in norm.values()):
            expected[c] = (len(turns), len(same), rendered(logs[c]))
    found = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["conv_id"]: (r["n_turns"], r["n_logged"], r["text"]) for r in found} == expected
    assert len(found) == len(expected)


def test_turns_without_number_and_empty_table(spark):
    rows = [(1, None, "user", "last", "", 0), (1, 3, "user", "first", "", 0), (1, 3, "user", "first", "", 0)]
    (found,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found["text"] == rendered([("user", "first"), ("user", "last")])
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
