"""Rendered dialogues: every participant once as the assistant, with exact spans."""

from __future__ import annotations

from scrubline.llm import perspectives

TURNS = "conv_id long, turn long, role string, text string"


def test_each_participant_speaks_as_assistant(spark):
    # An invented chat between three people.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello é"), (1, 3, "cy", None), (1, 4, "ann", "Bye")]
    found = {r["speaker"]: r for r in perspectives.rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {"ann", "bob", "cy"}
    assert found["bob"]["text"] == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>user name=ann\nHi<|end|>\n<|start|>assistant\nHello é<|end|>\n"
        "<|start|>user name=cy\n<|end|>\n<|start|>user name=ann\nBye<|end|>\n"
    )
    said = {k: [r["text"][s["begin"] : s["stop"]] for s in r["spans"]] for k, r in found.items()}
    assert said == {"ann": ["Hi<|end|>", "Bye<|end|>"], "bob": ["Hello é<|end|>"], "cy": ["<|end|>"]}


def test_long_crowded_and_odd_dialogues_lose_no_turn(spark):
    rows = [(1, i, f"p{i % 2}", str(i)) for i in range(200)]
    rows += [(2, 0, "a", "again")] * 2000
    rows += [(None, None, None, None), (3, 5, "system", "alone"), (4, None, "a", "x"), (4, 1, "b", "")]
    found = perspectives.rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()
    sizes = {}
    for r in found:
        sizes[r["conv_id"], r["speaker"]] = sizes.get((r["conv_id"], r["speaker"]), 0) + r["n_turns"]
    assert sizes == {(1, "p0"): 200, (1, "p1"): 200, (2, "a"): 2000, (None, "unknown"): 1, (4, "a"): 2, (4, "b"): 2}
    assert max(r["n_turns"] for r in found) < 800
    first = sorted((r["part"], r["text"]) for r in found if r["speaker"] == "p0")
    assert "".join(t for _, t in first).count("assistant") == 100


def test_crowded_parts_are_read_in_order_of_turns(spark):
    # Many invented dialogues under one id, so that each turn number repeats.
    rows = [(7, turn, "ab"[turn % 2], f"{turn}.") for turn in range(100) for _ in range(30)] + [(7, 40, "a", "40.")] * 1500
    found = perspectives.rotate_perspectives(spark.createDataFrame(rows, TURNS)).where("speaker = 'a'").collect()
    read = "".join(r["text"] for r in sorted(found, key=lambda r: (r["part"], r["split"])))
    turns = [int(line.split(".")[0]) for line in read.split("\n")[1::2]]
    assert turns == sorted(r[1] for r in rows)
    assert max(r["n_turns"] for r in found) < 800


def test_empty_table(spark):
    assert perspectives.rotate_perspectives(spark.createDataFrame([], TURNS)).collect() == []
