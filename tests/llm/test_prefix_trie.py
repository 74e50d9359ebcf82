"""The trie against plain dictionaries of all beginnings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from scrubline.llm import prefix_trie
from tests.rows import assert_same_rows


def _expected(dialogues: dict[int, tuple]):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in dialogues.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children.update(prefix[:-1] for prefix in members if prefix)
    for prefix, sharing in members.items():
        words = len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            saved[prefix[:depth]] += (len(sharing) - 1) * words
            leaves[prefix[:depth]] += not children[prefix]
    for prefix, sharing in members.items():
        parent = min(members[prefix[:-1]]) if prefix else None
        yield len(prefix), min(sharing), parent, len(sharing), children[prefix], leaves[prefix], saved[prefix]


@pytest.mark.parametrize("part_nodes", [1 << 19, 40, 5])
def test_every_beginning_is_a_node(spark, monkeypatch, part_nodes):
    monkeypatch.setattr(prefix_trie, "PART_NODES", part_nodes)
    rng = random.Random(part_nodes)
    # Made-up turns from a small choice, so that many dialogues begin or are alike.
    said = [("user", "hello"), ("assistant", "hello  there you"), ("user", ""), ("", "a\tb")]
    dialogues = {i * 7: tuple(rng.choices(said, (9, 2, 1, 1), k=rng.randint(0, 5))) for i in range(150)}
    rows = [(c, None if t == 0 else t, r or None, x or None, "own") for c, turns in dialogues.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "own")], "conv_id long, turn long, role string, text string, path string")
    named = spark.createDataFrame([(c,) for c in [*dialogues, None]], "conv_id long")
    found = prefix_trie.prefix_nodes(prefix_trie.conversation_paths(turns, named))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert_same_rows([tuple(r) for r in found.select(*columns).collect()], _expected(dialogues))


def test_no_conversations_have_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.conversation_paths(turns)).collect() == []
