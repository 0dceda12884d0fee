"""The prefix trie against one built conversation by conversation."""

from __future__ import annotations

import collections
import hashlib
import random

from caseflow.llm import trie
from tests.conftest import spark

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    children = collections.Counter(n[:-1] for n in members if n)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(n), min(members[n[:-1]]) if n else None, len(own), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, own in members.items()}


def test_trie_matches_plain_one(spark, monkeypatch):
    # Made-up turns. Small ranges let conversations of 40 turns spread over many.
    for name, value in {"COLUMNS": 4, "TURN_RANGE": 7, "ROW_RANGE": 2, "ID_RANGE": 8}.items():
        monkeypatch.setattr(trie, name, value)
    rng = random.Random(1)
    said, conversations = [("user", "hi"), ("assistant", "hi"), ("user", "é😀"), ("", ""), ("u", "serhi")], {}
    for c in rng.sample(range(-20, 300), 120):
        base = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        conversations[c] = base[: rng.randint(0, 40)] + rng.choices(said, k=rng.choice([0, 0, 1, 2, 15]))
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], TURNS + ", place string")
    found = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(conversations)


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    # A made-up turn, given twice.
    turns = spark.createDataFrame([(5, 1, "user", "a"), (5, 1, "user", "a"), (6, 0, "user", "a")], TURNS)
    assert set(map(tuple, trie.prefix_trie(turns).collect())) == plain_trie({5: [("user", "a")] * 2, 6: [("user", "a")]})
    assert trie.prefix_trie(turns.limit(0)).count() == 0
