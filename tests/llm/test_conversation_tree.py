"""The prefix tree of conversations against a plain one over all prefixes."""

import hashlib
import random

import pytest

from stockplan.llm.conversation_tree import prefix_tree
from stockplan.llm.double_array import DoubleArray

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_tree(conversations: dict) -> set[tuple]:
    """Every node, found by comparing all prefixes."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        found.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[:-1] == other for o in members if o) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


def made_up_conversations(n: int, seed: int) -> dict:
    """Invented chat turns with many shared openings, whole copies and empty conversations."""
    rng = random.Random(seed)
    return {i * 7 - 20: [(rng.choice(("user", "bot", "")), rng.choice(("hi", "héllo", "", "bye " * 3)))
                         for _ in range(rng.choice((0, 1, 2, 3, 3, 6)))] for i in range(n)}


@pytest.mark.parametrize("shard_turns", (1, 40, 100_000))
def test_equals_plain_tree(spark, shard_turns):
    conversations = made_up_conversations(250, 3)
    conversations |= {5000 + i: [("user", "hi")] * 3 for i in range(1500)}  # copies over several ranges of ids
    rows = [(i, n, role, text) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids, shard_turns).select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_tree(conversations)


def test_odd_rows(spark):
    # Invented chat turns: nulls, a repeated row, and further columns named like those of the result.
    rows = [(1, None, None, None, 5), (1, 0, "user", "hi", 5), (2, 0, "", "", 5), (2, 1, "user", "hi", 5),
            (3, 0, "user", "hi", 5), (3, 0, "user", "hi", 5), (None, 0, "user", "hi", 5)]
    found = prefix_tree(spark.createDataFrame(rows, TURNS + ", depth int")).select(*COLUMNS).collect()
    same, twice = [("", ""), ("user", "hi")], [("user", "hi")] * 2
    assert {tuple(row) for row in found} == plain_tree({1: same, 2: same, 3: twice})
    assert prefix_tree(spark.createDataFrame([], TURNS)).isEmpty()


def test_very_long_conversation(spark):
    rows = [(c, n, "user", f"turn {n}") for c in (1, 2) for n in range(3000 + c)]
    found = prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found) == 3003
    root = next(row for row in found if row["depth"] == 0)
    assert (root["n_convs"], root["n_leaves"]) == (2, 1)
    assert root["saved_tokens"] == sum(len(f"turn {n}") for n in range(3001))


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(1)
    held = sorted({tuple(rng.randrange(50) for _ in range(rng.randrange(6))) for _ in range(400)})
    trie = DoubleArray([list(s) for s in held])
    prefixes = {s[:d] for s in held for d in range(len(s) + 1)}
    slots = {p: trie.walk(list(p)) for p in prefixes}
    assert all(len(path) == len(p) + 1 for p, path in slots.items())
    assert len({path[-1] for path in slots.values()}) == len(prefixes)
    for _ in range(2000):
        other = tuple(rng.randrange(52) for _ in range(3))
        known = max(d for d in range(4) if other[:d] in prefixes)
        assert len(trie.walk(list(other))) == known + 1
