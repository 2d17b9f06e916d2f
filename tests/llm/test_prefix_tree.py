"""The tree of shared beginnings, against a tree built turn by turn."""

import hashlib
import random
import re

import pytest

from qualiscope.llm import prefix_tree


def brute_force(conversations):
    """Every node as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ends) from lists of turns."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[b] for b in below) or 1
        saved[path] = sum(saved[b] for b in below) + (len(members[path]) - 1) * words
    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children.get(p, [])), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def found(turns, conversations=None):
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    digests = {bytes(r["node"]): r["ends_sha256"] for r in prefix_tree.digest_ends(ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted(
        (r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], digests.get(bytes(r["node"]), nothing))
        for r in nodes.collect()
    )


# Made-up turns; the last columns are named like the operator's own.
SCHEMA = "conv_id long, turn long, role string, text string, node int, place string"


def table(spark, conversations):
    rows = [(c, t, *turn, 0, "clash") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def made_up(seed, count, longest):
    random.seed(seed)
    made = {}
    for conv in random.sample(range(10 * count), count):
        start = random.choice(list(made.values())) if made and random.random() < 0.8 else []
        turns = start[: random.randrange(len(start) + 1)]
        more = random.choice([0, 1, 2, 3, longest if random.random() < 0.2 else 1])
        made[conv] = turns + [(random.choice(["user", "assistant"]), random.choice(["", "a", "two words", " x\ty z "])) for _ in range(more)]
    return {c: t for c, t in made.items() if t}


@pytest.mark.parametrize("rows,longest", [(20_000, 5), (12, 5), (3, 2), (40, 200)])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, rows, longest):
    monkeypatch.setattr(prefix_tree, "SHARD_ROWS", rows)
    monkeypatch.setattr(prefix_tree, "SPAN", 2)
    conversations = made_up(rows, 150, longest)
    assert found(table(spark, conversations)) == brute_force(conversations)


@pytest.mark.parametrize("length", [63, 64, 65, 128])
def test_conversations_that_part_or_end_where_stretches_do(spark, length):
    turns = [("user", f"turn {i}") for i in range(length)]
    conversations = {5: turns, 3: turns, 9: turns[:-1], 4: [*turns, ("user", "more")], 7: turns[:-1] + [("user", "other")], 1: turns[:20]}
    assert found(table(spark, conversations)) == brute_force(conversations)


def test_most_conversations_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SHARD_ROWS", 50)
    same = [("user", "hello"), ("assistant", "hello there")]
    conversations = {i: same if i % 3 else [("user", f"hello {i}")] for i in range(400)}
    assert found(table(spark, conversations)) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", 0, ""), (1, 0, None, None, 0, ""), (2, 5, "user", "first", 0, ""), (None, 1, "user", "gone", 0, "")]
    rows += [(2, 7, "", "", 0, ""), (3, 1, "user", "twice", 0, ""), (3, 1, "user", "twice", 0, "")]
    silent = spark.createDataFrame([(8,), (8,), (1,), (None,)], "conv_id long")
    expected = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")], 3: [("user", "twice")] * 2, 8: []}
    assert found(spark.createDataFrame(rows, SCHEMA), silent) == brute_force(expected)


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_many_ends_are_listed_in_parts():
    rows = [(bytes(20), conv, [], 0, None, True) for conv in range(25_000)]
    parts = [r["ids"] for r in prefix_tree.walk_shard(iter(rows), b"", b"") if r["kind"] == "ends"]
    assert [len(p) for p in parts] == [10_000, 10_000, 5_000]
    assert sum(parts, []) == list(range(25_000))
