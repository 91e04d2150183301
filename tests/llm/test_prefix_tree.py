import hashlib
import random
from collections import defaultdict

import pytest

from kopeck.llm import prefix_tree as pt


def tree_of_all(conversations):
    """The nodes, worked out one by one; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []

    def visit(node):
        own = sorted(members[node])
        leaves, saved = (0 if children[node] else 1), (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = visit(child)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((own[0], len(node), parent, len(own), len(children[node]), leaves, saved, digest))
        return leaves, saved

    if members:
        visit(())
    return sorted(rows)


def run(spark, conversations):
    turns = [(c, i, role, text, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    random.Random(1).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, digest string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, pt.prefix_tree(table, everyone).collect()))


@pytest.fixture(scope="module")
def made_up():
    """Invented turns: long shared openings, copies, one-sided tails and conversations without turns."""
    rng = random.Random(3)
    said = [("user", "hi"), ("assistant", "hello"), ("user", "é?"), ("user", ""), ("", "hi")]
    made = {i: rng.choices(said, weights=[9, 5, 2, 1, 1], k=rng.randint(0, 6)) for i in range(-20, 400)}
    for i in range(400, 600):
        made[i] = made[i - 300][:3] + [("user", f"only here {i} {j}") for j in range(rng.randint(0, 5))]
    return made | {1_000_000 + i: made[7] for i in range(50)}


def test_equals_tree_of_all(spark, made_up):
    assert run(spark, made_up) == tree_of_all(made_up)


def test_crowded_sketch_and_hot_parents(spark, monkeypatch, made_up):
    """With few counters most estimates are too high, which only shuffles more."""
    monkeypatch.setattr(pt, "MOST_COUNTERS", 1 << 9)
    monkeypatch.setattr(pt, "HOT_PARENTS", 50)
    monkeypatch.setattr(pt, "RANGE_BITS", 3)
    assert run(spark, made_up) == tree_of_all(made_up)


def test_sketch_proves_only_singles(spark):
    keys = [i % 700 for i in range(900)]
    table = spark.createDataFrame([(str(k).encode(),) for k in keys], "digest binary")
    proven = table.distinct().select("digest", pt.single_test(table)("digest").alias("single")).collect()
    singles = {int(r["digest"].decode()) for r in proven if r["single"]}
    assert singles <= set(range(200, 700)) and len(singles) > 400


def test_one_conversation_and_none(spark):
    assert run(spark, {4: [("user", "a"), ("user", "b")]}) == tree_of_all({4: [("user", "a"), ("user", "b")]})
    assert run(spark, {4: []}) == tree_of_all({4: []})
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert pt.prefix_tree(empty).count() == 0


def test_nulls_and_repeated_rows(spark):
    rows = [(None, 1, "user", "a"), (3, None, None, None), (3, 1, "user", "a"), (3, 1, "user", "a"), (5, 0, "", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((r["depth"], r["n_convs"], r["conv_id"]) for r in pt.prefix_tree(table).collect() if r["conv_id"] is not None)
    assert got == [(1, 2, 3), (2, 1, 3), (3, 1, 3)]
    root = [r for r in pt.prefix_tree(table).collect() if r["depth"] == 0]
    assert [(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"]) for r in root] == [(None, 3, 2, 2)]
