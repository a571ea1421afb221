"""The conversation trie and subtree totals against brute force.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tickwise.llm.conversations import conversation_trie
from tickwise.llm.trees import subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, k1 int"


def brute_trie(turns: list[tuple], others: list[int] = ()) -> set[tuple]:
    convs = {c: [] for c in others}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = set()
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((min(own), len(prefix), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for conv in [*range(-3, 40), 10**12]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, "user", rng.choice(["hi", "ß", "why?"]), "x", 1))
    rows += [(100, None, None, None, "x", 1), (100, 1, "user", "hi", "x", 1), (100, 1, "user", "hi", "x", 1), (100, 1, "a", "b", "x", 1)]
    rows += [(c, t, "user", "same", "x", 1) for c in (200, 201, 202) for t in range(60)] + [(None, 1, "user", "lost", "x", 1)]
    return rows


@pytest.mark.parametrize("bucket_turns", [1 << 18, 7])
def test_trie_equals_brute_force(spark, bucket_turns):
    turns = made_up_turns()
    extra = spark.createDataFrame([(300,), (200,), (300,), (None,)], "conv_id bigint")
    got = conversation_trie(spark.createDataFrame(turns, SCHEMA), extra, bucket_turns).collect()
    assert len(got) == len(want := brute_trie(turns, [300]))
    assert {tuple(r) for r in got} == want


def test_trie_of_nothing_and_of_idle_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    idle = spark.createDataFrame([(5,), (4,)], "conv_id bigint")
    assert {tuple(r) for r in conversation_trie(none, idle).collect()} == brute_trie([], [4, 5])


def test_subtree_totals_of_any_shape(spark):
    rng, n = random.Random(5), 300
    parents = {0: None, 1000: None}
    parents |= {i: i - 1 for i in range(1, n)}  # a chain
    parents |= {i: i - 1000 for i in range(1001, 1000 + n)}  # a leaf at every link of it
    parents |= {i: rng.choice([*range(2000, i)]) if i > 2000 else None for i in range(2000, 2000 + n)}  # any tree
    parents |= {i: 3000 if i > 3000 else None for i in range(3000, 3000 + n)}  # a star
    value = {i: None if i % 50 == 0 else rng.randint(0, 9) for i in parents}
    want = {i: [0, 0] for i in parents}
    for i, v in value.items():
        at = i
        while at is not None:
            want[at][0] += v or 0
            want[at][1] += 1
            at = parents[at]
    rows = spark.createDataFrame([(i, p, value[i], 1) for i, p in parents.items()], "node bigint, parent bigint, v bigint, size bigint")
    assert {r["node"]: [r["v"], r["size"]] for r in subtree_totals(rows, ["v", "size"]).collect()} == want
