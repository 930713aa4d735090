"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from parkflow.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, further=()):
    """Every node with its members, then sums over the nodes that begin with it."""
    talks = {c: [] for c in further}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found_trie(spark, rows, further=None):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS).repartition(3)
    ids = None if further is None else spark.createDataFrame([(c,) for c in further], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(turns, ids).collect()), key=lambda r: r[:2])


def test_equals_plain_trie(spark):
    # Made-up turns: few texts, so that conversations share long openings.
    rng = random.Random(8)
    rows = []
    for c in range(300):
        shared = rng.randint(0, 9)
        rows += [(c, t, "user" if t % 2 else None, "é" * t if t < shared else rng.choice(["a", "bb", None, ""])) for t in range(rng.choice([1, 3, 4, 5, 8, 9, 14]))]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_odd_conversations(spark):
    # Made-up turns: copies, one long conversation, null and repeated turn numbers, colons and role borders.
    rows = [(c, t, "user", f"turn {t}") for c in (12, 101, 9, 30) for t in range(4)]
    rows += [(5, t, "user", f"turn {t}") for t in range(37)]
    rows += [(6, None, "a", "b"), (6, 0, "a", "b"), (6, 0, "a", "b"), (7, 0, "ab", ""), (8, 0, "a", "b"), (8, 1, None, None), (11, 0, "a", "y"), (11, 0, "a", "x")]
    assert found_trie(spark, rows, [1, 2, 5, 5, 40]) == plain_trie(rows, [1, 2, 5, 40])


def test_without_turns(spark):
    assert found_trie(spark, [], [4, 3]) == plain_trie([], [4, 3])
    assert found_trie(spark, []) == []
    none = spark.createDataFrame([(None, 1, "a", "b", "c")], TURNS).withColumn("node", F.lit(1))
    assert prefix_trie(none).count() == 0
