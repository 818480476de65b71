import hashlib
import random
from collections import defaultdict

import pytest

from tillpoint.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(paths):
    """Every node by brute force, from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[: len(leaf)] == leaf and len(o) > len(leaf) for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def conversations(count, seed=1):
    """Made-up chats that share many first turns."""
    draw = random.Random(seed)
    return {3 * i - 50: [("user" if d % 2 == 0 else "bot", "hi " * draw.choice([1, 1, 1, 2, 3])) for d in range(draw.choice([1, 2, 3, 6]))] for i in range(count)}


@pytest.mark.parametrize("shard", [60, prefix_trie.SHARD])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    paths = conversations(150)
    paths |= {1000 + i: [("user", "same start"), ("bot", f"own {i % 40}")] for i in range(90)}
    paths |= {2000: [("user", f"turn {i}") for i in range(300)], 2001: [], 2003: [], 2004: [("", "")]}
    rows = [(c, 2 * d, r, t, 7) for c, path in paths.items() for d, (r, t) in enumerate(path) if c != 2004] + [(2004, None, None, None, None), (None, 1, "user", "lost", 1)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [2001, 2003, 2001, 1000, None]], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect()), key=str) == expected(paths)


def test_null_turn_numbers_come_first(spark):
    rows = [(1, 0, "user", "b", 0), (1, None, "user", "a", 0), (2, 5, "user", "a", 0)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
