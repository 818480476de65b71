"""The prefix tree of conversations, built from vertical bitmaps.

Conversations that start with the same turns share a path, which tells how much
of their context a cache can reuse.  Ranges of conversation ids are shards.  In
a shard each (position, turn) that several conversations share has a bitset of
them.  Going down from the root, a node's bitset is intersected with those of
the next position: every result that isn't empty is a child, its bits are the
child's conversations.  Shards hand over their nodes with counts and lists of
the conversations that end there, and these are merged by node, so no node is
ever gathered in one place, however many conversations pass through it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import mix
from tillpoint.llm.mixing import word_count
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

SHARD = 100_000  # turns in a shard, about

# A node is named by two hashes of its path; ``above`` names its parent.
NODES = "shard long, a long, b long, above_a long, above_b long, depth long, words long, n long, first long, deeper boolean, first_end long, ends string"
SUMS = "a long, b long, depth long, n_convs long, conv_id long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct sequence of first turns, and the root without turns.

    ``turns(conv_id, turn, role, text)`` are ordered by ``turn``, NULL first; a NULL
    role or text counts as empty, and turns of equal number have some fixed order.
    ``conversations(conv_id)`` names conversations that count even if they have no
    turns.  Rows without a conv_id are left out, further columns ignored.  No
    conversations give no rows.  One conversation is held by one task, at about 40
    bytes a turn.

    ``conv_id`` is the smallest conversation through the node, ``parent_conv_id``
    that of its parent, ``n_convs`` counts the conversations through it, and
    ``n_children`` and ``n_leaves`` its children and the childless nodes from it on
    down.  ``saved_tokens`` are the words that a cache saves from here on down: each
    node's last turn for all its conversations but one.  ``ends_sha256`` is the digest
    of the ids of the conversations that end here, ascending, joined by commas.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        word_count(text).alias("words"),
    )
    if conversations is not None:
        nothing = [F.lit(None).cast("long").alias(name) for name in ("turn", "a", "b", "words")]
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")).distinct()
        rows = rows.unionByName(ids.select("conv", *nothing))
    rows = materialize(rows, "turn-hashes")
    shards = rows.count() // SHARD + 1
    sorted_rows = rows.repartitionByRange(shards, "conv").sortWithinPartitions("conv", "turn", "a", "b")
    local = materialize(sorted_rows.mapInArrow(_local_nodes, NODES), "shard-nodes")
    merged = local.groupBy("a", "b").agg(F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"), F.max("deeper").alias("deeper"))
    # The shard of a node's smallest conversation adds the node to the subtrees above it.
    placed = local.select("shard", "a", "b", "above_a", "above_b", "depth", "words", "first").join(merged, ["a", "b"])
    sums = placed.groupBy("shard").applyInArrow(_subtree_sums, SUMS)
    ends = local.where("ends is not null").select("a", "b", "first_end", "ends")
    ends = ends.repartition("a", "b").sortWithinPartitions("a", "b", "first_end").mapInArrow(_digests, "a long, b long, ends_sha256 string")
    totals = {name: F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")}
    others = {name: F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256")}
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = sums.unionByName(ends, allowMissingColumns=True).groupBy("a", "b").agg(*((totals | others)[name] for name in columns))
    return found.select(*columns).fillna(hashlib.sha256(b"").hexdigest(), "ends_sha256")


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of one shard, whose rows are sorted by conversation and turn."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return
    table = pa.Table.from_batches(batches)
    ids, owner = np.unique(np.asarray(table.column("conv")), return_inverse=True)
    real = np.asarray(table.column("a").is_valid())
    owner = owner[real]
    a, b, words = (np.asarray(table.column(name).filter(pa.array(real)).combine_chunks()).astype(np.int64) for name in ("a", "b", "words"))
    lengths = np.bincount(owner, minlength=len(ids))
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(len(owner)) - starts[owner] + 1
    rows, counts, ends = [], [], []
    for row, count, ended in _descend(_codes(a, b), depths, owner, starts, lengths):
        rows.append(row)
        counts.append(count)
        ends.append(ids[ended])
    # The root comes before all rows, and a path's parent is the row before it.
    node = np.array(rows) + 1
    path_a, path_b, words, depth, owner = (np.append(0, x) for x in (_path_hashes(a, starts, lengths), _path_hashes(b, starts, lengths), words, depths, owner))
    above = np.where(depth[node] > 1, node - 1, 0)
    columns = [np.full(len(node), ids[0]), path_a[node], path_b[node], path_a[above], path_b[above], depth[node], words[node], np.array(counts), ids[owner[node]]]
    columns = [pa.array(x, pa.int64()) for x in columns]
    columns.append(pa.array(np.array(counts) > [len(e) for e in ends]))
    columns.append(pa.array([int(e[0]) if len(e) else None for e in ends], pa.int64()))
    columns.append(pa.array([",".join(map(str, e.tolist())) if len(e) else None for e in ends], pa.string()))
    yield from pa.table(columns, names=[c.split()[0] for c in NODES.split(", ")]).to_batches(20_000)


def _codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small number for each distinct pair."""
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    codes = np.empty(len(a), np.int64)
    codes[order] = np.cumsum(new) - 1
    return codes


def _path_hashes(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each conversation's turns up to each of them."""
    hashes = turns.astype(np.uint64)
    at = starts[lengths > 0]
    hashes[at] = mix(hashes[at])
    for depth in range(1, lengths.max(initial=0)):
        at = starts[lengths > depth] + depth
        hashes[at] = mix(hashes[at] ^ mix(hashes[at - 1]))
    return hashes.astype(np.int64)


def _descend(codes: np.ndarray, depths: np.ndarray, owner: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Each node as the row where its first conversation reaches it (-1: the root), its number
    of conversations, and those that end there."""
    postings = _postings(codes, depths, owner, len(lengths))
    order = np.argsort(lengths, kind="stable")
    ending = {int(lengths[group[0]]): _bitset(group, len(lengths)) for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)}
    stack = [(-1, 0, (1 << len(lengths)) - 1)]
    while stack:
        row, depth, members = stack.pop()
        ended = members & ending.get(depth, 0)
        yield row, members.bit_count(), _members(ended)
        rest = members ^ ended
        while rest:
            low = (rest & -rest).bit_length() - 1
            at = int(starts[low]) + depth
            child = rest & postings.get((depth + 1, int(codes[at])), 1 << low)
            rest ^= child
            if child.bit_count() > 1:
                stack.append((at, depth + 1, child))
                continue
            # A conversation that goes on alone needs no bitsets.
            last = int(starts[low] + lengths[low]) - 1
            yield from ((r, 1, []) for r in range(at, last))
            yield last, 1, [low]


def _postings(codes: np.ndarray, depths: np.ndarray, owner: np.ndarray, size: int) -> dict[tuple[int, int], int]:
    """The conversations with the same turn at the same position, where there are several."""
    order = np.lexsort((codes, depths))
    cuts = np.flatnonzero(np.diff(codes[order]) | np.diff(depths[order])) + 1
    groups = (group for group in np.split(order, cuts) if len(group) > 1)
    return {(int(depths[g[0]]), int(codes[g[0]])): _bitset(owner[g], size) for g in groups}


def _bitset(members: np.ndarray, size: int) -> int:
    flags = np.zeros(size, bool)
    flags[members] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _members(bitset: int) -> np.ndarray:
    held = np.frombuffer(bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(held, bitorder="little"))


def _subtree_sums(table: pa.Table) -> pa.Table:
    """What the nodes that this shard adds contribute to each of its nodes."""
    get = {name: np.asarray(table.column(name).combine_chunks()) for name in table.column_names}
    a, depth, n, conv = get["a"], get["depth"], get["n_convs"], get["conv_id"]
    keys = np.stack([np.concatenate([get["a"], get["above_a"]]), np.concatenate([get["b"], get["above_b"]])])
    codes = _codes(*keys)
    place = np.empty(codes.max(initial=0) + 1, np.int64)
    place[codes[: len(a)]] = np.arange(len(a))
    parent = place[codes[len(a) :]]
    own = get["first"] == conv
    saved = np.where(own & (depth > 0), (n - 1) * get["words"], 0)
    leaves = (own & ~get["deeper"]).astype(np.int64)
    children = np.bincount(parent[own & (depth > 0)], minlength=len(a))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if len(level) and depth[level[0]] > 0:
            np.add.at(saved, parent[level], saved[level])
            np.add.at(leaves, parent[level], leaves[level])
    result = {"a": a, "b": get["b"], "depth": depth, "n_convs": n, "conv_id": conv}
    result["parent_conv_id"] = pa.array(conv[parent], mask=~own | (depth == 0))
    result |= {"n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": pa.nulls(len(a), pa.string())}
    return pa.table({name: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for name, v in result.items()})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each node's list of ids, whose parts follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ends in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ends"))):
            if node == (a, b):
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256()
            digest.update(ends.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))
