"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every document's set of word shingles gets a signature of 54 MinHash values
cut to 16 bits each.  The signature is split into 9 chunks of 6 values.  If
two signatures differ in at most 17 values, then by the pigeonhole principle
some chunk differs in at most one, so both documents share the chunk's key
with that one value left out.  Each document therefore enters one bucket per
chunk and left-out value, and no pair within the signature distance is missed.

Buckets only decide which documents are compared: a bucket links each of its
documents to its smallest one, and what hangs together is compared on full
shingle sets.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import hash_strings, mix, read_documents, split_words
from tillpoint.llm.components import connected_components
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):  # executors need not have this package installed
    cloudpickle.register_pickle_by_value(_module)

CHUNKS, CHUNK_VALUES = 9, 6
# Shingles that one task compares at a time.
BLOCK_SHINGLES = 2_000_000


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z lower-cased) is at least ``percent`` %.
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the document that bears it.  Shorter texts count as one shingle;
    NULL and blank texts have none and are linked with nothing.  Rows that
    share an id count as one document; a NULL id stays alone unless its text
    is another document's.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = materialize(
        source.mapInArrow(_signer(words), "id long, n_shingles long, set_a long, set_b long, keys array<long>"), "signatures"
    )
    # Equal sets are one class, represented by its smallest id.
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("class_id"), F.max("n_shingles").alias("weight"))
    classes = materialize(classes, "classes")
    chosen = signed.join(classes, ["set_a", "set_b"]).where(F.col("id") == F.col("class_id"))
    entries = chosen.select("id", F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    candidates = entries.join(buckets, "key").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(candidates.distinct())
    links = _confirmed(source, groups, classes, words, percent)
    components = connected_components(links).select(F.col("id").alias("class_id"), "component")
    return (
        signed.drop("keys")
        .join(classes.select("set_a", "set_b", "class_id").join(components, "class_id", "left"), ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce("component", "class_id", "id"))
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_classes(spark, data_dir):
    """Documents with the group of near copies they belong to: three-word shingles, 85 % similar."""
    return near_duplicates(read_documents(spark, data_dir), words=3, percent=85)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    offsets, codes, vocabulary = split_words(texts, lower=True)
    hashes = hash_strings(vocabulary)[codes]
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        own = hashes[start:end]
        count = max(min(end - start, 1), end - start - words + 1)
        shingles = np.full(count, min(end - start, words), np.uint64)
        for i in range(min(words, end - start)):
            shingles = mix(shingles ^ own[i : i + count])
        sets.append(np.unique(shingles))
    return sets


def _signer(words: int):
    seeds = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64)) | np.uint64(1)

    def keys_of(signatures: np.ndarray) -> np.ndarray:
        keys = []
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_VALUES):
                key = np.full(len(signatures), chunk * CHUNK_VALUES + left_out, np.uint64)
                for i in range(CHUNK_VALUES):
                    if i != left_out:
                        key = mix(key ^ signatures[:, chunk * CHUNK_VALUES + i])
                keys.append(key)
        return np.stack(keys, axis=1)

    def sign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = shingle_sets(batch.column("text"), words)
            signatures = np.full((len(sets), len(seeds)), np.iinfo(np.uint64).max)
            sums = np.zeros((2, len(sets)), np.uint64)
            with np.errstate(over="ignore"):
                for i, own in enumerate(sets):
                    for part in np.array_split(own, len(own) // 2048 + 1) if len(own) else ():
                        np.minimum(signatures[i], (part[:, None] * seeds).min(axis=0), out=signatures[i])
                    sums[:, i] = own.sum(), mix(own).sum()
            keys = keys_of(mix(signatures) & np.uint64(0xFFFF)).astype(np.int64)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(s.astype(np.int64)) for s in sums), listed],
                ["id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return sign


def _confirmed(source: DataFrame, groups: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join whatever is linked inside each candidate group.

    Small groups share a task.  A group with more shingles than a task
    takes is cut into tiles, and every pair of tiles is compared in a task of
    its own, so no task holds a whole large group.
    """
    members = materialize(groups.join(classes.select(F.col("class_id").alias("id"), "weight"), "id").groupBy("id", "component").agg(F.max("weight").alias("weight")), "groups")
    weights = members.groupBy("component").agg(F.sum("weight").alias("total"))
    tasks = int((members.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES) * 2 + 1
    tiles = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    placed = (
        members.join(weights.withColumn("tiles", tiles), "component")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "id",
            "component",
            F.when(F.col("tiles") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("task"),
            F.least("tile", "other").alias("first"),
            F.greatest("tile", "other").alias("second"),
        )
    )
    # Both sides grow with the corpus, so neither is ever broadcast.
    schema = "a long, b long"
    return source.hint("merge").join(placed, "id").groupBy("task", "first", "second").applyInArrow(_comparer(words, percent), schema)


def _comparer(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, groups = np.asarray(table.column("id")), np.asarray(table.column("component"))
        sets = shingle_sets(table.column("text"), words)
        order = np.argsort(groups, kind="stable")
        ends = np.flatnonzero(np.diff(groups[order])) + 1
        links = []
        for rows in np.split(order, ends):
            if len(rows) > 1:
                labels = linked([sets[i] for i in rows], percent)
                links.append(np.stack([ids[rows], ids[rows][labels]]))
        a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})

    return compare


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that it reaches over links.

    Links are followed from set to set, and each set is compared only with
    those not reached yet, so a tight group costs a few passes.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marks = np.zeros(len(ids) + 1, bool)
    labels = np.where(sizes > 0, -1, np.arange(len(sets)))
    rest = np.flatnonzero(sizes > 0)
    flat, flat_starts = ids, starts[rest]
    for seed in range(len(sets)):
        if labels[seed] >= 0:
            continue
        labels[seed], queue = seed, [seed]
        while queue:
            current = queue.pop()
            left = labels[rest] < 0
            if not left.any():
                break
            if left.sum() * 2 < len(rest):
                rest = rest[left]
                flat = np.concatenate([ids[starts[i] : ends[i]] for i in rest])
                flat_starts = np.cumsum(sizes[rest]) - sizes[rest]
            own = ids[starts[current] : ends[current]]
            marks[own] = True
            shared = np.add.reduceat(marks[flat], flat_starts, dtype=np.int64)
            marks[own] = False
            found = rest[(labels[rest] < 0) & (100 * shared >= percent * (sizes[current] + sizes[rest] - shared))]
            labels[found] = seed
            queue.extend(found.tolist())
    return labels
