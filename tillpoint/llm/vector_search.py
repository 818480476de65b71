"""Near-duplicate vectors by product quantisation.

Vectors of unit length fall into inverted lists around coarse centres.  What a
vector differs by from its centre is cut into subspaces, each stored as the
number of its nearest code.  A search looks into every list that may hold
neighbours, adds up tabulated products between its own vector and the codes, and
computes exact cosines where that sum, plus the error the code is known to
have, reaches the threshold.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import mix, read_documents
from tillpoint.llm.components import connected_components
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

SAMPLE = 20_000  # vectors that the index is fitted on, at most
MOST_LISTS = 1_000
SUBSPACES, CODES = 8, 256
BLOCK = 4_096  # vectors of one list that a task holds
SEARCHING = 16_384  # vectors that search this block in the same task, about
QUERIES = 256  # searched for at a time
# What a vector is to the list it is sent to: stored there, searching its own list, or searching another one.
MEMBER, NEIGHBOUR, VISITOR = 0, 1, 2


LINKS = "class_id long, links long, other long"


@dataclass
class Index:
    """Centres and codes; their size is bounded by MOST_LISTS and CODES."""

    centres: np.ndarray
    codes: np.ndarray  # subspaces x codes x part of the dimensions

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, codes and coding error of unit vectors."""
        lists = _nearest(vectors, self.centres)
        parts = self._parts(vectors - self.centres[lists])
        codes = np.stack([_nearest(part, own) for part, own in zip(parts, self.codes)], axis=1).astype(np.uint8)
        coded = np.stack([own[codes[:, i]] for i, own in enumerate(self.codes)])
        return lists, codes, np.sqrt(((parts - coded) ** 2).sum(axis=(0, 2)))

    def probes(self, vectors: np.ndarray, lists: np.ndarray, cosine: float) -> np.ndarray:
        """Which lists each vector searches for neighbours, as a matrix of flags.

        Where two neighbours lie in different lists, the border is between them, so one
        of the two is at most half their distance away from it and searches the other's list.
        """
        slack = math.sqrt(2 - 2 * cosine) / 2
        squares = (self.centres**2).sum(axis=1)
        products = self.centres @ self.centres.T
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * products, 0))
        nearness = vectors @ self.centres.T - squares / 2
        behind = nearness[np.arange(len(vectors)), lists][:, None] - nearness
        return behind <= slack * apart[lists] + 1e-9

    def tables(self, vectors: np.ndarray) -> np.ndarray:
        """Products of each vector's parts with every code: subspaces x codes x vectors."""
        return self.codes.astype(np.float32) @ self._parts(vectors.astype(np.float32)).transpose(0, 2, 1)

    def _parts(self, vectors: np.ndarray) -> np.ndarray:
        width = self.codes.shape[2]
        padded = np.pad(vectors, ((0, 0), (0, width * SUBSPACES - vectors.shape[1])))
        return padded.reshape(len(vectors), SUBSPACES, width).transpose(1, 0, 2)


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """An index for unit vectors like those of ``sample``."""
    centres = _means(sample, lists)
    width = -(-sample.shape[1] // SUBSPACES)
    index = Index(centres, np.zeros((SUBSPACES, 1, width)))
    parts = index._parts(sample - centres[_nearest(sample, centres)])
    index.codes = np.stack([_means(part, CODES) for part in parts])
    return index


def _means(points: np.ndarray, count: int) -> np.ndarray:
    """Cluster means (Lloyd's algorithm); fewer distinct points leave repeated means."""
    means = points[np.random.default_rng(0).choice(len(points), count, replace=len(points) < count)].copy()
    for _ in range(8):
        own = _nearest(points, means)
        sizes = np.bincount(own, minlength=count)
        sums = np.stack([np.bincount(own, column, minlength=count) for column in points.T], axis=1)
        means[sizes > 0] = (sums / np.maximum(sizes, 1)[:, None])[sizes > 0]
    return means


def _nearest(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    squares = (means**2).sum(axis=1) / 2
    return np.concatenate([np.argmax(points[i : i + 4096] @ means.T - squares, axis=1) for i in range(0, len(points), 4096)] or [np.zeros(0, int)])


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the others a vector is linked with,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the vector that bears it.  NULL, zero and non-finite vectors are linked with
    nothing, the others with vectors of their own length only.  Rows that share an
    id count as one vector for links, as two for counts.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf"))
    given = materialize(given.withColumn("vector", F.when(F.coalesce(sound, F.lit(False)), F.col("vector"))), "vectors")
    usable = given.where("vector is not null and id is not null")
    if usable.isEmpty():
        return given.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    # Equal vectors are searched for once.
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    # Each length has an index of its own; tables hold vectors of one model, or of a few.
    length = F.size("vector")
    sizes = {r["length"]: r["count"] for r in classes.groupBy(length.alias("length")).count().orderBy("length").collect()}
    found = reduce(DataFrame.unionByName, [_search(classes.where(length == size), count, cosine) for size, count in sizes.items()])
    found = materialize(found, "vector-links")
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("other").alias("b")))
    joined = classes.join(counts, "class_id", "left").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    return (
        given.join(joined, "vector", "left")
        .withColumn("component_id", F.coalesce("component", "class_id", "id"))
        .select(
            F.col("id").alias(id_column),
            F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def _search(classes: DataFrame, count: int, cosine: float) -> DataFrame:
    """The links among ``count`` different vectors of one length."""
    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    index = fit_index(_unit(_matrix(sample)), min(MOST_LISTS, math.isqrt(count), len(sample)))
    held = classes.sparkSession.sparkContext.broadcast((index.centres, index.codes))  # plain arrays, since executors need not have this package
    coded = materialize(classes.mapInArrow(_encoder(held, cosine), "class_id long, copies long, vector array<double>, list int, codes binary, error double, probes binary"), "vector-codes")
    sizes = {r["list"]: r["count"] for r in coded.groupBy("list").count().collect()}  # at most MOST_LISTS rows
    blocks = np.array([-(-sizes.get(i, 0) // BLOCK) for i in range(len(index.centres))])
    searches = coded.select("probes").mapInArrow(_counter(len(blocks)), "list int, n long").groupBy("list").agg(F.sum("n").alias("n"))
    asking = {r["list"]: r["n"] for r in searches.collect()}  # at most MOST_LISTS rows
    parts = np.array([-(-asking.get(i, 0) // SEARCHING) for i in range(len(blocks))])
    placed = coded.mapInArrow(_sender(blocks, parts), "list int, block int, part int, role int, class_id long, copies long, vector array<double>, codes binary, error double, probes binary, home int")
    return placed.groupBy("list", "block", "part").applyInArrow(_searcher(held, cosine), LINKS)


def _matrix(lists: pa.Array) -> np.ndarray:
    values = np.asarray(lists.flatten(), dtype=np.float64)
    return values.reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _flags(packed: pa.Array, lists: int) -> np.ndarray:
    """The lists that vectors search, from their packed form."""
    return np.unpackbits(np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -1), axis=1, count=lists).astype(bool)


def _encoder(held, cosine: float):
    def encode(batches):
        index = Index(*held.value)
        for batch in batches:
            if batch.num_rows:
                vectors = _unit(_matrix(batch.column("vector")))
                lists, codes, errors = index.encode(vectors)
                probes = np.packbits(index.probes(vectors, lists, cosine), axis=1)
                added = [pa.array(lists.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors), pa.array([p.tobytes() for p in probes], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in ("class_id", "copies", "vector")] + added, ["class_id", "copies", "vector", "list", "codes", "error", "probes"])

    return encode


def _counter(lists: int):
    """How many vectors search each list."""

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(lists, dtype=np.int32)), pa.array(_flags(batch.column("probes"), lists).sum(axis=0), pa.int64())], ["list", "n"])

    return count


def _sender(blocks: np.ndarray, parts: np.ndarray):
    """Each vector as a member of a block of its list, and as a query to every block of the lists it searches.

    The queries of a list are dealt into parts, and each part gets the members,
    so that the vectors of a task stay bounded on both sides.
    """

    def send(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, ids = np.asarray(batch.column("list")), np.asarray(batch.column("class_id"))
            drawn = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            own = (drawn >> np.uint64(33)).astype(np.int64) % blocks[lists]
            members, copy = _repeat(np.arange(len(lists)), parts[lists])
            rows, probed = np.nonzero(_flags(batch.column("probes"), len(blocks)))
            which, block = _repeat(np.arange(len(rows)), blocks[probed])
            rows, probed = rows[which], probed[which]
            part = (mix(drawn) >> np.uint64(33)).astype(np.int64)[rows] % parts[probed]
            asks = np.where(probed == lists[rows], NEIGHBOUR, VISITOR)
            for take, *where in ((members, lists[members], own[members], copy, np.full(len(members), MEMBER)), (rows, probed, block, part, asks)):
                for i in range(0, len(take), 20_000):
                    some = batch.take(pa.array(take[i : i + 20_000]))
                    placed = [pa.array(x[i : i + 20_000].astype(np.int32)) for x in where]
                    yield pa.RecordBatch.from_arrays(
                        [*placed, *(some.column(n) for n in ("class_id", "copies", "vector", "codes", "error", "probes", "list"))],
                        ["list", "block", "part", "role", "class_id", "copies", "vector", "codes", "error", "probes", "home"],
                    )

    return send


def _repeat(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value so many times, and the number of each copy."""
    return np.repeat(values, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def _linked(row: int, own: np.ndarray, heads: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> list[tuple]:
    """A vector's links with the vectors at ``own``: their number, and one link to each group not yet joined."""
    groups = np.unique(heads[own])
    heads[np.isin(heads, groups)] = groups[0]
    return [(row, int(copies[own].sum()), ids[groups[0]]), *((row, 0, ids[g]) for g in groups[1:])]


def _links(rows: list[tuple]) -> pa.Table:
    return pa.table({n: pa.array([x[i] for x in rows], pa.int64()) for i, n in enumerate(("class_id", "links", "other"))})


def _searcher(held, cosine: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        role = np.asarray(table.column("role"))
        ids, copies, errors = (np.asarray(table.column(n)) for n in ("class_id", "copies", "error"))
        vectors = _unit(_matrix(table.column("vector").combine_chunks()))
        targets, queries = np.flatnonzero(role == MEMBER), np.flatnonzero(role != MEMBER)
        out: list[tuple[int, int, int | None]] = []
        if len(targets) and len(queries):
            index = Index(*held.value)
            codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(targets)).to_pylist()), np.uint8).reshape(len(targets), -1)
            here, home = table.column("list")[0].as_py(), np.asarray(table.column("home"))
            centre = index.centres[here]
            # Where both vectors of a pair search the other's list, one of the searches counts; which one alternates.
            turn = (home == here) | ((home < here) == ((home + here) % 2 == 0))
            back = _flags(table.column("probes").take(pa.array(targets)).combine_chunks(), len(index.centres))
            heads = np.arange(len(targets))  # of the groups known to hang together
            visits = np.zeros(len(targets), np.int64)  # links with vectors of other lists
            for i in range(0, len(queries), QUERIES):
                rows = queries[i : i + QUERIES]
                near = (errors[targets][:, None] + vectors[rows] @ centre).astype(np.float32)
                for products, code in zip(index.tables(vectors[rows]), codes.T):
                    near += products[code]
                near = (near >= cosine - 1e-5).T
                some, few = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                exact = (vectors[rows[some]] @ vectors[targets[few]].T >= cosine) & near[np.ix_(some, few)]
                exact &= ids[rows[some]][:, None] != ids[targets[few]]
                exact &= turn[rows[some]][:, None] | ~back[np.ix_(few, home[rows[some]])].T
                visits[few] += (copies[rows[some]] * (role[rows[some]] == VISITOR)) @ exact
                for row, linked in zip(rows[some], exact):
                    if linked.any():
                        out += _linked(ids[row], few[linked], heads, ids[targets], copies[targets])
            out += [(ids[targets[i]], int(visits[i]), ids[targets[i]]) for i in np.flatnonzero(visits)]
        return _links(out)

    return search


def vector_duplicates(spark, data_dir):
    """Embeddings with the number of near copies they have and the group they belong to."""
    return near_vectors(read_documents(spark, data_dir, "embeddings"))
