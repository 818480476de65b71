"""Document quality by nearest-neighbour voting in a latent semantic space.

A document is a bag of terms: its words and their shapes (``Aa,`` ``A!``
``a###``), each also when the same word stands right before it, which gives
runs of one word a term of their own.  Labelled documents span a latent space
(truncated singular vectors of their weighted term counts).  Every document is
compared with all labelled vectors by exact cosine, in blocks, and its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import hash_strings, mix, read_documents, split_words

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

TERMS = 2048  # hashed term space
DIMENSIONS = 64  # of the latent space
NEIGHBOURS = 25
SAMPLE = 6000  # labelled documents at most: bounds what is fitted, collected and broadcast
BLOCK = 256  # documents compared at a time
KEEP_SCORE = 0.3  # documents below it count as poor


@dataclass
class QualityModel:
    """What scoring needs; its size depends on SAMPLE, TERMS and DIMENSIONS only."""

    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, unit length
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of good labels among each document's neighbours, 0 to 1."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = _unit(_weighted(counts, self.weights) @ self.axes) @ self.vectors.T
        nearest = min(NEIGHBOURS, similar.shape[1])
        rows = np.argpartition(-similar, nearest - 1, axis=1)[:, :nearest]
        votes = np.maximum(np.take_along_axis(similar, rows, axis=1), 0) ** 4 + 1e-9
        return (votes * self.labels[rows]).sum(axis=1) / votes.sum(axis=1)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """A model from ``labels(id, quality)`` and the texts of ``docs``.

    At most SAMPLE labels are used, chosen by a hash of the id; labels without
    a value, an id or a document are left out.  With none left every score is 0.5.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull()).select(id_column, "quality")
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column, "quality").limit(SAMPLE)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen.withColumnRenamed(id_column, "id")), "id")
    texts = texts.groupBy("id", "quality").agg(F.min("text").alias("text")).select("text", "quality")  # one text per label, however often its id occurs
    rows = texts.mapInArrow(_count_rows, "counts binary, quality int").toArrow()
    if not rows.num_rows:
        return QualityModel(np.ones(TERMS), np.zeros((TERMS, DIMENSIONS)), np.zeros((0, DIMENSIONS)), np.zeros(0))
    quality = np.asarray(rows.column("quality")).astype(np.float32)
    weighted = np.empty((len(quality), TERMS), np.float32)  # counts first; the only full copy that stays
    for i, counts in enumerate(rows.column("counts")):
        weighted[i] = np.frombuffer(counts.as_buffer(), np.float32)
    del rows, counts
    weights = np.log((1 + len(weighted)) / (1 + np.count_nonzero(weighted, axis=0))).astype(np.float32) + 1
    for start in range(0, len(weighted), BLOCK):
        weighted[start : start + BLOCK] = _weighted(weighted[start : start + BLOCK], weights)
    # Randomised subspace iteration gives the leading singular vectors.
    axes = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
    _, _, turned = np.linalg.svd(weighted @ axes, full_matrices=False)
    axes = (axes @ turned.T)[:, :DIMENSIONS]
    return QualityModel(weights, axes, _unit(weighted @ axes), quality)


def quality_score(docs: DataFrame, model: QualityModel, text_column: str = "text"):
    """A column with the quality of each text, from 0 to 1.

    NULL and blank texts share the score of a document without terms.
    """
    # Plain arrays, since executors need not have this package.
    held = docs.sparkSession.sparkContext.broadcast((model.weights, model.axes, model.vectors, model.labels))

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        model = QualityModel(*held.value)
        parts = [model.scores(term_counts(texts.slice(i, BLOCK))) for i in range(0, len(texts), BLOCK)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.float64))

    return vote(F.col(text_column))


def quality_scores(spark, data_dir):
    """Every document's quality score, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (read_documents(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Term counts of each text, one row each."""
    offsets, codes, vocabulary = split_words(texts)
    shapes = vocabulary
    for pattern, letter in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, letter)
    words, shapes = hash_strings(vocabulary), mix(hash_strings(shapes))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    counts = np.zeros(len(texts) * TERMS, np.float32)
    for hashes in (words, shapes):
        terms = (mix(hashes[codes] + again.astype(np.uint64)) % np.uint64(TERMS)).astype(np.int64)
        counts += np.bincount(rows * TERMS + terms, minlength=len(counts))
    return counts.reshape(len(texts), TERMS)


def _count_rows(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            counts = term_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), part.column("quality").cast(pa.int32())], ["counts", "quality"])


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped term shares times their weights, unit length."""
    return _unit(np.sqrt(counts) * weights)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
