"""Language-model scores of documents by stupid backoff, as joins on count tables.

The corpus is its own model: a pair of words that other documents use scores its
relative frequency after the first word in those documents, any other pair falls
back to a fraction of the second word's frequency.  Pairs are counted in a table that is
partitioned by pair, joined to each document's pairs, and summed per document.

A corpus has several times more bytes of pairs than of text, so the pairs are taken in
shares, by the hash of their first word: the disk only ever holds the pairs of one share.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import hash_strings, read_documents, split_words
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

BACKOFF = 0.4
# Every task holds the counts of words at least as frequent as one in this many; those
# of rarer words are joined by shuffles, where none of them has many rows.
FREQUENT = 2**17
# Shares of the pairs; more of them take less disk, but each reads all texts twice.
SHARES = 4
START = 0  # stands for a document's start as the word before the first


def backoff_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words`` and ``score``, the mean natural
    logarithm of the words' scores; higher reads more like the rest of the corpus.

    A-Z are lower-cased.  NULL and blank texts have no words and a NULL score.
    Rows that share an id are scored as one document.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = source.mapInArrow(_count_words, "word long, n long, n_first long")
    words = materialize(words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first")), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    shares = [materialize(_share_scores(source, words, total, share), "pair-scores") for share in range(SHARES)]
    scored = reduce(DataFrame.unionByName, shares).groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum"))
    return source.select("id").join(scored, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_words", F.lit(0)).alias("n_words"), (F.col("sum") / F.col("n_words")).alias("score")
    )


def _share_scores(source: DataFrame, words: DataFrame, total: int, share: int) -> DataFrame:
    """Each document's number of pairs in a share, and the sum of their logarithms."""
    # Pairs are made twice from the texts, which takes less disk than storing them.
    counts = source.select("text").mapInArrow(_pair_counts(share, SHARES), "first long, second long, n int, n_docs int")
    pairs = source.mapInArrow(_document_pairs(share, SHARES), "id long, first long, second long, n int, n_first int")
    pair = F.xxhash64("first", "second").alias("pair")
    counts = counts.groupBy("first", "second").agg(F.sum("n").alias("seen"), (F.sum("n_docs") > 1).alias("shared"))
    # A pair of several documents needs the count of its first word, any other pair that of its second.
    counts = counts.select(pair, "seen", "shared", F.when(F.col("shared"), F.col("first")).otherwise(F.col("second")).alias("word"))
    frequent = F.greatest("n", "n_first") * FREQUENT >= total
    held = F.broadcast(words.where(frequent))  # at most 2 * FREQUENT
    rare = counts.join(held, "word", "left_anti").join(words.where(~frequent), "word")
    model = counts.join(held, "word").unionByName(rare)
    model = model.select("pair", "seen", F.when(F.col("shared"), F.col("n_first")).otherwise(F.col("n")).alias("often"))
    elsewhere = F.col("seen") - F.col("n")
    value = F.when(elsewhere > 0, elsewhere / (F.col("often") - F.col("n_first"))).otherwise(F.lit(BACKOFF / max(total, 1)) * F.col("often"))
    scored = pairs.select("id", pair, "n", "n_first").join(model, "pair")
    return scored.groupBy("id").agg(F.sum("n").alias("n_words"), F.sum(F.col("n") * F.log(value)).alias("sum"))


def _count_words(batches):
    """How often each word occurs, and how often another word follows it."""
    for batch in batches:
        offsets, codes, vocabulary = split_words(batch.column("text"), lower=True)
        filled = np.diff(offsets) > 0
        n = np.bincount(codes, minlength=len(vocabulary))
        n_first = n - np.bincount(codes[offsets[1:][filled] - 1], minlength=len(vocabulary))
        columns = np.append(hash_strings(vocabulary).astype(np.int64), START), np.append(n, 0), np.append(n_first, filled.sum())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["word", "n", "n_first"])


def _word_pairs(texts: pa.Array, share: int, shares: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """All pairs of neighbouring words whose first word's hash falls into the share.

    Returns the row and the pair of each, the number of bits that a word takes in a pair, and the words' hashes.
    """
    offsets, codes, vocabulary = split_words(texts, lower=True)
    hashes = np.append(hash_strings(vocabulary), np.uint64(START))
    previous = np.empty(len(codes), np.int64)
    previous[1:] = codes[:-1]
    previous[offsets[:-1][np.diff(offsets) > 0]] = len(vocabulary)
    chosen = np.flatnonzero((hashes % np.uint64(shares) == share)[previous])
    bits = len(vocabulary).bit_length()
    if 2 * bits + len(texts).bit_length() > 63:
        raise OverflowError("too many different words in one batch of texts; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[chosen]
    return rows, previous[chosen] << bits | codes[chosen], bits, hashes.astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))


def _pair_counts(share: int, shares: int):
    """How often each pair of words occurs in a batch, and in how many documents."""

    def count(batches):
        for batch in batches:
            rows, pairs, bits, hashes = _word_pairs(batch.column("text"), share, shares)
            if len(pairs):
                width = batch.num_rows.bit_length()
                own, times = np.unique(pairs << width | rows, return_counts=True)
                own >>= width
                starts, n_docs = _runs(own)
                first, second = np.divmod(own[starts], 1 << bits)
                columns = [hashes[first], hashes[second], np.add.reduceat(times, starts).astype(np.int32), n_docs.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["first", "second", "n", "n_docs"])

    return count


def _document_pairs(share: int, shares: int):
    """Each document's distinct pairs of words with their number, and that of all its pairs with the same first word."""

    def list_pairs(batches):
        for batch in batches:
            rows, pairs, bits, hashes = _word_pairs(batch.column("text"), share, shares)
            if len(pairs):
                own, times = np.unique(rows << 2 * bits | pairs, return_counts=True)
                starts, lengths = _runs(own >> bits)
                n_first = np.repeat(np.add.reduceat(times, starts), lengths)
                word = (1 << bits) - 1
                columns = [hashes[own >> bits & word], hashes[own & word], times.astype(np.int32), n_first.astype(np.int32)]
                ids = batch.column("id").take(pa.array(own >> 2 * bits)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in columns)], ["id", "first", "second", "n", "n_first"])

    return list_pairs


def language_scores(spark, data_dir):
    """How much each document reads like the rest of the corpus."""
    return backoff_scores(read_documents(spark, data_dir))
