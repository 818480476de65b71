"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words everywhere in this package: space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# Whole texts travel to Python in small batches so that long documents fit a worker's memory,
# and shuffle files go as soon as the job that wrote them ends.
SESSION_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder, with the session settings these jobs rely on."""
    tune(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tune(spark: SparkSession) -> None:
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def bind(value, body):
    """``body(value)`` as a column, with ``value`` computed once per row.

    Inside a lambda Spark evaluates an expression anew for each element;
    a one-element array turns it into a bound variable instead.
    """
    return F.transform(F.array(value), body)[0]


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text as dictionary codes.

    Returns ``(offsets, codes, vocabulary)``: the words of text ``i`` are
    ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.  NULL and blank texts
    have no words.  ``lower`` folds A-Z only.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()
    filled = np.asarray(pc.binary_length(words)) > 0
    if not filled.all():
        words = words.filter(pa.array(filled))
        offsets = np.concatenate(([0], np.cumsum(filled)))[offsets]
    if lower:  # after the split, since pyarrow lower-cases a slice of a larger array wrongly
        words = pc.ascii_lower(words)
    encoded = words.dictionary_encode()
    return offsets, np.asarray(encoded.indices), encoded.dictionary


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    if len(values) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
