"""Telling rows apart by a set of keys without moving every row to its key.

A join with a large set of keys shuffles whole rows, though most of them often
have no partner.  Here the keys set bits at their hashes, and this small table of bits
is broadcast.  A row whose bit isn't set has no partner and stays where it is; only
the others, a few of them by chance, go through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 2**27  # with more keys than that more rows are joined, with the same result


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is NULL or surely not in ``keys``, and all other rows."""
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    words = keys.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(F.broadcast(words), "_word", "left")
    possible = F.col(key).isNotNull() & (F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0)
    return marked.where(~possible).select(rows.columns), marked.where(possible).select(rows.columns)


def drop_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``; NULL keys stay."""
    apart, possible = split_by_keys(rows, keys, key)
    return apart.unionByName(possible.join(keys, key, "left_anti").select(rows.columns))
