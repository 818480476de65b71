"""Exact interpolated percentiles without gathering the values in one place.

Spark's ``percentile`` merges every distinct value into one buffer in a
single task.  Here the k-th smallest value is found by radix selection:
each pass maps the column to an order-preserving integer key, counts rows
per key prefix with an ordinary (partially aggregated) ``groupBy``, and
narrows the search to the prefix that holds the wanted rank.  A pass
brings at most ``2**level_bits`` counts per wanted rank to the driver, so
memory stays bounded however large the table grows, and the number of
passes is fixed by the key width (3 for ``decimal(10,2)``).
"""

from __future__ import annotations

import math
import struct
import sys
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Python functions below run on executors; ship them by value so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGN = -(2**63)


@F.pandas_udf(T.LongType())
def _double_order_key(values: pd.Series) -> pd.Series:
    """Signed 64-bit key whose order matches the order of the doubles."""
    mask = values.isna().to_numpy()
    data = values.to_numpy(dtype="float64", na_value=0.0).copy()
    data[data == 0.0] = 0.0
    bits = data.view(np.int64)
    keys = np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits)
    out = pd.array(keys, dtype="Int64")
    out[mask] = pd.NA
    return pd.Series(out)


def _decode_double(key: int) -> float:
    bits = key ^ 0x7FFFFFFFFFFFFFFF if key < 0 else key
    return struct.unpack(">d", struct.pack(">q", bits))[0]


class _KeySpace:
    """How a column maps to an order-preserving integer key ``_k`` of ``bits`` bits.

    Keys are compared as unsigned numbers; ``decode`` turns the signed long
    Spark reports for a full key back into the column's value.
    """

    def __init__(self, dtype: T.DataType, column: Column, value_range: tuple[int, int] | None = None):
        if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
            offset = 10**dtype.precision
            scale = dtype.scale
            self.key = (column * (10**scale)).cast("long") + F.lit(offset)
            self.bits = (2 * offset).bit_length()
            self.decode = lambda k: Decimal(k - offset).scaleb(-scale)
        elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and value_range is not None:
            low, high = value_range
            self.key = column.cast("long") - F.lit(low)
            self.bits = max(1, (high - low).bit_length())
            self.decode = lambda k: k + low
        elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            self.key = column.cast("long").bitwiseXOR(F.lit(_SIGN))
            self.bits = 64
            self.decode = lambda k: k ^ _SIGN
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            self.key = _double_order_key(column.cast("double")).bitwiseXOR(F.lit(_SIGN))
            self.bits = 64
            self.decode = lambda k: _decode_double(k ^ _SIGN)
        else:
            raise TypeError(f"no exact quantile for {dtype.simpleString()}")

    def prefix(self, width: int) -> Column:
        """The top ``width`` bits of ``_k`` (0 for width 0)."""
        if width == 0:
            return F.lit(0).cast("long")
        return F.shiftrightunsigned(F.col("_k"), self.bits - width)


def _to_unsigned(value: int) -> int:
    return value & (2**64 - 1)


def _to_signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def kth_values(df: DataFrame, column: str, ranks_for, level_bits: int | None = None, weight: str | None = None) -> tuple[dict[int, object], int]:
    """Values at 0-based ranks among the non-NULL values of ``column``, and their count.

    ``ranks_for(n)`` names the wanted ranks once the count ``n`` is known
    (it comes from the first pass); ranks outside ``[0, n)`` are dropped.
    Each pass brings at most ``2**level_bits`` counts per wanted rank to
    the driver.  ``weight`` names a column that says how many times a row
    counts, so ``df`` may be a histogram.
    """
    dtype = df.schema[column].dataType
    value_range = None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # One cheap pass for the range lets the key span only the values present.
        low, high = df.agg(F.min(column), F.max(column)).first()
        if low is None:
            return {}, 0
        if high - low < 2**62:
            value_range = (low, high)
    space = _KeySpace(dtype, F.col(column), value_range)
    if level_bits is None:
        # Wide keys (doubles, unbounded integers) take fewer, wider passes.
        level_bits = 16 if space.bits > 40 else 12
    times = F.lit(1) if weight is None else F.col(weight)
    keyed = df.select(space.key.alias("_k"), times.cast("long").alias("_n")).filter(F.col("_k").isNotNull())
    state: dict[int, tuple[int, int]] = {}  # rank -> (prefix, rank within prefix)
    n = None
    consumed = 0
    while consumed < space.bits:
        step = min(level_bits, space.bits - consumed)
        parent, child = space.prefix(consumed), space.prefix(consumed + step)
        frame = keyed
        if n is not None:
            parents = sorted({_to_signed(p) for p, _ in state.values()})
            frame = frame.filter(parent.isin(parents))
        rows = frame.groupBy(parent.alias("p"), child.alias("c")).agg(F.sum("_n").alias("n")).collect()
        by_parent: dict[int, list[tuple[int, int]]] = {}
        for row in rows:
            by_parent.setdefault(_to_unsigned(row["p"]), []).append((_to_unsigned(row["c"]), row["n"]))
        if n is None:
            n = sum(count for _, count in by_parent.get(0, []))
            state = {r: (0, r) for r in ranks_for(n) if 0 <= r < n}
            if not state:
                return {}, n
        for r, (p, within) in list(state.items()):
            running = 0
            for c, count in sorted(by_parent[p]):
                if within < running + count:
                    state[r] = (c, within - running)
                    break
                running += count
        consumed += step
    return {r: space.decode(_to_signed(p)) for r, (p, _) in state.items()}, n


def narrow_decimal(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """A copy of a decimal column wider than 18 digits, narrowed to 18 so it can be keyed;
    every value must fit."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DecimalType) and dtype.precision > 18:
        narrow = f"_{column}_narrow"
        out = df.withColumn(narrow, F.col(column).try_cast(T.DecimalType(18, dtype.scale)))
        if out.filter(F.col(column).isNotNull() & F.col(narrow).isNull()).limit(1).count():
            raise ValueError(f"{column} holds values beyond 18 digits; cannot select exactly")
        return out, narrow
    return df, column


def exact_percentiles(df: DataFrame, column: str, probs: list[float], weight: str | None = None) -> tuple[dict[float, object], int]:
    """Linearly interpolated percentiles of the non-NULL values of ``column``.

    The percentile at ``p`` sits at position ``p * (n - 1)`` of the sorted
    values, counted from 0; a fractional position interpolates between its
    two neighbours.  Decimal columns give exact ``Decimal`` results.
    Each row counts once, or as often as its column ``weight`` says.
    Returns ``({p: value or None}, n)``.
    """
    fractions = {p: Fraction(str(p)) for p in probs}

    def ranks_for(n: int) -> set[int]:
        wanted = set()
        for f in fractions.values():
            pos = f * (n - 1)
            wanted.update({math.floor(pos), math.ceil(pos)})
        return wanted

    values, n = kth_values(df, column, ranks_for, weight=weight)
    if n == 0:
        return {p: None for p in probs}, 0
    out = {}
    for p, f in fractions.items():
        pos = f * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        low, high = values[lo], values[hi]
        frac = pos - lo
        if isinstance(low, Decimal):
            out[p] = low + (high - low) * Decimal(frac.numerator) / Decimal(frac.denominator)
        else:
            out[p] = low + (high - low) * float(frac)
    return out, n


def approx_percentiles(df: DataFrame, column: str, probs: list[float], accuracy: int = 10000) -> tuple[dict[float, object], int]:
    """Percentiles from Spark's bounded-memory sketch: each result is a value of the
    column whose rank is within ``n / accuracy`` of the requested one."""
    row = df.agg(
        F.percentile_approx(column, list(probs), accuracy).alias("q"),
        F.count(column).alias("n"),
    ).first()
    if row["n"] == 0 or row["q"] is None:
        return {p: None for p in probs}, row["n"]
    return dict(zip(probs, row["q"])), row["n"]
