"""How discounts on one product move the full-price sales of the others.

A panel regression per product over cities and months.  What is common to a city
or to a month is taken out of both sides first, so only discounts that differ from
what their city and month would suggest count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTHING = 1e-12  # share of a variance that counts as rounding


def cannibalization_effect(df: DataFrame) -> DataFrame:
    """Per product, the change in the logarithm of other products' full-price sales per percentage point of its mean discount.

    Sales are added up by product, city and month before products are told apart, so the
    rows of a product are bounded by the cities and months, however much it sells.
    """
    month = F.trunc("TransactionDate", "month").alias("month")
    full_price = F.when(~F.coalesce(F.col("DiscountPercent") > 0, F.lit(False)), F.col("TransactionAmount"))
    cells = df.where("TransactionDate is not null").groupBy("ProductName", "City", month).agg(
        F.sum("DiscountPercent").alias("discounts"), F.count("DiscountPercent").alias("n"), F.coalesce(F.sum(full_price), F.lit(0)).alias("own")
    )
    places = cells.groupBy("City", "month").agg(F.sum("own").alias("total"))
    others = F.col("total") - F.col("own")
    panel = cells.where("n > 0").join(places, ["City", "month"]).where(others > 0)
    panel = panel.select("ProductName", "City", "month", (F.col("discounts").cast("double") / F.col("n")).alias("x"), F.ln(others.cast("double")).alias("y"))
    sorted_panel = panel.repartition("ProductName").sortWithinPartitions("ProductName", "City", "month")
    return sorted_panel.mapInArrow(_by_product, "ProductName string, Cells bigint, Effect double, Std_Error double")


def _by_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per product of rows sorted by product."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            starts = _starts(table)
            yield _fitted(table, starts, starts[1:])
            held = table.slice(starts[-1]).to_batches()  # this product may go on
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield _fitted(table, _starts(table), [table.num_rows])


def _starts(table: pa.Table) -> list[int]:
    codes = np.asarray(table.column("ProductName").combine_chunks().dictionary_encode().indices)
    return [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist()]


def _fitted(table: pa.Table, starts: list[int], ends: list[int]) -> pa.RecordBatch:
    city, month = (np.asarray(table.column(name).combine_chunks().dictionary_encode().indices) for name in ("City", "month"))
    x, y = np.asarray(table.column("x")), np.asarray(table.column("y"))
    rows = [(table.column("ProductName")[a].as_py(), b - a, *two_way_slope(city[a:b], month[a:b], x[a:b], y[a:b])) for a, b in zip(starts, ends)]
    types = {"ProductName": pa.string(), "Cells": pa.int64(), "Effect": pa.float64(), "Std_Error": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def two_way_slope(first: np.ndarray, second: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float | None, float | None]:
    """The least-squares slope of ``y`` on ``x`` and its standard error, with a constant for each value of ``first`` and of ``second``.

    Both are rounded to six places.  The slope is None if the constants explain ``x``, the error also if no degree of freedom is left.
    """
    first, second = (np.unique(codes, return_inverse=True)[1] for codes in (first, second))
    sizes = np.bincount(first)
    both = np.stack([x - x.mean(), y - y.mean()], axis=1)
    spread = (both[:, 0] ** 2).sum()

    def means(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(first, column) for column in values.T], axis=1) / sizes[:, None]

    # With the means of ``first`` taken out, the constants of ``second`` solve a system of their own size.
    own = both - means(both)[first]
    counts = np.zeros((len(sizes), second.max() + 1))
    np.add.at(counts, (first, second), 1)
    system = np.diag(counts.sum(axis=0)) - counts.T @ (counts / sizes[:, None])
    sums = np.stack([np.bincount(second, column) for column in own.T], axis=1)
    values, vectors = np.linalg.eigh(system)
    free = values > 1e-9 * max(values[-1], 1)
    constants = (vectors[:, free] / values[free]) @ (vectors[:, free].T @ sums)
    own = own - (constants[second] - means(constants[second])[first])
    left = (own[:, 0] ** 2).sum()
    if left <= NOTHING * max(spread, 1):
        return None, None
    slope = own[:, 0] @ own[:, 1] / left
    freedom = len(x) - len(sizes) - free.sum() - 1
    error = np.sqrt(((own[:, 1] - slope * own[:, 0]) ** 2).sum() / freedom / left) if freedom > 0 else None
    return round(float(slope), 6) + 0.0, None if error is None else round(float(error), 6)
