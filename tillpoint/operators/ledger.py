"""Percentiles and sums after every delivery, from a ledger of amounts.

The ledger says how many rows of each amount a delivery adds or, with a negative
number, takes away.  Added up it is an exact histogram of the table after any
delivery, so nothing has to read the table's rows again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSET, BITS, STEP = 10**10, 35, 12  # cents of decimal(10,2), moved to 0 and up, are told apart by 12 bits a pass


@dataclass(frozen=True)
class State:
    """The cleaned table after a delivery, in numbers."""

    rows: int
    revenue: Decimal | None
    q1: Decimal | None
    q3: Decimal | None
    high_value: Decimal | None


def states(ledger: DataFrame, steps: list[int], k: str = "1.5") -> dict[int, State]:
    """The state after each of ``steps``, from ``ledger(step, amount, n)``; entries with a NULL step came first.

    Rows count if their amount is NULL or at most ``k`` interquartile ranges outside the quartiles.
    The driver takes in at most 4096 counts per step, pass and percentile in question.
    """
    cents = (F.col("amount") * 100).cast("long")
    entries = ledger.groupBy(F.coalesce("step", F.lit(min(steps, default=0) - 1)).alias("step"), cents.alias("cents")).agg(F.sum("n").alias("n")).where("n != 0")
    sums = {r["step"]: r for r in entries.groupBy("step").agg(F.sum(F.when(F.col("cents").isNull(), F.col("n"))).alias("empty"), F.sum(F.when(F.col("cents").isNotNull(), F.col("n"))).alias("filled")).collect()}
    empty, filled = ({s: sum(r[name] or 0 for at, r in sums.items() if at <= s) for s in steps} for name in ("empty", "filled"))
    quartiles = _percentiles(entries, {s: (0, filled[s]) for s in steps}, ["0.25", "0.75"])
    fences = {}
    for s, (q1, q3) in quartiles.items():
        spread = Decimal(k) * (q3 - q1)
        fences[s] = math.ceil((q1 - spread) * 100), math.floor((q3 + spread) * 100) + 1
    below, inside, revenue = _between(entries, fences)
    high = _percentiles(entries, {s: (below[s], inside[s]) for s in fences}, ["0.9"])
    return {
        s: State(empty[s] + inside.get(s, 0), Decimal(revenue[s]).scaleb(-2) if inside.get(s) else None, *quartiles.get(s, (None, None)), *high.get(s, (None,)))
        for s in steps
    }


def _percentiles(entries: DataFrame, ranges: dict[int, tuple[int, int]], shares: list[str]) -> dict[int, tuple[Decimal, ...]]:
    """Interpolated percentiles among the ``n`` smallest amounts from rank ``first`` on, for each step's ``(first, n)``."""
    places = {s: [Fraction(share) * (n - 1) for share in shares] for s, (_, n) in ranges.items() if n > 0}
    wanted = {(s, ranges[s][0] + rank) for s, own in places.items() for place in own for rank in (math.floor(place), math.ceil(place))}
    amounts = _at_ranks(entries, wanted)

    def value(s: int, place: Fraction) -> Decimal:
        low, high = (amounts[s, ranges[s][0] + rank] for rank in (math.floor(place), math.ceil(place)))
        rest = place - math.floor(place)
        return low + (high - low) * Decimal(rest.numerator) / Decimal(rest.denominator)

    return {s: tuple(value(s, place) for place in own) for s, own in places.items()}


def _at_ranks(entries: DataFrame, wanted: set[tuple[int, int]]) -> dict[tuple[int, int], Decimal]:
    """The amount at each ``(step, rank)``, ranks counted from 0: found by the leading bits, then by those that follow."""
    key = F.col("cents") + OFFSET
    found = {at: (0, at[1]) for at in wanted}  # leading bits, and the rank among amounts that share them
    for left in range(BITS - STEP, -STEP, -STEP):
        if not wanted:
            break
        left, width = max(left, 0), min(STEP, left + STEP)
        parents = sorted({bits for bits, _ in found.values()})
        rows = entries.where(F.col("cents").isNotNull()).groupBy("step", F.shiftright(key, left + width).alias("parent"), F.shiftright(key, left).alias("bits"))
        rows = rows.agg(F.sum("n").alias("n")).where(F.col("parent").isin(parents)).collect()
        by_parent = defaultdict(list)
        for r in rows:
            by_parent[r["parent"]].append((r["step"], r["bits"], r["n"]))
        counts = {parent: _totals(own) for parent, own in by_parent.items()}
        for (step, rank), (parent, within) in found.items():
            bits, until = counts[parent](step)
            at = int(np.searchsorted(until, within, side="right"))
            found[step, rank] = int(bits[at]), within - int(until[at - 1] if at else 0)
    return {at: Decimal(bits - OFFSET).scaleb(-2) for at, (bits, _) in found.items()}


def _totals(rows: list[tuple[int, int, int]]) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """For any step, the distinct second entries in order, and how many rows there are up to each."""
    steps, bits, n = np.array(rows, np.int64).T
    steps, at = np.unique(steps, return_inverse=True)
    bits, place = np.unique(bits, return_inverse=True)
    grid = np.zeros((len(steps), len(bits)), np.int64)
    np.add.at(grid, (at, place), n)
    grid = grid.cumsum(axis=0).cumsum(axis=1)
    return lambda step: (bits, grid[np.searchsorted(steps, step, side="right") - 1])


def _between(entries: DataFrame, fences: dict[int, tuple[int, int]]) -> tuple[dict[int, int], ...]:
    """For each step and its ``(low, high)`` in cents: amounts below ``low``, amounts from there to below ``high``, and their sum."""
    edges = sorted({edge for own in fences.values() for edge in own})
    if not edges:
        return {}, {}, {}
    slot = F.size(F.filter(F.array(*(F.lit(edge).cast("long") for edge in edges)), lambda edge: edge <= F.col("cents")))
    total = F.sum(F.col("n").cast("decimal(20,0)") * F.col("cents"))
    rows = entries.where(F.col("cents").isNotNull()).groupBy("step", slot.alias("slot")).agg(F.sum("n").alias("n"), total.alias("total")).collect()
    below, inside, sums = {}, {}, {}
    for step, (low, high) in fences.items():
        first, last = edges.index(low) + 1, edges.index(high)
        own = [r for r in rows if r["step"] <= step]
        below[step] = sum(r["n"] for r in own if r["slot"] < first)
        inside[step] = sum(r["n"] for r in own if first <= r["slot"] <= last)
        sums[step] = int(sum(r["total"] for r in own if first <= r["slot"] <= last))
    return below, inside, sums
