"""Exact top-k cuts whose k grows with the data.

``orderBy(...).limit(k)`` keeps up to k rows in every task and merges them
in one; fine for a top 10, not for "the top 5 % of all customers".  For
large k the cut is found instead: the value at rank k of the sort column
is selected exactly (see ``quantiles.kth_values``), ties at that value
are settled by a second selection on the tie-break column, and the rows
are then kept by an ordinary filter and sorted by a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.quantiles import kth_values, narrow_decimal


def top_k_desc(df: DataFrame, value: str, tie: str, k: int, direct_limit: int = 100_000) -> DataFrame:
    """The first ``k`` rows ordered by ``value`` descending (NULLs last), then ``tie``
    ascending (NULLs last), returned in that order.  ``tie`` must be unique per row.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_last()]
    if k <= 0:
        return df.limit(0)
    if k <= direct_limit:
        return df.orderBy(*order).limit(k)
    keyed, key = narrow_decimal(df, value)
    counts = keyed.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("valued")).first()
    if k >= counts["rows"]:
        return df.orderBy(*order)
    if k <= counts["valued"]:
        # The k-th largest value is the (valued - k)-th smallest, counted from 0.
        rank = counts["valued"] - k
        cut = kth_values(keyed, key, lambda n: {rank})[0][rank]
        above = keyed.filter(F.col(key) > F.lit(cut)).count()
        ties = keyed.filter(F.col(key) == F.lit(cut))
        kept = _first_by_tie(ties, tie, k - above)
        chosen = keyed.filter(F.col(key) > F.lit(cut)).unionByName(kept)
    else:
        nulls = keyed.filter(F.col(key).isNull())
        chosen = keyed.filter(F.col(key).isNotNull()).unionByName(_first_by_tie(nulls, tie, k - counts["valued"]))
    return chosen.select(df.columns).orderBy(*order)


def _first_by_tie(rows: DataFrame, tie: str, wanted: int) -> DataFrame:
    """The ``wanted`` rows smallest in ``tie`` (NULLs last) among ``rows``."""
    valued = rows.filter(F.col(tie).isNotNull())
    present = valued.count()
    if wanted > present:
        return valued.unionByName(rows.filter(F.col(tie).isNull()).limit(wanted - present))
    rank = wanted - 1
    cut = kth_values(valued, tie, lambda n: {rank})[0][rank]
    return valued.filter(F.col(tie) <= F.lit(cut))
