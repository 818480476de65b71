"""Building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.numeric import cents_mean_half_up, exact_mean_double
from tillpoint.schema import TOTAL

AMOUNT = "TransactionAmount"


def revenue(column: str = AMOUNT) -> Column:
    """Exact sum of a money column, decimal(20,2)."""
    return F.sum(column).cast(TOTAL)


def orders() -> Column:
    """Rows with a transaction ID."""
    return F.count("TransactionID")


def rows() -> Column:
    return F.count(F.lit(1))


def money_mean(column: str = AMOUNT) -> Column:
    """Mean of a money column, half-up to cents."""
    return cents_mean_half_up(F.sum(column), F.count(column))


def plain_mean(column: str) -> Column:
    """Unrounded mean as a double, from an exact sum."""
    return exact_mean_double(F.sum(column), F.count(column))


def desc_nulls_last(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def asc_nulls_last(column: str) -> Column:
    return F.col(column).asc_nulls_last()


def grouped(df: DataFrame, keys, measures: dict[str, Column], order=None, limit: int | None = None) -> DataFrame:
    """Group by ``keys``, compute ``measures``, then sort and cut.

    Ties in the requested order are broken by the keys ascending, NULLs
    last, so every top-k is deterministic.
    """
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    if order is not None:
        key_names = [k if isinstance(k, str) else None for k in keys]
        tie_break = [asc_nulls_last(k) for k in key_names if k is not None]
        out = out.orderBy(*order, *tie_break)
    if limit is not None:
        out = out.limit(limit)
    return out


# ---- Reference SQL (DuckDB) pieces, used by the reports' reference queries.

def sql_money_mean(column: str) -> str:
    """Mean of a money column, half-up to cents, computed in integer cents."""
    cents = f"CAST(sum({column}) * 100 AS HUGEINT)"
    n = f"NULLIF(count({column}), 0)"
    return f"CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100 AS DECIMAL(20,2))"


def sql_plain_mean(column: str) -> str:
    return f"CAST(sum({column}) AS DOUBLE) / NULLIF(count({column}), 0)"


def sql_revenue(column: str = "TransactionAmount") -> str:
    return f"CAST(sum({column}) AS DECIMAL(20,2))"
