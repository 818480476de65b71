"""Exact rounding and safe statistics as JVM-side column expressions.

Money means are rounded half-up on the exact quotient ``sum / count``.
Spark's ``avg`` over a decimal first rounds to six places, which can move
a value that sits just below a half-cent across it, so the quotient is
rounded here in integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero (denominator > 0)."""
    doubled = (F.abs(numerator) * 2 + denominator).cast("decimal(38,0)")
    # ``div`` is exact integer division, so no intermediate rounding can occur.
    quotient = F.call_function("div", doubled, (denominator * 2).cast("decimal(38,0)"))
    return F.signum(numerator).cast("long") * quotient


def cents_mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half-up to ``scale`` places as ``decimal(20, scale)``.

    ``total`` is an exact decimal sum and ``count`` the number of values in
    it; the result is NULL when ``count`` is 0 or ``total`` is NULL.
    """
    units = (total * (10**scale)).cast("decimal(38,0)")
    rounded = _half_up_quotient(units, count.cast("decimal(38,0)"))
    value = rounded.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(count > 0, value.cast(f"decimal(20,{scale})"))


def percent_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up to ``scale`` places; NULL when ``whole`` is 0."""
    numerator = (part.cast("decimal(38,0)") * (100 * 10**scale))
    rounded = _half_up_quotient(numerator, whole.cast("decimal(38,0)"))
    value = rounded.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(whole > 0, value.cast(f"decimal(20,{scale})"))


def exact_mean_double(total: Column, count: Column) -> Column:
    """Unrounded mean as a double, taken from an exact sum; NULL for no values."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL, not an error, for constant columns or < 2 rows."""
    xx = F.regr_sxx(y.cast("double"), x.cast("double"))
    yy = F.regr_syy(y.cast("double"), x.cast("double"))
    xy = F.regr_sxy(y.cast("double"), x.cast("double"))
    return F.when((F.regr_count(y, x) >= 2) & (xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))


def safe_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of ``y`` on ``x``; NULL for fewer than two rows or constant ``x``."""
    xx = F.regr_sxx(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (xx > 0), F.regr_sxy(y, x) / xx)
