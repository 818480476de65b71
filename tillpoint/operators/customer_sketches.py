"""Distinct customers of any period, from one small summary per day.

A day's summary is a HyperLogLog sketch of its customers.  Sketches of several
days merge into that of the whole period, in which a customer counts once.  New days
are added beside the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14  # 2 to this power registers: a standard error of 0.8 %


def daily_summaries(df: DataFrame, day: str = "TransactionDate", customer: str = "CustomerID") -> DataFrame:
    """One row per day: ``day, Transactions, Sketch``.  Rows without a day or customer don't count."""
    known = df.where(F.col(day).isNotNull() & F.col(customer).isNotNull())
    return known.groupBy(F.col(day).alias("day")).agg(F.count("*").alias("Transactions"), F.hll_sketch_agg(customer, PRECISION).alias("Sketch"))


def customers(sketches: Column | str) -> Column:
    """About how many different customers several days have: an aggregate over their sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def customers_between(summaries: DataFrame, first, last) -> DataFrame:
    """One row with the ``Customers`` and ``Transactions`` from day ``first`` to day ``last``."""
    period = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return period.agg(F.coalesce(customers("Sketch"), F.lit(0)).alias("Customers"), F.coalesce(F.sum("Transactions"), F.lit(0)).alias("Transactions"))


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """Customers and transactions of every period from one calendar month to the same or a later one."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("Sketch").alias("Sketch"), F.sum("Transactions").alias("Transactions"))
    # A start month has a row per later month, and its sketch grows from one to the next.
    periods = months.select(F.col("month").alias("First_Month")).join(months, F.col("month") >= F.col("First_Month"))
    until = Window.partitionBy("First_Month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "First_Month",
        F.col("month").alias("Last_Month"),
        F.hll_sketch_estimate(F.hll_union_agg("Sketch").over(until)).alias("Customers"),
        F.sum("Transactions").over(until).alias("Transactions"),
    )
