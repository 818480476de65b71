"""Derived columns the cleaning job adds to every cleaned row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.quantiles import approx_percentiles, exact_percentiles
from tillpoint.operators.skew import join_key_stats
from tillpoint.schema import MONEY, TOTAL
from tillpoint.sources.sinks import materialize

# Customer segments by number of transactions.
LOYAL, REGULAR, ONE_TIME = "Loyal", "Regular", "One-Time"


def add_net_revenue(df: DataFrame) -> DataFrame:
    """NetRevenue = amount * (100 - discount) / 100, half-up to cents; NULL if either is NULL."""
    exact = F.col("TransactionAmount") * (F.lit(100) - F.col("DiscountPercent")) * F.lit(Decimal("0.01"))
    return df.withColumn("NetRevenue", F.round(exact, 2).try_cast(MONEY))


def high_value_threshold(df: DataFrame, q: float = 0.90, exact: bool = True, weight: str | None = None):
    """The amount at percentile ``q`` of the non-NULL amounts; if exact, ``df`` may be a
    histogram whose column ``weight`` counts the rows."""
    if exact:
        found, _ = exact_percentiles(df, "TransactionAmount", [q], weight)
    else:
        found, _ = approx_percentiles(df, "TransactionAmount", [q])
    return found[q]


def flag_high_value(df: DataFrame, threshold) -> DataFrame:
    """HighValueOrder = 1 when the amount is at least ``threshold``, else 0 (NULL amounts too)."""
    if threshold is None:
        return df.withColumn("HighValueOrder", F.lit(0))
    return df.withColumn(
        "HighValueOrder", F.when(F.col("TransactionAmount") >= F.lit(threshold), 1).otherwise(0)
    )


def customer_totals(df: DataFrame) -> DataFrame:
    """Per non-NULL customer: transactions with an ID, rows, and the exact sum of amounts."""
    return (
        df.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.count("TransactionID").alias("_orders"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum("TransactionAmount").cast(TOTAL).alias("CustomerLifetimeValue"),
        )
    )


def segment_label(orders, loyal: int = 10, regular: int = 3):
    return (
        F.when(orders >= loyal, LOYAL)
        .when(orders.between(regular, loyal - 1), REGULAR)
        .otherwise(ONE_TIME)
    )


def add_customer_features(df: DataFrame, loyal: int = 10, regular: int = 3) -> DataFrame:
    """CustomerSegment by the customer's transaction count and CustomerLifetimeValue as
    the customer's gross sum; NULL customers are 'One-Time' with no lifetime value.

    One aggregate per customer feeds both columns, and the join back onto
    the rows broadcasts the statistics of the few heaviest customers.  It
    reads the aggregate three times, so that is stored.
    """
    totals = materialize(customer_totals(df), "customer_totals")
    joined = join_key_stats(df, totals, "CustomerID", "_rows")
    return joined.withColumn("CustomerSegment", segment_label(F.col("_orders"), loyal, regular)).drop(
        "_orders", "_rows"
    )


def flag_high_discount(df: DataFrame, threshold: int = 20) -> DataFrame:
    """HighDiscountFlag = 1 when the discount is at least ``threshold`` percent, else 0."""
    return df.withColumn(
        "HighDiscountFlag", F.when(F.col("DiscountPercent") >= threshold, 1).otherwise(0)
    )
