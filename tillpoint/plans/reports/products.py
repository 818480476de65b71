"""Product reports: co-purchases, slow movers and product profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.numeric import percent_half_up
from tillpoint.operators.baskets import association_rules, pair_line_counts
from tillpoint.plans.reports.common import (
    asc_nulls_last,
    desc_nulls_last,
    orders,
    plain_mean,
    revenue,
    rows,
    sql_plain_mean,
    sql_revenue,
)


def product_pairs(df: DataFrame, basket: str = "TransactionID", k: int = 10) -> DataFrame:
    """The ``k`` most frequent ordered pairs of different products in one basket.

    Frequency counts row pairs, so a basket holding A, A, B gives (A, B, 2)
    and (B, A, 2).  On the cleaned table, where no transaction ID repeats,
    the result is empty; pass the typed table for multi-line baskets.
    """
    pairs = pair_line_counts(df, basket)
    return pairs.orderBy(desc_nulls_last("Frequency"), asc_nulls_last("Product_A"), asc_nulls_last("Product_B")).limit(k)


def basket_association_rules(df: DataFrame, basket: str = "TransactionID") -> DataFrame:
    return association_rules(df, basket)


def slow_moving_products(df: DataFrame, k: int = 10, baseline: str = "row") -> DataFrame:
    """The ``k`` products with the fewest units among those below a baseline.

    ``baseline='row'`` compares a product's total with the mean Quantity of
    one row; ``'group'`` with the mean product total.  The test
    ``total < sum / n`` is done as ``total * n < sum``.
    """
    per_product = df.groupBy("ProductName").agg(
        F.sum("Quantity").alias("Total_Sold"), orders().alias("Total_Transactions")
    )
    if baseline == "row":
        stats = df.agg(F.sum("Quantity").alias("_s"), F.count("Quantity").alias("_n"))
    elif baseline == "group":
        stats = per_product.agg(F.sum("Total_Sold").alias("_s"), F.count("Total_Sold").alias("_n"))
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    below = F.col("Total_Sold").cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)") < F.col("_s").cast(
        "decimal(38,0)"
    )
    return (
        per_product.crossJoin(F.broadcast(stats))
        .filter(below)
        .select("ProductName", "Total_Sold", "Total_Transactions")
        .orderBy(asc_nulls_last("Total_Sold"), asc_nulls_last("ProductName"))
        .limit(k)
    )


def slow_moving_products_group_baseline(df: DataFrame, k: int = 10) -> DataFrame:
    return slow_moving_products(df, k, baseline="group")


def product_profile(df: DataFrame) -> DataFrame:
    """One row per product: revenue, net revenue, units, discount, transactions and returns."""
    profile = df.groupBy("ProductName").agg(
        revenue().alias("TotalRevenue"),
        revenue("NetRevenue").alias("TotalNetRevenue"),
        F.sum("Quantity").alias("TotalQuantity"),
        plain_mean("DiscountPercent").alias("AvgDiscount"),
        rows().alias("Transactions"),
        F.count_if(F.col("ReturnFlag") == 1).alias("Returns"),
    )
    return profile.withColumn("Return_Percentage", percent_half_up(F.col("Returns"), F.col("Transactions")))


# ---- Reference SQL (DuckDB) over the cleaning CTEs.

_PAIRS_SQL = """
SELECT a.ProductName AS Product_A, b.ProductName AS Product_B, count(*) AS Frequency
FROM {t} a JOIN {t} b ON a.TransactionID = b.TransactionID AND a.ProductName <> b.ProductName
GROUP BY 1, 2 ORDER BY Frequency DESC, Product_A, Product_B LIMIT 10"""

PRODUCT_PAIRS_SQL = _PAIRS_SQL.format(t="clean_sales")
PRODUCT_PAIRS_RAW_BASKETS_SQL = _PAIRS_SQL.format(t="type_sales")

BASKET_ASSOCIATION_RULES_SQL = """
SELECT a.ProductName AS Product_A, b.ProductName AS Product_B, count(*) AS Pair_Baskets,
  count(*) / max(n.baskets) AS Support,
  count(*) / max(pa.k) AS Confidence,
  (count(*) / max(pa.k)) / (max(pb.k) / max(n.baskets)) AS Lift
FROM (SELECT DISTINCT TransactionID, ProductName FROM type_sales WHERE TransactionID IS NOT NULL AND ProductName IS NOT NULL) a
JOIN (SELECT DISTINCT TransactionID, ProductName FROM type_sales WHERE TransactionID IS NOT NULL AND ProductName IS NOT NULL) b
  ON a.TransactionID = b.TransactionID AND a.ProductName <> b.ProductName
JOIN (SELECT ProductName, count(DISTINCT TransactionID) AS k FROM type_sales WHERE TransactionID IS NOT NULL GROUP BY 1) pa
  ON pa.ProductName = a.ProductName
JOIN (SELECT ProductName, count(DISTINCT TransactionID) AS k FROM type_sales WHERE TransactionID IS NOT NULL GROUP BY 1) pb
  ON pb.ProductName = b.ProductName,
  (SELECT count(DISTINCT TransactionID) AS baskets FROM type_sales) n
GROUP BY 1, 2"""

_SLOW_SQL = """
SELECT ProductName, Total_Sold, Total_Transactions FROM (
  SELECT ProductName, CAST(sum(Quantity) AS BIGINT) AS Total_Sold, count(TransactionID) AS Total_Transactions
  FROM clean_sales GROUP BY ProductName) p
WHERE CAST(Total_Sold AS HUGEINT) * ({n}) < ({s})
ORDER BY Total_Sold, ProductName LIMIT 10"""

SLOW_MOVING_PRODUCTS_SQL = _SLOW_SQL.format(
    n="SELECT count(Quantity) FROM clean_sales", s="SELECT sum(Quantity) FROM clean_sales"
)
SLOW_MOVING_PRODUCTS_GROUP_BASELINE_SQL = _SLOW_SQL.format(
    n="SELECT count(t) FROM (SELECT sum(Quantity) AS t FROM clean_sales GROUP BY ProductName)",
    s="SELECT sum(t) FROM (SELECT sum(Quantity) AS t FROM clean_sales GROUP BY ProductName)",
)

PRODUCT_PROFILE_SQL = f"""
SELECT ProductName, {sql_revenue()} AS TotalRevenue, {sql_revenue('NetRevenue')} AS TotalNetRevenue,
  CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, {sql_plain_mean('DiscountPercent')} AS AvgDiscount,
  count(*) AS Transactions, count(*) FILTER (WHERE ReturnFlag = 1) AS Returns,
  CAST(((2 * 10000 * count(*) FILTER (WHERE ReturnFlag = 1) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(20,2))
    AS Return_Percentage
FROM clean_sales GROUP BY ProductName"""
