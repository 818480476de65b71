"""Bursts of returns and deep discounts, which totals over years hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schema import TOTAL


def return_bursts(df: DataFrame, gap_days: int = 30, returns: int = 5, discount: int = 50, discount_orders: int = 3) -> DataFrame:
    """Bursts of one customer's returned and deep-discount rows, each at most ``gap_days`` after the one before,
    with more than ``returns`` returns or more than ``discount_orders`` orders above ``discount`` percent.

    Rows are added up per customer and day before they are joined into sessions, so
    a house account brings no more rows than there are days.
    """
    returned, deep = F.col("ReturnFlag") == 1, F.coalesce(F.col("DiscountPercent") > discount, F.lit(False))
    marked = df.where(F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull() & (returned | deep))
    days = marked.groupBy("CustomerID", "TransactionDate").agg(
        F.count_if(returned).alias("returns"), F.count_if(deep).alias("deep"), F.sum(F.when(returned, F.col("NetRevenue"))).alias("refunded")
    )
    # Dates stand for midnight; the twelve hours more let a row on the last day join, however clocks change.
    session = F.session_window(F.col("TransactionDate").cast("timestamp"), f"{24 * gap_days + 12} hours")
    bursts = days.groupBy("CustomerID", session).agg(
        F.min("TransactionDate").alias("Burst_Start"),
        F.max("TransactionDate").alias("Burst_End"),
        F.sum("returns").alias("Total_Returns"),
        F.sum("deep").alias("High_Discount_Orders"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast(TOTAL).alias("Refunded_Revenue"),
    )
    return bursts.drop("session_window").where((F.col("Total_Returns") > returns) | (F.col("High_Discount_Orders") > discount_orders))


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

RETURN_BURSTS_SQL = """
SELECT CustomerID, min(TransactionDate) AS Burst_Start, max(TransactionDate) AS Burst_End,
  count(*) FILTER (WHERE ReturnFlag = 1) AS Total_Returns,
  count(*) FILTER (WHERE DiscountPercent > 50) AS High_Discount_Orders,
  CAST(COALESCE(sum(NetRevenue) FILTER (WHERE ReturnFlag = 1), 0) AS DECIMAL(20,2)) AS Refunded_Revenue
FROM (SELECT *, sum(opens) OVER (PARTITION BY CustomerID ORDER BY TransactionDate, n) AS burst
  FROM (SELECT *, row_number() OVER w AS n,
      CASE WHEN TransactionDate - lag(TransactionDate) OVER w <= 30 THEN 0 ELSE 1 END AS opens
    FROM clean_sales WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL AND (ReturnFlag = 1 OR DiscountPercent > 50)
    WINDOW w AS (PARTITION BY CustomerID ORDER BY TransactionDate, TransactionID)))
GROUP BY CustomerID, burst
HAVING Total_Returns > 5 OR High_Discount_Orders > 3"""
