"""Trends over calendar time: monthly sales and customer retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.plans.reports.common import asc_nulls_last, money_mean, orders, revenue, sql_money_mean, sql_revenue


def monthly_sales(df: DataFrame) -> DataFrame:
    """Revenue, transactions, mean order value and active known customers per calendar month.

    Undated rows form one row with a NULL month, listed last.
    """
    month = F.trunc("TransactionDate", "month").alias("Month")
    return (
        df.groupBy(month)
        .agg(
            revenue().alias("Total_Revenue"),
            orders().alias("Total_Orders"),
            money_mean().alias("Avg_Order_Value"),
            F.count_distinct("CustomerID").alias("Active_Customers"),
        )
        .orderBy(asc_nulls_last("Month"))
    )


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each monthly cohort of new known customers still buying k months later.

    A customer's cohort is the month of their first dated purchase.  For
    every cohort and month offset with activity, ``Active_Customers`` counts
    the cohort's customers with a dated purchase that month and
    ``Retention`` divides it by the cohort size.  Both sides are one
    aggregate per customer (and month), so a very active customer adds no
    skew.
    """
    dated = df.filter(F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull())
    activity = dated.select("CustomerID", F.trunc("TransactionDate", "month").alias("_month")).distinct()
    cohorts = activity.groupBy("CustomerID").agg(F.min("_month").alias("Cohort_Month"))
    sizes = cohorts.groupBy("Cohort_Month").agg(F.count(F.lit(1)).alias("Cohort_Size"))
    offsets = activity.join(cohorts, "CustomerID").select(
        "Cohort_Month", F.months_between("_month", "Cohort_Month").cast("int").alias("Month_Offset")
    )
    active = offsets.groupBy("Cohort_Month", "Month_Offset").agg(F.count(F.lit(1)).alias("Active_Customers"))
    return (
        active.join(sizes, "Cohort_Month")
        .select(
            "Cohort_Month",
            "Month_Offset",
            "Cohort_Size",
            "Active_Customers",
            (F.col("Active_Customers") / F.col("Cohort_Size")).alias("Retention"),
        )
        .orderBy("Cohort_Month", "Month_Offset")
    )


def revenue_restatement(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Per month, revenue and transactions of two cleaned tables and the change between them.

    Rows without a date share one row with a NULL month.
    """
    both = reported.select("TransactionDate", "TransactionAmount", F.lit(False).alias("now")).unionByName(
        current.select("TransactionDate", "TransactionAmount", F.lit(True).alias("now"))
    )

    def total(now: bool):
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col("TransactionAmount"))), F.lit(0)).cast("decimal(20,2)")

    return both.groupBy(F.trunc("TransactionDate", "month").alias("Month")).agg(
        total(False).alias("Reported_Revenue"),
        total(True).alias("Current_Revenue"),
        (total(True) - total(False)).cast("decimal(20,2)").alias("Revenue_Change"),
        F.count_if(~F.col("now")).alias("Reported_Transactions"),
        F.count_if("now").alias("Current_Transactions"),
    )


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS Month, {sql_revenue()} AS Total_Revenue,
  count(TransactionID) AS Total_Orders, {sql_money_mean('TransactionAmount')} AS Avg_Order_Value,
  count(DISTINCT CustomerID) AS Active_Customers
FROM clean_sales GROUP BY 1 ORDER BY 1 NULLS LAST"""

CUSTOMER_COHORT_RETENTION_SQL = """
SELECT c.Cohort_Month, CAST(datediff('month', c.Cohort_Month, a.m) AS INTEGER) AS Month_Offset,
  max(s.n) AS Cohort_Size, count(*) AS Active_Customers, count(*) / max(s.n) AS Retention
FROM (SELECT DISTINCT CustomerID, CAST(date_trunc('month', TransactionDate) AS DATE) AS m FROM clean_sales
      WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL) a
JOIN (SELECT CustomerID, min(CAST(date_trunc('month', TransactionDate) AS DATE)) AS Cohort_Month FROM clean_sales
      WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL GROUP BY 1) c ON a.CustomerID = c.CustomerID
JOIN (SELECT Cohort_Month, count(*) AS n FROM (
        SELECT CustomerID, min(CAST(date_trunc('month', TransactionDate) AS DATE)) AS Cohort_Month FROM clean_sales
        WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL GROUP BY 1) GROUP BY 1) s
  ON s.Cohort_Month = c.Cohort_Month
GROUP BY 1, 2 ORDER BY 1, 2"""
