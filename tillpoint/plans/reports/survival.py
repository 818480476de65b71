"""How long customers keep buying, counting those who haven't left yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.plans.reports.customers import DEFAULT_CHURN_AS_OF


def churn_survival(df: DataFrame, as_of: dt.date = DEFAULT_CHURN_AS_OF, months: int = 6) -> DataFrame:
    """Survival curves (Kaplan-Meier) per customer segment, by months from first to last purchase.

    A customer whose last purchase before ``as_of`` is over ``months`` months old has churned
    after that lifetime; the others are censored: they have lived at least as long.
    """
    number = lambda day: F.year(day) * 12 + F.month(day)
    dated = df.where(F.col("CustomerID").isNotNull() & (F.col("TransactionDate") < F.lit(as_of)))
    lives = dated.groupBy("CustomerID").agg(
        F.max("CustomerSegment").alias("CustomerSegment"), F.min("TransactionDate").alias("first"), F.max("TransactionDate").alias("last")
    )
    churned = F.col("last") < F.add_months(F.lit(as_of), -months)
    counts = lives.groupBy("CustomerSegment", (number("last") - number("first")).alias("Month")).agg(
        F.count_if(churned).alias("Churned"), F.count_if(~churned).alias("Censored")
    )
    # From here on a segment has one row per month of lifetime.
    later = Window.partitionBy("CustomerSegment").orderBy(F.desc("Month"))
    until = Window.partitionBy("CustomerSegment").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("At_Risk", F.sum(F.col("Churned") + F.col("Censored")).over(later))
    survival = F.product(1 - F.col("Churned") / F.col("At_Risk")).over(until)
    return counts.withColumn("Survival", survival).select("CustomerSegment", "Month", "At_Risk", "Churned", "Censored", "Survival")


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

CHURN_SURVIVAL_SQL = """
SELECT CustomerSegment, Month, At_Risk, Churned, Censored,
  product(1 - Churned / At_Risk) OVER (PARTITION BY CustomerSegment ORDER BY Month) AS Survival
FROM (SELECT CustomerSegment, Month, CAST(sum(n) OVER (PARTITION BY CustomerSegment ORDER BY Month DESC) AS BIGINT) AS At_Risk, Churned, n - Churned AS Censored
  FROM (SELECT CustomerSegment, CAST(date_diff('month', first, last) AS INTEGER) AS Month, count(*) AS n, count(*) FILTER (WHERE last < DATE '2024-07-01') AS Churned
    FROM (SELECT CustomerID, any_value(CustomerSegment) AS CustomerSegment, min(TransactionDate) AS first, max(TransactionDate) AS last
      FROM clean_sales WHERE CustomerID IS NOT NULL AND TransactionDate < DATE '2025-01-01' GROUP BY CustomerID)
    GROUP BY 1, 2))"""
