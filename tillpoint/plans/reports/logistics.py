"""Shipping, delivery and customer-rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.bands import shipping_band
from tillpoint.functions.numeric import cents_mean_half_up, safe_corr
from tillpoint.plans.reports.common import (
    asc_nulls_last,
    desc_nulls_last,
    grouped,
    money_mean,
    orders,
    plain_mean,
    rows,
    sql_money_mean,
    sql_plain_mean,
)


def avg_shipping_cost(df: DataFrame) -> DataFrame:
    """Mean shipping cost over all rows; missing costs were set to 0 by cleaning."""
    return df.agg(plain_mean("ShippingCost").alias("AvgShippingCost"))


def avg_delivery_time(df: DataFrame) -> DataFrame:
    """Mean delivery days over all rows; in-store sales and missing values carry 0."""
    return df.agg(plain_mean("DeliveryTimeDays").alias("AvgDeliveryTime"))


def feedback_by_delivery_time(df: DataFrame) -> DataFrame:
    out = grouped(df, "DeliveryTimeDays", {"AvgFeedbackScore": plain_mean("FeedbackScore")})
    return out.orderBy(asc_nulls_last("DeliveryTimeDays"))


def feedback_distribution(df: DataFrame) -> DataFrame:
    return grouped(df, "FeedbackScore", {"Count": rows()}).orderBy(asc_nulls_last("FeedbackScore"))


def orders_by_shipping_band(df: DataFrame) -> DataFrame:
    """Transactions and mean order value per shipping-cost band."""
    return grouped(
        df,
        shipping_band(F.col("ShippingCost")).alias("Shipping_Cost_Category"),
        {"Total_Orders": orders(), "Avg_Order_Value": money_mean()},
    )


def slowest_regions(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` regions with the longest mean delivery, with their mean rating."""
    return grouped(
        df,
        "Region",
        {
            "Avg_Delivery_Days": plain_mean("DeliveryTimeDays"),
            "Avg_Feedback_Score": cents_mean_half_up(F.sum("FeedbackScore"), F.count("FeedbackScore")),
        },
        order=[desc_nulls_last("Avg_Delivery_Days")],
        limit=k,
    )


def feedback_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of rating with shipping cost and with delivery days."""
    return df.agg(
        safe_corr(F.col("ShippingCost"), F.col("FeedbackScore")).alias("ShippingCostFeedbackCorrelation"),
        safe_corr(F.col("DeliveryTimeDays"), F.col("FeedbackScore")).alias("DeliveryTimeFeedbackCorrelation"),
    )


def shipping_feedback_correlation(df: DataFrame) -> DataFrame:
    """Correlation of shipping cost with rating over rows where both are known."""
    known = df.filter(F.col("ShippingCost").isNotNull() & F.col("FeedbackScore").isNotNull())
    return known.agg(safe_corr(F.col("ShippingCost"), F.col("FeedbackScore")).alias("ShippingCostFeedbackCorrelation"))


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

AVG_SHIPPING_COST_SQL = f"SELECT {sql_plain_mean('ShippingCost')} AS AvgShippingCost FROM clean_sales"
AVG_DELIVERY_TIME_SQL = f"SELECT {sql_plain_mean('DeliveryTimeDays')} AS AvgDeliveryTime FROM clean_sales"

FEEDBACK_BY_DELIVERY_TIME_SQL = f"""
SELECT DeliveryTimeDays, {sql_plain_mean('FeedbackScore')} AS AvgFeedbackScore FROM clean_sales
GROUP BY DeliveryTimeDays ORDER BY DeliveryTimeDays NULLS LAST"""

FEEDBACK_DISTRIBUTION_SQL = """
SELECT FeedbackScore, count(*) AS Count FROM clean_sales GROUP BY FeedbackScore ORDER BY FeedbackScore NULLS LAST"""

ORDERS_BY_SHIPPING_BAND_SQL = f"""
SELECT CASE WHEN ShippingCost < 50 THEN 'Low Shipping Cost'
  WHEN ShippingCost BETWEEN 50 AND 100 THEN 'Medium Shipping Cost' ELSE 'High Shipping Cost' END AS Shipping_Cost_Category,
  count(TransactionID) AS Total_Orders, {sql_money_mean('TransactionAmount')} AS Avg_Order_Value
FROM clean_sales GROUP BY 1"""

SLOWEST_REGIONS_SQL = f"""
SELECT Region, {sql_plain_mean('DeliveryTimeDays')} AS Avg_Delivery_Days,
  {sql_money_mean('FeedbackScore')} AS Avg_Feedback_Score
FROM clean_sales GROUP BY Region ORDER BY Avg_Delivery_Days DESC NULLS LAST, Region NULLS LAST LIMIT 10"""

FEEDBACK_CORRELATIONS_SQL = """
SELECT CASE WHEN count(*) >= 2 THEN NULLIF(corr(CAST(ShippingCost AS DOUBLE), CAST(FeedbackScore AS DOUBLE)), 'NaN'::DOUBLE) END
         AS ShippingCostFeedbackCorrelation,
       CASE WHEN count(*) >= 2 THEN NULLIF(corr(CAST(DeliveryTimeDays AS DOUBLE), CAST(FeedbackScore AS DOUBLE)), 'NaN'::DOUBLE) END
         AS DeliveryTimeFeedbackCorrelation
FROM clean_sales"""

SHIPPING_FEEDBACK_CORRELATION_SQL = """
SELECT CASE WHEN count(*) >= 2 THEN NULLIF(corr(CAST(ShippingCost AS DOUBLE), CAST(FeedbackScore AS DOUBLE)), 'NaN'::DOUBLE) END
         AS ShippingCostFeedbackCorrelation
FROM clean_sales WHERE ShippingCost IS NOT NULL AND FeedbackScore IS NOT NULL"""
