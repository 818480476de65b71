"""Headline figures: totals, most used categories, trends and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.bands import age_band, discount_split, shipping_band
from tillpoint.functions.numeric import cents_mean_half_up, percent_half_up
from tillpoint.plans.reports.common import (
    AMOUNT,
    sql_money_mean,
    sql_revenue,
    asc_nulls_last,
    desc_nulls_last,
    grouped,
    money_mean,
    orders,
    revenue,
    rows,
)


def sales_kpis(df: DataFrame) -> DataFrame:
    """Total revenue, transactions with an ID, order value (revenue per transaction) and mean discount."""
    totals = df.agg(
        F.sum(AMOUNT).alias("_revenue"),
        orders().alias("Total_cleaned_sales_data"),
        F.sum("DiscountPercent").alias("_discount"),
        F.count("DiscountPercent").alias("_discounted"),
    )
    return totals.select(
        F.col("_revenue").cast("decimal(20,2)").alias("Total_Revenue"),
        "Total_cleaned_sales_data",
        cents_mean_half_up(F.col("_revenue"), F.col("Total_cleaned_sales_data")).alias("Avg_Order_Value"),
        cents_mean_half_up(F.col("_discount"), F.col("_discounted")).alias("Avg_Discount_Applied"),
    )


def _most_frequent(df: DataFrame, column: str, count_name: str) -> DataFrame:
    return grouped(df, column, {count_name: rows()}, order=[desc_nulls_last(count_name)], limit=1)


def top_payment_method(df: DataFrame) -> DataFrame:
    """The payment method on the most rows; a tie goes to the smallest name."""
    return _most_frequent(df, "PaymentMethod", "Payment_Count")


def top_store_type(df: DataFrame) -> DataFrame:
    """The channel on the most rows; a tie goes to the smallest name."""
    return _most_frequent(df, "StoreType", "Store_Count")


def top_cities(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most revenue."""
    return grouped(df, "City", {"Total_Sales": revenue()}, order=[desc_nulls_last("Total_Sales")], limit=k)


def top_products(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units sold."""
    return grouped(
        df, "ProductName", {"Total_Units_Sold": F.sum("Quantity")}, order=[desc_nulls_last("Total_Units_Sold")], limit=k
    )


def daily_sales(df: DataFrame) -> DataFrame:
    """Revenue per calendar day, oldest first; undated rows form the last row."""
    return grouped(df, "TransactionDate", {"Daily_Sales": revenue()}, order=[asc_nulls_last("TransactionDate")])


def return_rate(df: DataFrame) -> DataFrame:
    """Returned rows, all rows and the returned share in percent."""
    counts = df.agg(
        F.count_if(F.col("ReturnFlag") == 1).alias("Total_Returns"),
        F.count(F.lit(1)).alias("Total_Orders"),
    )
    return counts.withColumn("Return_Percentage", percent_half_up(F.col("Total_Returns"), F.col("Total_Orders")))


def discount_impact(df: DataFrame) -> DataFrame:
    """Revenue with a positive discount against the rest."""
    label = discount_split(F.col("DiscountPercent"), "With Discount", "Without Discount")
    return grouped(df, label.alias("Discount_Category"), {"Total_Sales": revenue()})


def sales_by_gender(df: DataFrame) -> DataFrame:
    """Transactions and revenue per gender as recorded."""
    return grouped(df, "CustomerGender", {"Total_cleaned_sales_data": orders(), "Total_Sales": revenue()})


def sales_by_age_group(df: DataFrame, age_column: str = "CustomerAge") -> DataFrame:
    """Transactions and revenue per age band, sorted by band label."""
    out = grouped(
        df,
        age_band(F.col(age_column)).alias("Age_Group"),
        {"Total_cleaned_sales_data": orders(), "Total_Sales": revenue()},
    )
    return out.orderBy("Age_Group")


def sales_by_imputed_age_group(df: DataFrame) -> DataFrame:
    """Age bands from the imputed age, so rows without an age fall in the band of the fill value."""
    return sales_by_age_group(df, "ImputedCustomerAge")


def order_value_by_shipping_band(df: DataFrame) -> DataFrame:
    """Mean order value per shipping-cost band."""
    return grouped(
        df, shipping_band(F.col("ShippingCost")).alias("Shipping_Cost_Category"), {"Avg_Order_Value": money_mean()}
    )


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

SALES_KPIS_SQL = f"""
SELECT {sql_revenue()} AS Total_Revenue, count(TransactionID) AS Total_cleaned_sales_data,
  CAST(sign(sum(TransactionAmount)) * ((2 * abs(CAST(sum(TransactionAmount) * 100 AS HUGEINT)) + NULLIF(count(TransactionID), 0))
       // (2 * NULLIF(count(TransactionID), 0))) / 100 AS DECIMAL(20,2)) AS Avg_Order_Value,
  {sql_money_mean('DiscountPercent')} AS Avg_Discount_Applied
FROM clean_sales"""

TOP_PAYMENT_METHOD_SQL = """
SELECT PaymentMethod, count(*) AS Payment_Count FROM clean_sales GROUP BY PaymentMethod
ORDER BY Payment_Count DESC, PaymentMethod ASC NULLS LAST LIMIT 1"""

TOP_STORE_TYPE_SQL = """
SELECT StoreType, count(*) AS Store_Count FROM clean_sales GROUP BY StoreType
ORDER BY Store_Count DESC, StoreType ASC NULLS LAST LIMIT 1"""

TOP_CITIES_SQL = f"""
SELECT City, {sql_revenue()} AS Total_Sales FROM clean_sales GROUP BY City
ORDER BY Total_Sales DESC NULLS LAST, City ASC NULLS LAST LIMIT 5"""

TOP_PRODUCTS_SQL = """
SELECT ProductName, CAST(sum(Quantity) AS BIGINT) AS Total_Units_Sold FROM clean_sales GROUP BY ProductName
ORDER BY Total_Units_Sold DESC NULLS LAST, ProductName ASC NULLS LAST LIMIT 5"""

DAILY_SALES_SQL = f"""
SELECT TransactionDate, {sql_revenue()} AS Daily_Sales FROM clean_sales GROUP BY TransactionDate
ORDER BY TransactionDate ASC NULLS LAST"""

RETURN_RATE_SQL = """
SELECT count(*) FILTER (WHERE ReturnFlag = 1) AS Total_Returns, count(*) AS Total_Orders,
  CAST(((2 * 10000 * count(*) FILTER (WHERE ReturnFlag = 1) + NULLIF(count(*), 0)) // (2 * NULLIF(count(*), 0))) / 100
       AS DECIMAL(20,2)) AS Return_Percentage
FROM clean_sales"""

DISCOUNT_IMPACT_SQL = f"""
SELECT CASE WHEN DiscountPercent > 0 THEN 'With Discount' ELSE 'Without Discount' END AS Discount_Category,
  {sql_revenue()} AS Total_Sales
FROM clean_sales GROUP BY 1"""

SALES_BY_GENDER_SQL = f"""
SELECT CustomerGender, count(TransactionID) AS Total_cleaned_sales_data, {sql_revenue()} AS Total_Sales
FROM clean_sales GROUP BY CustomerGender"""

_AGE_BAND_SQL = """CASE WHEN {c} BETWEEN 18 AND 25 THEN '18-25' WHEN {c} BETWEEN 26 AND 35 THEN '26-35'
  WHEN {c} BETWEEN 36 AND 45 THEN '36-45' WHEN {c} BETWEEN 46 AND 60 THEN '46-60' ELSE '60+' END"""

SALES_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_BAND_SQL.format(c='CustomerAge')} AS Age_Group, count(TransactionID) AS Total_cleaned_sales_data,
  {sql_revenue()} AS Total_Sales
FROM clean_sales GROUP BY 1 ORDER BY 1"""

SALES_BY_IMPUTED_AGE_GROUP_SQL = f"""
SELECT {_AGE_BAND_SQL.format(c='ImputedCustomerAge')} AS Age_Group, count(TransactionID) AS Total_cleaned_sales_data,
  {sql_revenue()} AS Total_Sales
FROM clean_sales GROUP BY 1 ORDER BY 1"""

_SHIPPING_BAND_SQL = """CASE WHEN ShippingCost < 50 THEN 'Low Shipping Cost'
  WHEN ShippingCost BETWEEN 50 AND 100 THEN 'Medium Shipping Cost' ELSE 'High Shipping Cost' END"""

ORDER_VALUE_BY_SHIPPING_BAND_SQL = f"""
SELECT {_SHIPPING_BAND_SQL} AS Shipping_Cost_Category, {sql_money_mean('TransactionAmount')} AS Avg_Order_Value
FROM clean_sales GROUP BY 1"""
