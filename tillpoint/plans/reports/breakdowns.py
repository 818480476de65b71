"""Breakdowns of revenue, units and counts by product, customer, place and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.plans.reports.common import (
    asc_nulls_last,
    desc_nulls_last,
    grouped,
    plain_mean,
    revenue,
    rows,
    sql_plain_mean,
    sql_revenue,
)


def revenue_by_product(df: DataFrame) -> DataFrame:
    return grouped(df, "ProductName", {"TotalRevenue": revenue()}, order=[desc_nulls_last("TotalRevenue")])


def quantity_by_product(df: DataFrame) -> DataFrame:
    return grouped(df, "ProductName", {"TotalQuantity": F.sum("Quantity")}, order=[desc_nulls_last("TotalQuantity")])


def discount_by_product(df: DataFrame) -> DataFrame:
    """Unrounded mean discount per product, negative discounts included."""
    return grouped(df, "ProductName", {"AvgDiscount": plain_mean("DiscountPercent")}, order=[desc_nulls_last("AvgDiscount")])


def customer_demographics(df: DataFrame) -> DataFrame:
    """Rows (not distinct customers) per age and gender."""
    out = grouped(df, ["CustomerAge", "CustomerGender"], {"CustomerCount": rows()})
    return out.orderBy(asc_nulls_last("CustomerAge"), asc_nulls_last("CustomerGender"))


def loyalty_distribution(df: DataFrame) -> DataFrame:
    """Rows per loyalty-point value."""
    return grouped(df, "LoyaltyPoints", {"CustomerCount": rows()}).orderBy(asc_nulls_last("LoyaltyPoints"))


def purchase_behavior(df: DataFrame) -> DataFrame:
    """Rows and unrounded mean amount per customer; anonymous sales form one group."""
    return grouped(
        df,
        "CustomerID",
        {"PurchaseFrequency": rows(), "AvgSpend": plain_mean("TransactionAmount")},
        order=[desc_nulls_last("PurchaseFrequency"), desc_nulls_last("AvgSpend")],
    )


def revenue_by_region(df: DataFrame) -> DataFrame:
    return grouped(df, "Region", {"TotalRevenue": revenue()}, order=[desc_nulls_last("TotalRevenue")])


def revenue_by_region_product(df: DataFrame) -> DataFrame:
    out = grouped(df, ["Region", "ProductName"], {"TotalRevenue": revenue()})
    return out.orderBy(asc_nulls_last("Region"), desc_nulls_last("TotalRevenue"), asc_nulls_last("ProductName"))


def revenue_by_store_type(df: DataFrame) -> DataFrame:
    return grouped(df, "StoreType", {"TotalRevenue": revenue()})


def revenue_by_city(df: DataFrame) -> DataFrame:
    return grouped(df, "City", {"TotalRevenue": revenue()}, order=[desc_nulls_last("TotalRevenue")])


def revenue_by_payment_method(df: DataFrame) -> DataFrame:
    return grouped(df, "PaymentMethod", {"TotalRevenue": revenue()}, order=[desc_nulls_last("TotalRevenue")])


def revenue_by_region_store_product(df: DataFrame) -> DataFrame:
    """Revenue per region, channel and product, without subtotals."""
    out = grouped(df, ["Region", "StoreType", "ProductName"], {"TotalRevenue": revenue()})
    return out.orderBy(
        asc_nulls_last("Region"),
        asc_nulls_last("StoreType"),
        desc_nulls_last("TotalRevenue"),
        asc_nulls_last("ProductName"),
    )


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

def _revenue_by(keys: str, order: str) -> str:
    return f"SELECT {keys}, {sql_revenue()} AS TotalRevenue FROM clean_sales GROUP BY {keys} ORDER BY {order}"


REVENUE_BY_PRODUCT_SQL = _revenue_by("ProductName", "TotalRevenue DESC NULLS LAST")
REVENUE_BY_REGION_SQL = _revenue_by("Region", "TotalRevenue DESC NULLS LAST")
REVENUE_BY_CITY_SQL = _revenue_by("City", "TotalRevenue DESC NULLS LAST")
REVENUE_BY_PAYMENT_METHOD_SQL = _revenue_by("PaymentMethod", "TotalRevenue DESC NULLS LAST")
REVENUE_BY_STORE_TYPE_SQL = _revenue_by("StoreType", "StoreType")
REVENUE_BY_REGION_PRODUCT_SQL = _revenue_by("Region, ProductName", "Region NULLS LAST, TotalRevenue DESC NULLS LAST")
REVENUE_BY_REGION_STORE_PRODUCT_SQL = _revenue_by(
    "Region, StoreType, ProductName", "Region NULLS LAST, StoreType NULLS LAST, TotalRevenue DESC NULLS LAST"
)

QUANTITY_BY_PRODUCT_SQL = """
SELECT ProductName, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity FROM clean_sales GROUP BY ProductName
ORDER BY TotalQuantity DESC NULLS LAST"""

DISCOUNT_BY_PRODUCT_SQL = f"""
SELECT ProductName, {sql_plain_mean('DiscountPercent')} AS AvgDiscount FROM clean_sales GROUP BY ProductName
ORDER BY AvgDiscount DESC NULLS LAST"""

CUSTOMER_DEMOGRAPHICS_SQL = """
SELECT CustomerAge, CustomerGender, count(*) AS CustomerCount FROM clean_sales GROUP BY CustomerAge, CustomerGender
ORDER BY CustomerAge NULLS LAST, CustomerGender NULLS LAST"""

LOYALTY_DISTRIBUTION_SQL = """
SELECT LoyaltyPoints, count(*) AS CustomerCount FROM clean_sales GROUP BY LoyaltyPoints ORDER BY LoyaltyPoints"""

PURCHASE_BEHAVIOR_SQL = f"""
SELECT CustomerID, count(*) AS PurchaseFrequency, {sql_plain_mean('TransactionAmount')} AS AvgSpend
FROM clean_sales GROUP BY CustomerID ORDER BY PurchaseFrequency DESC, AvgSpend DESC NULLS LAST"""
