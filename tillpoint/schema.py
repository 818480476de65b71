"""Column layouts of the raw, typed and cleaned sales tables.

The raw snapshot has 19 columns as a till export delivers them.  Typing
turns it into a 20-column working table (``Returned`` becomes
``ReturnFlag``, ``ImputedCustomerAge`` is added) and the cleaning job
widens that to the 25 columns every report reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("TransactionDate", T.StringType()),
        T.StructField("TransactionAmount", T.DecimalType(18, 6)),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("DiscountPercent", T.DecimalType(18, 6)),
        T.StructField("City", T.StringType()),
        T.StructField("StoreType", T.StringType()),
        T.StructField("CustomerAge", T.DoubleType()),
        T.StructField("CustomerGender", T.StringType()),
        T.StructField("LoyaltyPoints", T.IntegerType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Returned", T.StringType()),
        T.StructField("FeedbackScore", T.IntegerType()),
        T.StructField("ShippingCost", T.DecimalType(18, 6)),
        T.StructField("DeliveryTimeDays", T.IntegerType()),
        T.StructField("IsPromotional", T.BooleanType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Typed working table, in table order.
TYPED_COLUMNS = [
    "TransactionID",
    "CustomerID",
    "TransactionDate",
    "TransactionAmount",
    "PaymentMethod",
    "Quantity",
    "DiscountPercent",
    "City",
    "StoreType",
    "CustomerAge",
    "ImputedCustomerAge",
    "CustomerGender",
    "LoyaltyPoints",
    "ProductName",
    "Region",
    "ReturnFlag",
    "FeedbackScore",
    "ShippingCost",
    "DeliveryTimeDays",
    "IsPromotional",
]

FEATURE_COLUMNS = [
    "NetRevenue",
    "HighValueOrder",
    "CustomerSegment",
    "CustomerLifetimeValue",
    "HighDiscountFlag",
]

CLEAN_COLUMNS = TYPED_COLUMNS + FEATURE_COLUMNS

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TOTAL = T.DecimalType(20, 2)

# Categorical columns whose missing values become a placeholder label.
CATEGORY_COLUMNS = ["PaymentMethod", "City", "StoreType", "CustomerGender", "ProductName"]
UNKNOWN = "Unknown"

# Columns whose missing values the cleaning job sets to zero at the end.
ZERO_FILL_COLUMNS = ["LoyaltyPoints", "FeedbackScore", "ShippingCost", "DeliveryTimeDays"]

FEED_KEY_COLUMNS = ["file_name", "line_no", "arrived_at"]
