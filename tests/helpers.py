"""Small raw tables built inside the tests."""

from __future__ import annotations

from decimal import Decimal

from tillpoint.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "TransactionID": None,
    "CustomerID": 1,
    "TransactionDate": "2023-01-01",
    "TransactionAmount": Decimal("10"),
    "PaymentMethod": "Cash",
    "Quantity": 1,
    "DiscountPercent": Decimal("0"),
    "City": "A",
    "StoreType": "Online",
    "CustomerAge": 30.0,
    "CustomerGender": "Male",
    "LoyaltyPoints": 100,
    "ProductName": "P",
    "Region": "West",
    "Returned": "No",
    "FeedbackScore": 3,
    "ShippingCost": Decimal("5"),
    "DeliveryTimeDays": 2,
    "IsPromotional": False,
}


def raw_rows(spark, rows: list[dict], auto_ids: bool = True):
    """A raw snapshot from partial rows; unnamed columns take BASE values and,
    unless given, each row gets its own TransactionID."""
    full = []
    for i, row in enumerate(rows):
        values = dict(BASE)
        if auto_ids:
            values["TransactionID"] = 1000 + i
        for key, value in row.items():
            values[key] = Decimal(str(value)) if key in ("TransactionAmount", "DiscountPercent", "ShippingCost") and value is not None else value
        full.append(tuple(values[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)
