"""Every plain report on one small table, with values worked out by hand."""

import pytest

from helpers import raw_rows
from tillpoint.plans import pipeline

# Four sales; what a row doesn't name is as in helpers.BASE.
SALES = [
    {},
    {
        "CustomerID": 2, "TransactionDate": "2023-01-11", "TransactionAmount": 13, "PaymentMethod": None, "Quantity": 4, "DiscountPercent": 15,
        "StoreType": "In-Store", "CustomerAge": None, "CustomerGender": None, "LoyaltyPoints": None, "ProductName": "Q", "Region": "East",
        "Returned": "Yes", "FeedbackScore": None, "ShippingCost": 60, "DeliveryTimeDays": 5,
    },
    {"CustomerID": 2, "TransactionAmount": 12, "DiscountPercent": None, "ProductName": None, "FeedbackScore": 5, "ShippingCost": None, "DeliveryTimeDays": None},
    {"CustomerID": None, "TransactionAmount": 11, "PaymentMethod": "Card", "DiscountPercent": 25, "Region": "East", "FeedbackScore": 4, "ShippingCost": 150},
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return pipeline.clean_sales(raw_rows(spark, SALES)).table.cache()


def test_missing_categories_are_unknown(cleaned):
    rows = cleaned.orderBy("TransactionAmount").collect()
    assert [r.PaymentMethod for r in rows] == ["Cash", "Card", "Cash", "Unknown"]
    assert [r.ProductName for r in rows] == ["P", "P", "Unknown", "Q"]
    assert [r.CustomerGender for r in rows] == ["Male", "Male", "Male", "Unknown"]
