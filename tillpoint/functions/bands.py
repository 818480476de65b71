"""Band labels the reports group by; the first matching band wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, inclusive at both ends; every other age (NULL and under 18 too) is '60+'.
AGE_BANDS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 60, "46-60")]
AGE_OTHER = "60+"

# Shipping-cost bands: below 50, 50 to 100 inclusive, above 100.
SHIPPING_LOW, SHIPPING_MEDIUM, SHIPPING_HIGH = "Low Shipping Cost", "Medium Shipping Cost", "High Shipping Cost"

# Discount bands shared by two reports, with different edge rules.
DISCOUNT_BAND_LABELS = ["0-10%", "10-20%", "20-30%", "30-40%"]
DISCOUNT_BAND_EDGES = [0, 10, 20, 30, 40]
DISCOUNT_TOP = "40%+"


def age_band(age: Column) -> Column:
    expr = None
    for low, high, label in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_OTHER)


def shipping_band(cost: Column) -> Column:
    return (
        F.when(cost < 50, SHIPPING_LOW)
        .when(cost.between(50, 100), SHIPPING_MEDIUM)
        .otherwise(SHIPPING_HIGH)
    )


def discount_range_upper_closed(discount: Column) -> Column:
    """0 <= d <= 10, then (10, 20], (20, 30], (30, 40]; the rest is '40%+'."""
    expr = None
    for label, low, high in zip(DISCOUNT_BAND_LABELS, DISCOUNT_BAND_EDGES, DISCOUNT_BAND_EDGES[1:]):
        cond = discount.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DISCOUNT_TOP)


def discount_tier_lower_closed(discount: Column) -> Column:
    """d < 10 (negatives too), then [10, 20), [20, 30), [30, 40); 40 and up or NULL is '40%+'."""
    expr = None
    for label, high in zip(DISCOUNT_BAND_LABELS, DISCOUNT_BAND_EDGES[1:]):
        cond = discount < high
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DISCOUNT_TOP)


def discount_split(discount: Column, with_label: str, without_label: str) -> Column:
    """``with_label`` for a positive discount; zero, negative and NULL go to ``without_label``."""
    return F.when(discount > 0, with_label).otherwise(without_label)
