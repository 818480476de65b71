"""Column expressions shared by the cleaning jobs and the reports."""

from tillpoint.functions.bands import (
    age_band,
    discount_range_upper_closed,
    discount_tier_lower_closed,
    discount_split,
    shipping_band,
)
from tillpoint.functions.dates import parse_transaction_date
from tillpoint.functions.numeric import (
    cents_mean_half_up,
    exact_mean_double,
    percent_half_up,
    safe_corr,
    safe_slope,
)
from tillpoint.functions.text import parse_boolean_text

__all__ = [
    "age_band",
    "discount_range_upper_closed",
    "discount_tier_lower_closed",
    "discount_split",
    "shipping_band",
    "parse_transaction_date",
    "cents_mean_half_up",
    "exact_mean_double",
    "percent_half_up",
    "safe_corr",
    "safe_slope",
    "parse_boolean_text",
]
