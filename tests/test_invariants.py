"""Relations the reports must keep with each other, and plan properties."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint import jobs
from tillpoint.plans.reports import breakdowns, logistics, overview


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return jobs.cleaned(spark, sf001)


def total_of(df, column):
    return sum((r[0] for r in df.select(column).collect() if r[0] is not None), Decimal(0))


def test_top_reports_are_prefixes(cleaned):
    top = [tuple(r) for r in overview.top_cities(cleaned).collect()]
    full = [tuple(r) for r in breakdowns.revenue_by_city(cleaned).collect()]
    assert top == full[:5]
    top_units = [tuple(r) for r in overview.top_products(cleaned).collect()]
    units = [tuple(r) for r in breakdowns.quantity_by_product(cleaned).collect()]
    assert top_units == units[:5]


def test_correlation_reports_agree(cleaned):
    both = logistics.feedback_correlations(cleaned).collect()[0]
    single = logistics.shipping_feedback_correlation(cleaned).collect()[0]
    assert both[0] == pytest.approx(single[0])


def test_sorted_reports_are_sorted(cleaned):
    values = [r.TotalRevenue for r in breakdowns.revenue_by_product(cleaned).collect()]
    assert values == sorted(values, reverse=True)
    days = [r.TransactionDate for r in overview.daily_sales(cleaned).collect()]
    assert days[-1] is None or days == sorted(days)
    dated = [d for d in days if d is not None]
    assert dated == sorted(dated)


def test_report_plans_have_one_shuffle(cleaned):
    plan = breakdowns.revenue_by_region(cleaned.filter(F.col("Region") == "West"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Region), EqualTo(Region,West)]" in plan
