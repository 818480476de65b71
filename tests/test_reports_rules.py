"""Hand-worked cases for the reports' bands, cuts and baselines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint.functions.bands import age_band, discount_range_upper_closed, discount_tier_lower_closed, shipping_band
from tillpoint.plans import pipeline
from tillpoint.plans.reports import customers, logistics, overview, products


def clean(spark, rows):
    return pipeline.clean_sales(raw_rows(spark, rows)).table


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in [17, 18, 25, 26, 60, 61, None]], "a int")
    assert [r[0] for r in df.select(age_band(df.a)).collect()] == ["60+", "18-25", "18-25", "26-35", "46-60", "60+", "60+"]
    cost = spark.createDataFrame([(Decimal(v),) for v in ["49.99", "50", "100", "100.01"]], "c decimal(10,2)")
    assert [r[0] for r in cost.select(shipping_band(cost.c)).collect()] == [
        "Low Shipping Cost", "Medium Shipping Cost", "Medium Shipping Cost", "High Shipping Cost"
    ]
    disc = spark.createDataFrame([(Decimal(v) if v is not None else None,) for v in ["10", "40", "-1", None]], "d decimal(5,2)")
    assert [r[0] for r in disc.select(discount_range_upper_closed(disc.d)).collect()] == ["0-10%", "30-40%", "40%+", "40%+"]
    assert [r[0] for r in disc.select(discount_tier_lower_closed(disc.d)).collect()] == ["10-20%", "40%+", "0-10%", "40%+"]


def test_missing_shipping_cost_is_low_band(spark):
    out = overview.order_value_by_shipping_band(clean(spark, [{"ShippingCost": None}])).collect()
    assert out[0].Shipping_Cost_Category == "Low Shipping Cost"


def test_top_five_percent_cut(spark):
    for customers_n, expected in [(19, 0), (20, 1), (50, 2)]:
        rows = [{"CustomerID": c, "TransactionAmount": 10 + c} for c in range(customers_n)]
        assert customers.top_customers(clean(spark, rows)).count() == expected


def test_top_customers_anonymous_group_competes(spark):
    # Amounts stay inside the outlier fences (q1 = 14.75, q3 = 24.25).
    rows = [{"CustomerID": c, "TransactionAmount": 10 + c} for c in range(20)] + [{"CustomerID": None, "TransactionAmount": 35}]
    out = customers.top_customers(clean(spark, rows)).collect()
    assert [r.CustomerID for r in out] == [None]


def test_churn_cutoff(spark):
    rows = [
        {"CustomerID": 1, "TransactionDate": "2001-02-27"},
        {"CustomerID": 2, "TransactionDate": "2001-02-28"},
        {"CustomerID": 3, "TransactionDate": None},
    ]
    out = customers.churned_customers(clean(spark, rows), as_of=dt.date(2001, 8, 31)).collect()
    assert [r.CustomerID for r in out] == [1]


def test_latest_discount(spark):
    rows = [
        {"CustomerID": 1, "TransactionDate": "2020-01-01", "DiscountPercent": 40},
        {"CustomerID": 1, "TransactionDate": "2020-03-01", "DiscountPercent": 5},
        {"CustomerID": 1, "TransactionDate": "2020-02-01", "DiscountPercent": 30},
    ]
    df = clean(spark, rows)
    assert customers.churned_customers(df).collect()[0].Last_Discount_Used == Decimal("40.00")
    assert customers.churned_customers_latest_discount(df).collect()[0].Last_Discount_Used == Decimal("5.00")


def test_basket_pairs_count_row_pairs(spark):
    rows = [{"TransactionID": 9, "ProductName": p} for p in ["A", "A", "B"]]
    typed = pipeline.type_sales(raw_rows(spark, rows, auto_ids=False))
    out = {(r.Product_A, r.Product_B, r.Frequency) for r in products.product_pairs(typed).collect()}
    assert out == {("A", "B", 2), ("B", "A", 2)}


def test_basket_pairs_hot_basket_salting_is_exact(spark):
    # One basket with many distinct products is salted; counts must not change.
    rows = [{"TransactionID": 1, "ProductName": f"p{i:03d}"} for i in range(80)]
    rows += [{"TransactionID": 2, "ProductName": p} for p in ["p000", "p001", "p001"]]
    typed = pipeline.type_sales(raw_rows(spark, rows, auto_ids=False))
    top = products.product_pairs(typed, k=3).collect()
    assert [(r.Product_A, r.Product_B, r.Frequency) for r in top] == [("p000", "p001", 3), ("p001", "p000", 3), ("p000", "p002", 1)]
    rules = products.basket_association_rules(typed)
    assert rules.count() == 80 * 79
    pair = rules.filter("Product_A = 'p000' AND Product_B = 'p001'").collect()[0]
    assert (pair.Pair_Baskets, pair.Support, pair.Confidence, pair.Lift) == (2, 1.0, 1.0, 1.0)


def test_suspicious_thresholds(spark):
    rows = []
    rows += [{"CustomerID": 1, "Returned": "Yes"}] * 5
    rows += [{"CustomerID": 2, "Returned": "Yes"}] * 6
    rows += [{"CustomerID": 3, "DiscountPercent": 60}] * 3
    rows += [{"CustomerID": 4, "DiscountPercent": 60}] * 4
    out = customers.suspicious_customers(clean(spark, rows)).collect()
    assert sorted(r.CustomerID for r in out) == [2, 4]


def test_value_segments(spark):
    rows = []
    for customer, n, amount in [(1, 5, 100), (2, 1, 100), (3, 5, 1), (4, 1, 1)]:
        rows += [{"CustomerID": customer, "TransactionAmount": amount}] * n
    out = {r.CustomerID: r.CustomerSegment for r in customers.customer_value_segments(clean(spark, rows)).collect()}
    assert out == {1: "High Value", 2: "High Spender", 3: "Frequent Buyer", 4: "Low Value"}


def test_flat_series_correlation_is_null(spark):
    df = clean(spark, [{"ShippingCost": 5, "FeedbackScore": s} for s in [1, 2, 3]])
    assert logistics.feedback_correlations(df).collect()[0].ShippingCostFeedbackCorrelation is None
    assert logistics.shipping_feedback_correlation(df).collect()[0][0] is None


def test_empty_table(spark):
    df = clean(spark, [{}]).limit(0)
    kpis = overview.sales_kpis(df).collect()
    assert len(kpis) == 1 and kpis[0].Total_cleaned_sales_data == 0 and kpis[0].Avg_Order_Value is None
    rate = overview.return_rate(df).collect()[0]
    assert (rate.Total_Returns, rate.Total_Orders, rate.Return_Percentage) == (0, 0, None)
    assert overview.top_payment_method(df).count() == 0
    assert overview.daily_sales(df).count() == 0


def test_money_mean_rounds_half_up_exactly(spark):
    rows = [{"TransactionAmount": a} for a in ["0.01", "0.02"]]
    assert overview.sales_kpis(clean(spark, rows)).collect()[0].Avg_Order_Value == Decimal("0.02")
    rows = [{"TransactionAmount": a} for a in ["-0.01", "-0.02"]]
    assert overview.sales_kpis(clean(spark, rows)).collect()[0].Avg_Order_Value == Decimal("-0.02")


def test_loyalty_split_is_exact(spark):
    rows = [{"LoyaltyPoints": p} for p in [1, 2, 2]]
    out = {r.Loyalty_Category: r.Total_Transactions for r in customers.loyalty_impact(clean(spark, rows)).collect()}
    assert out == {"High Loyalty": 2, "Low Loyalty": 1}


def test_large_top_k_path_matches_sort_and_limit(spark):
    from tillpoint.operators.topk import top_k_desc

    values = [(i, Decimal(v) if v is not None else None) for i, v in enumerate(
        ["5", "7", "7", "7", None, "1", "9", "7", "3", None, "9", "0"])] + [(None, Decimal("7")), (None, None)]
    df = spark.createDataFrame(values, "id long, spent decimal(20,2)")
    for k in range(0, len(values) + 2):
        expected = [tuple(r) for r in df.orderBy(F.col("spent").desc_nulls_last(), F.col("id").asc_nulls_last()).limit(k).collect()]
        got = [tuple(r) for r in top_k_desc(df, "spent", "id", k, direct_limit=0).collect()]
        assert got == expected, k
