"""Hand-worked cases for each cleaning and feature rule."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint.operators.cleaning import remove_duplicates
from tillpoint.operators.features import add_customer_features
from tillpoint.plans import pipeline


def typed(spark, rows, **kw):
    return pipeline.type_sales(raw_rows(spark, rows, auto_ids="TransactionID" not in rows[0]), **kw)


def test_repeats_drop_all_and_keep_first(spark):
    rows = [
        {"TransactionID": 1, "TransactionDate": "2023-01-02", "ProductName": "late"},
        {"TransactionID": 1, "TransactionDate": "2023-01-01", "ProductName": "early"},
        {"TransactionID": 2},
        {"TransactionID": None, "ProductName": "n1"},
        {"TransactionID": None, "ProductName": "n2"},
    ]
    df = typed(spark, rows)
    dropped = remove_duplicates(df, mode="drop_all")
    assert sorted(((r.TransactionID, r.ProductName) for r in dropped.collect()), key=str) == sorted(
        [(2, "P"), (None, "n1"), (None, "n2")], key=str
    )
    kept = remove_duplicates(df, mode="keep_first")
    assert sorted(((r.TransactionID, r.ProductName) for r in kept.collect()), key=str) == sorted(
        [(1, "early"), (2, "P"), (None, "n1"), (None, "n2")], key=str
    )


def test_keep_first_null_date_last(spark):
    rows = [
        {"TransactionID": 7, "TransactionDate": None, "ProductName": "undated"},
        {"TransactionID": 7, "TransactionDate": "2023-05-01", "ProductName": "dated"},
    ]
    kept = remove_duplicates(typed(spark, rows), mode="keep_first").collect()
    assert [r.ProductName for r in kept] == ["dated"]


def test_iqr_fences(spark):
    amounts = [10, 20, 30, 40, 1000, None]
    trimmed = pipeline.trim_sales(typed(spark, [{"TransactionAmount": a} for a in amounts]))
    assert trimmed.fences.q1 == Decimal("20") and trimmed.fences.q3 == Decimal("40")
    assert trimmed.fences.low == Decimal("-10") and trimmed.fences.high == Decimal("70")
    left = sorted((r.TransactionAmount for r in trimmed.rows.collect()), key=lambda v: (v is None, v))
    assert left == [Decimal("10.00"), Decimal("20.00"), Decimal("30.00"), Decimal("40.00"), None]


def test_amount_on_the_fence_stays(spark):
    trimmed = pipeline.trim_sales(typed(spark, [{"TransactionAmount": a} for a in [10, 20, 30, 40, 70]]))
    assert trimmed.rows.count() == 5


def test_age_mean_and_median(spark):
    rows = [{"CustomerAge": a} for a in [20.0, 21.0, 60.0, None]]
    mean = typed(spark, rows)
    median = typed(spark, rows, age_strategy="median")
    assert [r.ImputedCustomerAge for r in mean.orderBy("TransactionID").collect()] == [20, 21, 60, 34]
    assert [r.ImputedCustomerAge for r in median.orderBy("TransactionID").collect()] == [20, 21, 60, 21]
    assert mean.orderBy("TransactionID").collect()[3].CustomerAge is None


def test_age_truncates_toward_zero(spark):
    out = typed(spark, [{"CustomerAge": 29.9}, {"CustomerAge": 17.2}]).orderBy("TransactionID").collect()
    assert [r.CustomerAge for r in out] == [29, 17]


def test_region_donor_constant_and_by_city(spark):
    rows = [{"City": "A", "Region": "West"}, {"City": "B", "Region": "East"}, {"City": "A", "Region": None}]
    constant = typed(spark, rows).orderBy("TransactionID").collect()
    by_city = typed(spark, rows, region_strategy="by_city").orderBy("TransactionID").collect()
    assert constant[2].Region == "East"
    assert by_city[2].Region == "West"


def test_region_by_city_falls_back_to_donor(spark):
    rows = [{"City": "A", "Region": "West"}, {"City": None, "Region": None}, {"City": "Z", "Region": None}]
    out = typed(spark, rows, region_strategy="by_city").orderBy("TransactionID").collect()
    assert [r.Region for r in out] == ["West", "West", "West"]
    assert out[1].City == "Unknown"


def test_return_flag_exact_yes(spark):
    out = typed(spark, [{"Returned": v} for v in ["Yes", "yes", "No", None]]).orderBy("TransactionID").collect()
    assert [r.ReturnFlag for r in out] == [1, 0, 0, 0]


def test_dates_forms_and_junk(spark):
    texts = ["2023-01-05", "2023-01-05 10:11:12", "2023-01-05T10:11:12", "1/5/2023 9:07", "31/02/2023", "2023-13-45",
             "0000-00-00", "N/A", "", " ", None, "2023-02-30"]
    out = typed(spark, [{"TransactionDate": t} for t in texts]).orderBy("TransactionID").collect()
    jan5 = dt.date(2023, 1, 5)
    assert [r.TransactionDate for r in out] == [jan5, jan5, jan5, jan5] + [None] * 8


def test_money_rounds_half_up_and_overflow_is_null(spark):
    out = typed(spark, [{"TransactionAmount": "1.005"}, {"TransactionAmount": "-1.005"}, {"TransactionAmount": "123456789.5"}])
    assert [r.TransactionAmount for r in out.orderBy("TransactionID").collect()] == [Decimal("1.01"), Decimal("-1.01"), None]


def test_features(spark):
    rows = [{"TransactionAmount": a, "DiscountPercent": d} for a, d in [(10.05, 50), (100, None)]]
    clean = pipeline.clean_sales(raw_rows(spark, rows)).table.orderBy("TransactionID").collect()
    assert [r.NetRevenue for r in clean] == [Decimal("5.03"), None]
    assert [r.HighDiscountFlag for r in clean] == [1, 0]


def test_high_value_flag_p90(spark):
    run = pipeline.clean_sales(raw_rows(spark, [{"TransactionAmount": a} for a in range(1, 12)]))
    assert run.high_value_threshold == Decimal("10")
    flagged = run.table.filter(F.col("HighValueOrder") == 1).select("TransactionAmount").collect()
    assert sorted(r[0] for r in flagged) == [Decimal("10.00"), Decimal("11.00")]


def test_high_discount_threshold(spark):
    clean = pipeline.clean_sales(raw_rows(spark, [{"DiscountPercent": d} for d in [19.99, 20, None]])).table
    assert [r.HighDiscountFlag for r in clean.orderBy("TransactionID").collect()] == [0, 1, 0]


def test_segments_and_lifetime_value(spark):
    rows = []
    for customer, n in [(1, 2), (2, 3), (3, 9), (4, 10), (None, 12)]:
        rows += [{"CustomerID": customer, "TransactionAmount": 10}] * n
    out = add_customer_features(typed(spark, rows)).groupBy("CustomerID", "CustomerSegment", "CustomerLifetimeValue").count()
    got = {(r.CustomerID, r.CustomerSegment, r.CustomerLifetimeValue) for r in out.collect()}
    assert got == {
        (1, "One-Time", Decimal("20.00")),
        (2, "Regular", Decimal("30.00")),
        (3, "Regular", Decimal("90.00")),
        (4, "Loyal", Decimal("100.00")),
        (None, "One-Time", None),
    }


def test_customer_totals_are_taken_once(spark, capsys):
    rows = typed(spark, [{"CustomerID": 1, "TransactionAmount": 10}, {"CustomerID": 2, "TransactionAmount": 5}])
    pipeline.add_features(rows, Decimal(8)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(r"functions=\[[^\n]*TransactionAmount", plan)


def test_zero_fills_keep_types(spark):
    clean = pipeline.clean_sales(raw_rows(spark, [{"ShippingCost": None, "DeliveryTimeDays": None, "FeedbackScore": None, "LoyaltyPoints": None}]))
    row = clean.table.collect()[0]
    assert (row.ShippingCost, row.DeliveryTimeDays, row.FeedbackScore, row.LoyaltyPoints) == (Decimal("0.00"), 0, 0, 0)
    assert dict(clean.table.dtypes)["ShippingCost"] == "decimal(10,2)"


def test_wider_fences_and_no_zero_fill(spark):
    rows = [{"TransactionAmount": a, "ShippingCost": None} for a in [10, 20, 30, 40, 100]]
    df = typed(spark, rows)
    from tillpoint.operators.cleaning import amount_fences, remove_outliers

    assert remove_outliers(df, amount_fences(df)).count() == 4
    assert remove_outliers(df, amount_fences(df, k="3")).count() == 5
    run = pipeline.clean_sales(raw_rows(spark, rows), zero_fill=False)
    assert {r.ShippingCost for r in run.table.collect()} == {None}
