"""CSV loading, feed typing and the merge of drop files into the snapshot.

All lines below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from tillpoint.operators.merge import latest_versions, upsert_feed
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.csv_lines import load_sales_csv
from tillpoint.sources.feed import parse_feed

from helpers import raw_rows

HEADER = ",".join(RAW_COLUMNS)


def csv_line(**overrides):
    values = {
        "TransactionID": "1", "CustomerID": "7", "TransactionDate": "2023-01-05", "TransactionAmount": "12.50",
        "PaymentMethod": "Cash", "Quantity": "2", "DiscountPercent": "5", "City": "Miven", "StoreType": "Online",
        "CustomerAge": "34", "CustomerGender": "Male", "LoyaltyPoints": "10", "ProductName": "Lamp", "Region": "West",
        "Returned": "No", "FeedbackScore": "4", "ShippingCost": "3.5", "DeliveryTimeDays": "2", "IsPromotional": "True",
    }
    values.update(overrides)
    return ",".join(values[c] for c in RAW_COLUMNS)


def load(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    result = load_sales_csv(df)
    return {r.line_no: r for r in result.rows.collect()}, {r.line_no: r.reason for r in result.quarantine.collect()}


def test_csv_quotes_spaces_and_types(spark):
    good, bad = load(spark, [
        HEADER,
        csv_line(ProductName='"Bundle, ""Deluxe"" set"', TransactionAmount=" 12.50 "),
        csv_line(TransactionID="", IsPromotional="0", City="miven "),
        "",
        csv_line(),
        csv_line(),
    ])
    assert bad == {}
    assert sorted(good) == [2, 3, 5, 6]
    assert good[2].ProductName == 'Bundle, "Deluxe" set'
    assert good[2].TransactionAmount == Decimal("12.500000")
    assert good[3].TransactionID is None and good[3].IsPromotional is False and good[3].City == "miven "
    assert good[5].IsPromotional is True and good[5].CustomerAge == 34.0


def test_csv_quarantine(spark):
    good, bad = load(spark, [
        HEADER,
        csv_line()[: -10],                       # cut short
        csv_line() + ",extra",                   # one field too many
        HEADER,                                  # header repeated inside the file
        csv_line(TransactionAmount="12,50"),     # unquoted comma adds a field
        csv_line(TransactionAmount='"12,50"'),   # quoted, but not a number
        csv_line(Quantity="2.0"),
        csv_line(IsPromotional="yes"),
        csv_line(DiscountPercent="1.1234567"),
        csv_line(CustomerID="99999999999999999999"),
        " ",
    ])
    assert good == {}
    assert sorted(bad) == list(range(2, 12))


def feed_rows(spark, rows):
    columns = ["file_name", "line_no", "arrived_at"] + RAW_COLUMNS
    base = dict(zip(RAW_COLUMNS, csv_line().split(",")))
    data = []
    for file_name, line_no, arrived, overrides in rows:
        values = {**base, **overrides}
        data.append((file_name, line_no, arrived, *[values[c] for c in RAW_COLUMNS]))
    schema = "file_name string, line_no bigint, arrived_at timestamp_ntz, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(data, schema).select(*columns)


T1 = dt.datetime(2025, 1, 2, 3, 0)
T2 = dt.datetime(2025, 1, 3, 3, 0)


def test_feed_validation(spark):
    feed = feed_rows(spark, [
        ("a", 2, T1, {"TransactionID": ""}),
        ("a", 3, T1, {"TransactionID": "TX-"}),
        ("a", 4, T1, {"TransactionID": "n/a"}),
        ("a", 5, T1, {"TransactionAmount": "$19.99"}),
        ("a", 6, T1, {"TransactionAmount": "abc"}),
        ("a", 7, T1, {"Quantity": "two"}),
        ("a", 8, T1, {"TransactionAmount": " 19.99 ", "Quantity": "-1", "CustomerAge": "29.6", "PaymentMethod": ""}),
        ("a", 9, T1, {"IsPromotional": "1", "TransactionAmount": None}),
    ])
    result = parse_feed(feed)
    good = {r.line_no: r for r in result.rows.collect()}
    assert sorted(good) == [8, 9]
    assert good[8].TransactionAmount == Decimal("19.990000") and good[8].Quantity == -1
    assert good[8].CustomerAge == 29.6 and good[8].PaymentMethod is None
    assert good[9].IsPromotional is True and good[9].TransactionAmount is None
    reasons = {r.line_no: r.reason for r in result.quarantine.collect()}
    assert sorted(reasons) == [2, 3, 4, 5, 6, 7]
    assert "TransactionAmount" in reasons[5] and "Quantity" in reasons[7]


def test_latest_version_wins_by_arrival(spark):
    feed = feed_rows(spark, [
        ("b", 2, T2, {"TransactionID": "1", "TransactionAmount": "30"}),
        ("a", 9, T1, {"TransactionID": "1", "TransactionAmount": "10"}),
        ("b", 3, T2, {"TransactionID": "1", "TransactionAmount": "40"}),
    ])
    rows = latest_versions(parse_feed(feed).rows).collect()
    assert [(r.TransactionID, r.TransactionAmount, r.line_no) for r in rows] == [(1, Decimal("40.000000"), 3)]


def test_upsert_replaces_all_copies_and_is_idempotent(spark):
    snapshot = raw_rows(spark, [
        {"TransactionID": 1, "ProductName": "old-a"},
        {"TransactionID": 1, "ProductName": "old-b"},
        {"TransactionID": 2, "ProductName": "kept"},
        {"TransactionID": 2, "ProductName": "kept"},
        {"TransactionID": None, "ProductName": "anonymous"},
    ], auto_ids=False)
    feed = parse_feed(feed_rows(spark, [
        ("a", 2, T1, {"TransactionID": "1", "ProductName": "first"}),
        ("b", 2, T2, {"TransactionID": "1", "ProductName": "corrected"}),
        ("b", 3, T2, {"TransactionID": "3", "ProductName": "new"}),
    ])).rows
    merged = upsert_feed(snapshot, feed)
    got = sorted(((r.TransactionID, r.ProductName) for r in merged.collect()), key=str)
    assert got == sorted([(1, "corrected"), (2, "kept"), (2, "kept"), (None, "anonymous"), (3, "new")], key=str)
    again = upsert_feed(merged, feed)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_read_csv_lines_numbers_lines_per_file(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tillpoint-lines-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write(HEADER + "\n" + csv_line() + "\n\n" + csv_line(TransactionID="2") + "\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write(HEADER + "\r\n" + csv_line(TransactionID="3") + "\r\n")
    from tillpoint.sources.csv_lines import read_csv_lines

    lines = {(r.file_name, r.line_no): r.line for r in read_csv_lines(spark, folder).collect()}
    assert lines == {
        ("a.csv", 1): HEADER, ("a.csv", 2): csv_line(), ("a.csv", 3): "", ("a.csv", 4): csv_line(TransactionID="2"),
        ("b.csv", 1): HEADER, ("b.csv", 2): csv_line(TransactionID="3"),
    }
    loaded = load_sales_csv(read_csv_lines(spark, folder))
    assert sorted(r.TransactionID for r in loaded.rows.collect()) == [1, 2, 3]
    assert loaded.quarantine.count() == 0
