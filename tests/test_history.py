"""The history of transactions and the dashboard cube, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from helpers import raw_rows
from test_ingest import feed_rows
from tillpoint.operators.history import sales_as_of, transaction_history
from tillpoint.operators.merge import upsert_feed
from tillpoint.plans.reports.cube import sales_cube
from tillpoint.sources.feed import parse_feed

D1, D2, D3 = (dt.datetime(2025, 1, d, 3, 0) for d in (2, 3, 4))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_restores_every_moment(spark):
    snapshot = raw_rows(spark, [{"TransactionID": i, "City": "old"} for i in (1, 1, 2, None)])
    feed = parse_feed(feed_rows(spark, [
        ("a", 2, D1, {"TransactionID": "1", "City": "new"}),
        ("b", 2, D2, {"TransactionID": "1", "City": "new"}),  # sent again
        ("b", 3, D2, {"TransactionID": "1", "City": None}),
        ("c", 2, D3, {"TransactionID": "1", "City": "new"}),  # back to an earlier value
        ("c", 3, D3, {"TransactionID": "9", "City": "late"}),
    ])).rows
    history = transaction_history(snapshot, feed)
    spans = {tuple(r) for r in history.select("TransactionID", "City", "version", "valid_from", "valid_to").collect()}
    assert history.count() == 8 and spans == {
        (1, "old", 0, None, D1), (2, "old", 0, None, None), (None, "old", 0, None, None),
        (1, "new", 1, D1, D2), (1, None, 2, D2, D3), (1, "new", 3, D3, None), (9, "late", 1, D3, None),
    }
    for moment in (D1 - dt.timedelta(1), D1, D2, D3):
        expected = upsert_feed(snapshot, feed.where(feed.arrived_at <= moment))
        assert rows(sales_as_of(history, moment)) == rows(expected)


def test_cube_counts_customers_at_each_level(spark):
    schema = "CustomerID long, TransactionDate date, TransactionAmount decimal(10,2), NetRevenue decimal(10,2), ReturnFlag int, Quantity int, Region string, StoreType string, ProductName string"
    day = dt.date(2024, 5, 17)
    df = spark.createDataFrame([
        (1, day, Decimal(10), Decimal(9), 0, 1, "West", "Online", "A"),
        (1, day, Decimal(20), None, 1, None, "East", "Online", "A"),
        (None, None, Decimal(5), Decimal(5), 0, 2, None, "Online", "A"),
    ], schema)
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube(df).collect()}
    assert cube["", None, None, None, None] == (Decimal(35), Decimal(14), 3, 3, 1, 1)
    assert cube["Region", None, "East", None, None] == (Decimal(20), None, None, 1, 1, 1)
    assert cube["Region", None, None, None, None] == (Decimal(5), Decimal(5), 2, 1, 0, 0)
    assert cube["Month,ProductName", dt.date(2024, 5, 1), None, None, "A"] == (Decimal(30), Decimal(9), 1, 2, 1, 1)
    assert len({key[0] for key in cube}) == 16
    assert [tuple(r) for r in sales_cube(df.limit(0)).collect()] == [("",) + (None,) * 7 + (0, 0, 0)]


def test_cube_repeats_groups_not_customers_for_each_level(spark, capsys):
    df = spark.range(400).selectExpr(
        "CASE WHEN id % 11 > 0 THEN id % 23 END AS CustomerID", "date_add(DATE'2024-01-01', CAST(id % 90 AS INT)) AS TransactionDate",
        "CAST(id AS DECIMAL(10,2)) AS TransactionAmount", "CAST(id AS DECIMAL(10,2)) AS NetRevenue", "CAST(id % 2 AS INT) AS ReturnFlag",
        "1 AS Quantity", "CHR(65 + id % 5) AS Region", "CHR(65 + id % 3) AS StoreType", "CHR(65 + id % 7) AS ProductName",
    )
    cube = sales_cube(df)
    customers = {tuple(r)[:5]: r.Customers for r in cube.collect()}
    expected = {}
    for r in df.collect():
        keys = {"Month": r.TransactionDate.replace(day=1), "Region": r.Region, "StoreType": r.StoreType, "ProductName": r.ProductName}
        for n in range(16):
            level = [key for i, key in enumerate(keys) if n >> i & 1]
            group = (",".join(level), *[keys[key] if key in level else None for key in keys])
            expected.setdefault(group, set()).update({r.CustomerID} - {None})
    assert customers == {group: len(known) for group, known in expected.items()}
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
