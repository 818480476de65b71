"""One option per item within a budget, against every possible plan."""

import datetime as dt
import itertools
import random

import pytest

from helpers import raw_rows
from tillpoint.operators import budget as budgets
from tillpoint.plans import pipeline
from tillpoint.plans.reports import fraud, survival


def plans(options):
    """All plans as (cost, value, options)."""
    by_item = {}
    for item, option, value, cost in options:
        by_item.setdefault(item, []).append((option, value, cost))
    for chosen in itertools.product(*by_item.values()):
        yield sum(c for *_, c in chosen), sum(v for _, v, _ in chosen), dict(zip(by_item, (o for o, *_ in chosen)))


@pytest.mark.parametrize("collected", [budgets.COLLECTED, 2])
def test_no_cheaper_plan_earns_more(spark, monkeypatch, collected):
    monkeypatch.setattr(budgets, "COLLECTED", collected)
    monkeypatch.setattr(budgets, "RANGES", 3 if collected == 2 else 1000)
    draw = random.Random(5)
    options = [(f"p{i}", f"t{j}", float(draw.randrange(-20, 100)), float(draw.randrange(-5, 60))) for i in range(6) for j in range(draw.choice([1, 2, 3, 4]))]
    options += [("tie", "a", 10.0, 4.0), ("tie", "b", 10.0, 4.0), ("tie", "c", 10.0, 5.0)]
    every = list(plans(options))
    given = spark.createDataFrame(options, "item string, option string, value double, cost double")
    least, free = min(c for c, *_ in every), max((v, -c) for c, v, _ in every)
    for budget in (None, least - 1, least, least + 7, (least - free[1]) / 2 + 9, 10_000):
        rows = budgets.plan_within_budget(given, "item", "option", "value", "cost", budget).collect()
        cost, value = sum(r.cost for r in rows), sum(r.value for r in rows)
        assert len(rows) == 7 and {r.item: r.option for r in rows}["tie"] == "a"
        assert value == max(v for c, v, _ in every if c <= cost)
        limit = (least - free[1]) / 2 if budget is None else budget
        assert cost <= max(limit, least)
        if budget == 10_000:
            assert value == free[0]


def test_bursts_join_at_thirty_days_across_years(spark):
    dates = ["2022-11-30", "2022-12-30", "2022-12-31", "2023-01-29", "2023-02-27", "2023-03-28"]
    rows = [{"CustomerID": 1, "TransactionDate": d, "Returned": "Yes"} for d in dates]
    rows += [{"CustomerID": 1, "TransactionDate": "2023-04-28", "Returned": "Yes"}]  # 31 days later
    rows += [{"CustomerID": c, "TransactionDate": f"2023-0{m}-01", "DiscountPercent": 60} for c in (2, None) for m in (1, 2, 3, 4)]
    rows += [{"CustomerID": 3, "TransactionDate": "2023-01-01", "DiscountPercent": 50}] * 9
    found = fraud.return_bursts(pipeline.clean_sales(raw_rows(spark, rows)).table).collect()
    # The gap from 1 January to 1 February is 31 days, too.
    assert [tuple(map(str, r)) for r in found] == [("1", "2022-11-30", "2023-03-28", "6", "0", "60.00")]


def test_survival_by_hand(spark):
    spans = {1: ("2023-01-05", "2023-01-20"), 2: ("2023-01-31", "2023-02-01"), 3: ("2024-05-01", "2024-06-30"), 4: ("2024-05-01", "2024-07-01"), 5: ("2023-01-01", "2025-03-01")}
    rows = [{"CustomerID": c, "TransactionDate": day} for c, span in spans.items() for day in span]
    found = survival.churn_survival(pipeline.clean_sales(raw_rows(spark, rows)).table, dt.date(2025, 1, 1)).orderBy("Month").collect()
    assert [tuple(r) for r in found] == [
        ("One-Time", 0, 5, 2, 0, pytest.approx(0.6)),  # customer 5's other purchase is too late to count
        ("One-Time", 1, 3, 2, 0, pytest.approx(0.2)),
        ("One-Time", 2, 1, 0, 1, pytest.approx(0.2)),
    ]
