"""Cannibalisation, recommendations and customer sketches against direct computations on small tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import raw_rows
from tillpoint.operators import customer_sketches, recommendations
from tillpoint.plans import pipeline
from tillpoint.plans.reports import cannibalization


def slope(city, month, x, y):
    """Least squares with a column per city and month."""
    columns = [x] + [city == c for c in np.unique(city)] + [month == m for m in np.unique(month)]
    design = np.stack(columns, axis=1).astype(float)
    constants = np.linalg.matrix_rank(design[:, 1:])
    if np.linalg.matrix_rank(design) == constants:
        return None, None
    found = np.linalg.pinv(design) @ y
    freedom = len(x) - constants - 1
    rest = x - design[:, 1:] @ np.linalg.pinv(design[:, 1:]) @ x
    error = math.sqrt(((y - design @ found) ** 2).sum() / freedom / (rest @ rest)) if freedom else None
    return found[0], error


def test_two_way_slope():
    draw = np.random.default_rng(1)
    kinds = set()
    for n in [1, 2, 3, 4, 6, 8, 12, 40, 200] * 6:
        city, month = draw.integers(0, 5, n), draw.integers(0, 4, n)
        x = draw.choice([0.0, 5.0, 10.0, 2.5], n)
        y = 3 + city - month * 0.5 - 0.02 * x + draw.standard_normal(n) * 0.1
        found, wanted = cannibalization.two_way_slope(city, month, x, y), slope(city, month, x, y)
        kinds.add(tuple(v is None for v in wanted))
        assert found == tuple(None if v is None else pytest.approx(v, abs=2e-6) for v in wanted)
    assert len(kinds) == 3


def test_planted_effect(spark):
    draw, rows = random.Random(2), []
    for city in "ABCDE":
        for month in range(1, 13):
            discount = draw.choice([0, 5, 10, 20, 30])
            level = (50 + 10 * ord(city) - 600 + month) * math.exp(-0.01 * discount)
            rows += [{"City": city, "TransactionDate": f"2023-{month:02}-03", "ProductName": p, "DiscountPercent": d, "TransactionAmount": round(a, 4)} for p, d, a in [("promo", discount, 5), ("other", 0, level)]]
    cleaned = pipeline.clean_sales(raw_rows(spark, rows)).table
    found = {r.ProductName: r for r in cannibalization.cannibalization_effect(cleaned).collect()}
    assert found["promo"].Cells == 60 and found["promo"].Effect == pytest.approx(-0.01, abs=1e-3) and found["promo"].Std_Error < 1e-3
    assert found["other"].Effect is None  # never discounted
    assert cannibalization.cannibalization_effect(cleaned.where("false")).count() == 0


def test_many_products_in_small_batches(spark):
    draw = random.Random(4)
    rows = [{"City": draw.choice("ABC"), "TransactionDate": f"2023-0{draw.randint(1, 4)}-01", "ProductName": f"p{i % 37}", "DiscountPercent": draw.choice([0, 5, 10])} for i in range(900)]
    cleaned = pipeline.clean_sales(raw_rows(spark, rows)).table
    whole = sorted(map(tuple, cannibalization.cannibalization_effect(cleaned).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert sorted(map(tuple, cannibalization.cannibalization_effect(cleaned).collect())) == whole and len(whole) == 37
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("candidates, collections", [(512, 20_000), (4, 15)])
def test_recommendations(spark, monkeypatch, candidates, collections):
    monkeypatch.setattr(recommendations, "CANDIDATES", candidates)
    monkeypatch.setattr(recommendations, "COLLECTIONS", collections)
    draw = random.Random(3)
    bought = {c: {f"p{min(int(draw.expovariate(0.2)), 19):02}" for _ in range(draw.choice([1, 1, 2, 3, 5]))} for c in range(80)}
    bought |= {900: {f"p{i:02}" for i in range(20)}, 901: {"alone"}}
    rows = [(c, p) for c, own in bought.items() for p in own for _ in range(draw.choice([1, 2]))] + [(None, "p01"), (5, None)]
    buyers = Counter(p for own in bought.values() for p in own)
    both = Counter((a, b) for own in bought.values() for a in own for b in own if a != b)
    wanted = []
    for c, own in bought.items():
        scores = defaultdict(float)
        for (a, b), n in sorted(both.items()):
            if a in own and b not in own:
                scores[b] += n / math.sqrt(buyers[a] * buyers[b])
        best = sorted((-round(s, 6), b) for b, s in scores.items())[:5]
        wanted += [(c, i, b, pytest.approx(-s)) for i, (s, b) in enumerate(best, 1)]
    found = recommendations.recommend(spark.createDataFrame(rows, "CustomerID long, ProductName string"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted, key=lambda r: r[:2])


def test_customers_of_any_period(spark):
    draw = random.Random(6)
    rows = [(min(int(draw.expovariate(0.0005)), 9000), dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(200))) for _ in range(30_000)]
    summaries = customer_sketches.daily_summaries(spark.createDataFrame([*rows, (None, dt.date(2023, 1, 1)), (1, None)], "CustomerID long, TransactionDate date")).cache()
    found = customer_sketches.customers_by_period(summaries).collect()
    assert len(found) == 7 * 8 / 2
    for r in found:
        inside = [c for c, day in rows if r.First_Month <= day.replace(day=1) <= r.Last_Month]
        assert r.Transactions == len(inside) and abs(r.Customers - len(set(inside))) <= max(1, 0.05 * len(set(inside)))
    first, last = dt.date(2023, 2, 11), dt.date(2023, 3, 2)
    inside = [c for c, day in rows if first <= day <= last]
    found = customer_sketches.customers_between(summaries, first, last).first()
    assert found.Transactions == len(inside) and found.Customers == pytest.approx(len(set(inside)), rel=0.05)
    assert tuple(customer_sketches.customers_between(summaries, last, first).first()) == (0, 0)
