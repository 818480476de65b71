"""Bundles against all subsets of all baskets."""

import itertools
import random

import pytest

from tillpoint.operators.bundles import bundles


def expected(baskets, min_baskets=2):
    held = {}
    for own in baskets:
        for size in range(1, len(own) + 1):
            for part in itertools.combinations(sorted(own), size):
                held[part] = held.get(part, 0) + 1
    rows = []
    for part, n in held.items():
        if len(part) >= 3 and n >= min_baskets and not any(m == n and set(part) < set(other) for other, m in held.items()):
            for item in part:
                others = tuple(i for i in part if i != item)
                confidence = n / held[others]
                rows.append((list(part), item, n, n / len(baskets), pytest.approx(confidence), pytest.approx(confidence / (held[item,] / len(baskets)))))
    return sorted(rows, key=lambda r: r[:2])


def found(spark, baskets, **options):
    rows = [(t, item, "x") for t, own in enumerate(baskets) for item in own for _ in range(1 + t % 2)] + [(None, "a", "x"), (0, None, "x")]
    table = spark.createDataFrame(rows, "TransactionID long, ProductName string, items string")
    return sorted((tuple(r) for r in bundles(table, **options).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("min_baskets", [2, 4])
def test_equals_all_subsets(spark, min_baskets):
    draw = random.Random(min_baskets)
    baskets = [set(draw.choices("abcdefgh", [8, 7, 6, 5, 2, 2, 1, 1], k=draw.choice([1, 2, 3, 4, 6]))) for _ in range(40)]
    baskets += [set("abcdefghij")] + [set("abc")] * 5  # one basket with everything, and one that many bought
    wanted = expected(baskets, min_baskets)
    assert found(spark, baskets, min_baskets=min_baskets) == wanted and len(wanted) > 10


def test_large_equal_baskets(spark):
    large = {f"p{i:02}" for i in range(40)}
    rows = found(spark, [large, large | {"more"}, large - {"p00"}])
    assert {(len(r[0]), r[2]) for r in rows} == {(40, 2), (39, 3)} and len(rows) == 79


def test_no_bundles(spark):
    assert found(spark, [{"a", "b"}, {"a", "b"}, {"a", "b", "c"}]) == []
    assert found(spark, [set()]) == []
