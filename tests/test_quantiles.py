"""Exact percentiles against a brute-force computation."""

import random
from decimal import Decimal
from fractions import Fraction

from tillpoint.operators.quantiles import exact_percentiles


def brute(values, p):
    values = sorted(values)
    pos = Fraction(str(p)) * (len(values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(values) - 1)
    frac = pos - lo
    return values[lo] + (values[hi] - values[lo]) * Decimal(frac.numerator) / Decimal(frac.denominator)


def test_decimal_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    values = [Decimal(rng.randint(-10**9, 10**9)).scaleb(-2) for _ in range(3000)] + [Decimal("0.00")] * 50
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 9, "a decimal(10,2)")
    got, n = exact_percentiles(df, "a", [0.25, 0.5, 0.75, 0.9])
    assert n == len(values)
    for p in [0.25, 0.5, 0.75, 0.9]:
        assert got[p] == brute(values, p)


def test_double_and_integer_percentiles(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e6, 1e6) for _ in range(1500)] + [0.0, -0.0, 1e-300]
    df = spark.createDataFrame([(v, int(v)) for v in values], "d double, i long")
    got, _ = exact_percentiles(df, "d", [0.1, 0.5])
    ordered = sorted(values)
    for p in [0.1, 0.5]:
        pos = p * (len(ordered) - 1)
        lo = int(pos)
        expected = ordered[lo] + (ordered[lo + 1] - ordered[lo]) * (pos - lo)
        assert abs(got[p] - expected) <= 1e-6 * max(1.0, abs(expected))
    ints, _ = exact_percentiles(df, "i", [0.5])
    ordered_i = sorted(int(v) for v in values)
    pos = Fraction(1, 2) * (len(ordered_i) - 1)
    assert ints[0.5] == ordered_i[int(pos)] + (ordered_i[int(pos) + 1] - ordered_i[int(pos)]) * float(pos - int(pos))


def test_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "a decimal(10,2)")
    assert exact_percentiles(empty, "a", [0.5]) == ({0.5: None}, 0)
    one = spark.createDataFrame([(Decimal("3.50"),)], "a decimal(10,2)")
    assert exact_percentiles(one, "a", [0.25, 0.9])[0] == {0.25: Decimal("3.50"), 0.9: Decimal("3.50")}


def test_histogram_gives_the_percentiles_of_its_rows(spark):
    rng = random.Random(11)
    values = [Decimal(rng.randint(-300, 300)).scaleb(-2) for _ in range(4000)] + [Decimal("99999999.99")] * 700
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)] * 900, "a decimal(10,2)")
    got, n = exact_percentiles(rows.groupBy("a").count(), "a", [0.25, 0.75, 0.9], weight="count")
    assert n == len(values)
    assert got == {p: brute(values, p) for p in [0.25, 0.75, 0.9]}
