import pytest

from tillpoint.operators import key_sets
from tillpoint.operators.cleaning import remove_duplicates


@pytest.mark.parametrize("bits", [key_sets.BITS, 64])
def test_drop_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(key_sets, "BITS", bits)
    rows = spark.createDataFrame([(i % 500 if i % 7 else None, i) for i in range(1000)], "id long, n int")
    keys = spark.createDataFrame([(i,) for i in [*range(0, 500, 3), None, 9999]], "id long")
    found = {r.n for r in key_sets.drop_keys(rows, keys, "id").collect()}
    assert found == {i for i in range(1000) if not i % 7 or i % 500 % 3}
    assert key_sets.drop_keys(rows, keys.limit(0), "id").count() == 1000


def test_rows_without_a_partner_are_not_joined(spark):
    rows = spark.range(20_000)
    apart, possible = key_sets.split_by_keys(rows, spark.range(100), "id")
    assert apart.count() + possible.count() == 20_000 and 100 <= possible.count() < 110


def test_repeated_ids_are_removed_without_moving_all_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")], "TransactionID long, City string")
    left = remove_duplicates(rows)
    assert sorted(r.City for r in left.collect()) == ["c", "d", "d"]
    assert "_bits" in left._jdf.queryExecution().toString()
