import numpy as np
import pytest

from tillpoint.llm import whitening


def table(spark, vectors, kind="array<double>"):
    return spark.createDataFrame([(i, None if v is None else list(v), "x") for i, v in enumerate(vectors)], f"vec_id long, embedding {kind}, component string")


def checked(spark, rows, kind="array<double>"):
    """The fit, after comparing variances and whitened values with a direct computation."""
    given = table(spark, rows.tolist(), kind)
    model = whitening.fit(given)
    centred = (rows - rows.mean(axis=0)).astype(float)
    _, values, _ = np.linalg.svd(centred, full_matrices=False)
    variances = values[: len(model.variances)] ** 2 / len(rows)
    assert model.variances == pytest.approx(variances, rel=1e-6)
    found = whitening.whiten(given, model).collect()
    assert len(found) == len(rows) * len(variances)
    white = np.zeros((len(rows), len(variances)))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
    assert white == pytest.approx(centred @ model.components / np.sqrt(variances), abs=1e-5)
    assert np.abs(white.T @ white / len(rows) - np.eye(len(variances))).max() < 1e-6
    assert whitening.identity_error(given, model) < 1e-6
    return model


def test_components_of_very_different_size(spark):
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((800, 12)) * 10.0 ** -np.arange(0, 6, 0.5) @ np.linalg.qr(draw.standard_normal((12, 12)))[0]
    assert len(checked(spark, rows + 100).variances) == 12


def test_whole_numbers_far_from_zero(spark):
    rows = np.random.default_rng(2).integers(-40, 40, (500, 8)) * np.arange(1, 9) + 10**9
    model = checked(spark, rows, "array<bigint>")
    assert model.sums == [int(s) for s in rows.sum(axis=0)]


def test_fewer_directions_than_entries(spark):
    draw = np.random.default_rng(3)
    rows = np.c_[draw.standard_normal((60, 3)) @ draw.standard_normal((3, 10)), np.full(60, 7.0)]
    assert len(checked(spark, rows).variances) == 3
    assert len(checked(spark, rows[:3]).variances) == 2


def test_odd_vectors(spark):
    rows = [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0], [1.0, 2.0], [1.0, 2.0]]
    kept = whitening.usable(table(spark, rows))
    assert [r.vec_id for r in kept.collect()] == [5, 6]
    model = whitening.fit(kept)  # all equal: nothing varies
    assert whitening.whiten(kept, model).count() == 0 and whitening.identity_error(kept, model) == 0
    empty = kept.where("false")
    assert whitening.whiten(empty, whitening.fit(empty)).count() == 0
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit(table(spark, [[1.0, 2.0], [1.0]]))
