import numpy as np
import pyarrow as pa

from tillpoint.llm import vector_search


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def expected(rows, cosine=0.9, size=24):
    """Links by comparing all pairs."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if v is not None and len(v) == size and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _ in good]
    unit = np.stack([v / np.linalg.norm(v) for _, v in good])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    root = {i: i for i, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in range(len(ids)):
            low = min([root[ids[a]], *(root[ids[b]] for b in np.flatnonzero(near[a]))])
            changed |= low < root[ids[a]]
            root[ids[a]] = low
    counts = dict(zip(ids, near.sum(axis=1)))
    return {i: (int(counts.get(i, 0)), root[i], root[i] == i) for i in root}


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    draw = np.random.default_rng(1)
    base = draw.standard_normal((500, 24))
    close = base[:60].repeat(3, axis=0) + 0.07 * draw.standard_normal((180, 24))
    hot = base[0] + 0.08 * draw.standard_normal((250, 24))
    rows = [(2000 - i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, close, hot, base[:5], base[:5], 3 * base[5:9]]))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 7, [3e38] * 24]
    rows += [(5000 + i, v, None) for i, v in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_search.near_vectors(table(spark, rows)).collect()}
    wanted = expected(rows)
    assert len(found) == len(rows) and found == wanted
    assert all(found[5000 + i] == (0, 5000 + i, True) for i in range(len(odd)))


def test_finds_every_pair_of_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "SEARCHING", 50)
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((700, 4)) @ draw.standard_normal((4, 64)) + 0.01 * draw.standard_normal((700, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_search.near_vectors(table(spark, rows)).collect()}
    assert found == expected(rows, size=64)


def test_every_length_is_searched(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    draw = np.random.default_rng(4)
    rows, wanted = [], {}
    for size, count in ((24, 100), (16, 80), (8, 20)):
        base = draw.standard_normal((count, size))
        own = [(1000 * size + i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, base[:9], base[:9] + 0.01]))]
        rows, wanted = rows + own, wanted | expected(own, size=size)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_search.near_vectors(table(spark, rows)).collect()}
    assert found == wanted


def test_tasks_hold_a_bounded_number_of_vectors():
    draw = np.random.default_rng(3)
    ids, flags = np.arange(3000), np.ones((3000, 2), bool)
    columns = {"class_id": ids, "copies": ids, "vector": ids, "codes": ids, "error": ids, "list": draw.integers(0, 2, 3000)}
    probes = pa.array([x.tobytes() for x in np.packbits(flags, axis=1)], pa.binary())
    batch = pa.RecordBatch.from_pydict({**columns, "probes": probes})
    sent = pa.Table.from_batches(vector_search._sender(np.array([15, 15]), np.array([30, 30]))([batch]))
    sizes = sent.group_by(["list", "block", "part"]).aggregate([("class_id", "count")]).column("class_id_count").to_pylist()
    assert len(sizes) == 2 * 15 * 30 and max(sizes) < 2 * (100 + 100)


def test_no_usable_vectors(spark):
    assert vector_search.near_vectors(table(spark, [])).count() == 0
    assert [tuple(r) for r in vector_search.near_vectors(table(spark, [(1, None, 1)])).collect()] == [(1, 0, 1, True)]
