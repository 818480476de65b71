from collections import defaultdict

import corpus_pipeline
from texts import ODD, documents, edited, prose


def test_each_stage_takes_effect(spark, tmp_path):
    base = prose(200, 1)
    rows = [(i, prose(60 + i, i), "a" if i % 2 else None) for i in range(2, 80)]
    rows += [(100 + i, edited(base, i % 3, i), "b") for i in range(12)]  # near copies
    rows += [(200 + i, prose(60, 200 + i).upper().replace(" ", "!! "), "b") for i in range(30)]  # made-up junk
    rows += [(300, f"{prose(50, 300)} write to ann.b42@mail8.example.com {prose(50, 301)}", "b")]  # made-up address
    docs = documents(spark, rows + ODD)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(not 200 <= r[0] < 300), 0) for r in rows if r[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        results.append(docs.collect())
    good, single, private, mix, packed = results
    assert not {r.doc_id for r in good} & set(range(200, 230)) and {r[0] for r in rows if not 200 <= r[0] < 300} <= {r.doc_id for r in good}
    assert {r.doc_id for r in single} & set(range(100, 112)) == {100} and {r.doc_id for r in single} >= set(range(2, 80))
    assert len(private) == len(single) and not any("ann.b42@" in (r.text or "") for r in private)
    taken, whole = defaultdict(int), {r.doc_id: (r.text or "").split() for r in private}
    for r in mix:
        assert r.text.split() == whole[r.doc_id][: len(r.text.split())] and r.n_chars == len(r.text)
        taken[r.doc_id] += len(r.text.split())
    assert abs(sum(taken.values()) - 1.5 * sum(map(len, whole.values()))) < 100
    assert all(taken[d] <= 2 * len(whole[d]) for d in taken)
    assert {r.doc_id for r in packed} == set(taken)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(packed)


def test_repeated_deliveries_leave_one_row(spark):
    first, second, third = (prose(60, i) for i in range(3))
    rows = [(1, first), (1, first), (1, second), (2, third), (2, third), (3, third), (None, "one"), (None, "one")]
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, "one"), (0, "one"), (1, first), (1, second), (2, third)])


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
