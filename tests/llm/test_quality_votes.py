import random
import tracemalloc

from pyspark.sql import functions as F

from texts import ODD, documents, prose
from tillpoint.llm.quality_votes import TERMS, fit, quality_score


def sample(spark):
    """Made-up prose (label 1) beside shouted and repeated words (label 0)."""
    rows, labels = [], []
    for i in range(240):
        text, junk = prose(80, i), i % 4 == 0
        if junk:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join(w for w in text.split()[:5] for _ in range(16))
        rows.append((i, text))
        labels.append((i, int(not junk), 0))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents(spark):
    docs, labels = sample(spark)
    model = fit(docs, labels.where("doc_id % 5 != 0"))
    scored = docs.select("doc_id", quality_score(docs, model).alias("score")).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert len(scored) == 48
    assert all((r.score >= 0.3) == bool(r.quality) and 0 <= r.score <= 1 for r in scored)


def test_odd_rows_and_missing_labels(spark):
    docs, labels = sample(spark)
    odd = documents(spark, ODD)
    labels = labels.union(spark.createDataFrame([(None, 1, 0), (5, None, 0), (9999, 1, 0)], labels.schema))
    scores = [r[0] for r in odd.select(quality_score(odd, fit(docs, labels))).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    empty = fit(docs, labels.where(F.lit(False)))
    assert {r[0] for r in odd.select(quality_score(odd, empty)).collect()} == {0.5}
    assert odd.limit(0).select(quality_score(odd, empty)).count() == 0


def test_fit_holds_few_copies_of_the_counts(spark):
    docs = documents(spark, [(i, prose(10, i)) for i in range(3000)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    tracemalloc.start()
    try:
        fit(docs, labels)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * 3000 * TERMS * 4
    finally:
        tracemalloc.stop()
