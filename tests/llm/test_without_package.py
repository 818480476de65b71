"""Python on executors works where only Spark's driver has this package."""

import os
import subprocess
import sys
from pathlib import Path

import tillpoint

SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
import numpy as np
from tillpoint.llm import languages, near_duplicates, prefix_trie, quality_votes, vector_search, whitening
from tillpoint.session import build_session, ensure_checkpoint_dir

spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
ensure_checkpoint_dir(spark, tempfile.mkdtemp())

def found(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("tillpoint") is not None))

assert {r.id for r in spark.range(4).mapInPandas(found, "id long").collect()} == {0}
vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).standard_normal((40, 8)))], "vec_id long, embedding array<double>")
assert vector_search.near_vectors(vectors).count() == 40
assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 320
docs = spark.createDataFrame([(i, f"some words of text {i}", "en") for i in range(30)], "doc_id long, text string, lang string")
model = quality_votes.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"))
assert docs.select(quality_votes.quality_score(docs, model).alias("s")).where("s >= 0").count() == 30
model = languages.fit(docs, languages.read_pieces(languages.vocabulary_file()))
assert docs.select(languages.language(docs, model).alias("l")).where("l.lang = 'en'").count() == 30
assert near_duplicates.near_duplicates(docs).count() == 30
assert prefix_trie.prefix_trie(docs.selectExpr("doc_id as conv_id", "1 as turn", "'a' as role", "text")).count() == 31
print("all done")
"""


def test_executors_without_this_package(tmp_path):
    (tmp_path / "job.py").write_text(SCRIPT)
    package = str(Path(tillpoint.__file__).parent.parent)
    # Executors inherit this path, so the package must not be on it.
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(package))
    env = os.environ | {"PYTHONPATH": path}
    run = subprocess.run([sys.executable, "job.py", package], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all done" in run.stdout, run.stderr[-3000:]
