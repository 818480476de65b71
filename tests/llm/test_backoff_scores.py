import math
import re
from collections import Counter

import pytest

import tillpoint.llm.backoff_scores as module
from texts import ODD, documents, prose


@pytest.mark.parametrize("frequent", [module.FREQUENT, 300])
def test_matches_direct_scoring(spark, monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    rows = [(i, prose(10 + i, i, 60 if i % 2 else 4000).replace("wa", "WA")) for i in range(80)] + [r for r in ODD if r[0] != 905]
    docs = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in rows}
    total = sum(map(len, docs.values()))
    pairs = {i: Counter(zip([0, *words], words)) for i, words in docs.items()}
    seen = sum(pairs.values(), Counter())
    first, second = Counter(), Counter()
    for (a, b), n in seen.items():
        first[a] += n
        second[b] += n
    found = {r.doc_id: r for r in module.backoff_scores(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, own in pairs.items():
        own_first = Counter()
        for (a, _), n in own.items():
            own_first[a] += n
        logs = [n * math.log((seen[p] - n) / (first[p[0]] - own_first[p[0]]) if seen[p] > n else 0.4 * second[p[1]] / total) for p, n in own.items()]
        assert found[i].n_words == len(docs[i])
        assert found[i].score == (pytest.approx(sum(logs) / len(docs[i])) if logs else None)


def test_unseen_words_score_below_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(module, "FREQUENT", 300)
    rows = [(i, prose(200, i)) for i in range(40)] + [(99, " ".join(f"unseen{i}" for i in range(200)))]
    found = {r.doc_id: r.score for r in module.backoff_scores(documents(spark, rows)).collect()}
    assert found.pop(99) < min(found.values())


def test_repeated_ids_and_empty_table(spark):
    assert module.backoff_scores(documents(spark, ODD)).count() == len(ODD)
    assert module.backoff_scores(documents(spark, [])).count() == 0
