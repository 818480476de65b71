import itertools
import re

import pytest

from texts import ODD, documents, edited, prose
from tillpoint.llm.components import connected_components
from tillpoint.llm.near_duplicates import near_duplicates


def expected(rows, words, percent):
    """Components by comparing all pairs of full shingle sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = []
    for group in range(12):
        base = prose(120 + 15 * group, group)
        rows += [(20 * group + 14 - i, edited(base, i % 6, 100 * group + i), "hot") for i in range(14)]
    rows += [(2000 + i, prose(60, 500 + i)) for i in range(40)] + ODD
    found = near_duplicates(documents(spark, rows), words, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, words, percent)


def test_large_group_in_tiles(spark, monkeypatch):
    import tillpoint.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2_000)
    base = prose(200, 1)
    rows = [(i, edited(base, i % 9, i)) for i in range(60)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, 5, 80)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 400).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 800), (800, None), (7, 7)], "a long, b long"))
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 401)}, 800: 800, 900: 800}
