import re
from collections import defaultdict

import pytest

import tillpoint.llm.mixing as mixing
from texts import ODD, documents, prose


def fair_targets(sizes):
    """Targets found by sharing out again and again."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2.0 * sizes[s] if full else unit * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


@pytest.mark.parametrize("shard", [mixing.SHARD, 3_000])
def test_sources_meet_their_targets(spark, monkeypatch, shard):
    monkeypatch.setattr(mixing, "SHARD", shard)
    rows = [(i, prose(20 + i % 90, i), ["hot", "b", None, "c", "é", "tiny"][0 if i % 3 else i // 3 % 6]) for i in range(600)]
    rows += [(*row, "odd") for row in ODD]
    plan = mixing.mix_plan(documents(spark, rows))
    found = plan.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, plan.collect()))
    assert len(found) == len(rows)
    source, sizes, taken, reported = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), {}
    for doc_id, text, name in rows:
        sizes[name] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        taken[source[r.doc_id]] += r.taken
        reported[source[r.doc_id]] = r.target
    targets = fair_targets(sizes)
    assert reported == pytest.approx(targets)
    for name, target in targets.items():
        assert abs(taken[name] - target) <= mixing.BLOCK * (1 + -(-sizes[name] // shard) * 2)


def test_many_sources_of_similar_size(spark):
    sizes = {f"s{i:02}": 1000 + 7 * i for i in range(20)}
    given = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(given).collect()}
    assert found == pytest.approx(fair_targets(sizes)) and min(found.values()) > 0
    rows = [(i, prose(40, i), f"s{i % 20:02}") for i in range(400)]
    assert sum(r.taken for r in mixing.mix_plan(documents(spark, rows)).collect()) == pytest.approx(1.5 * 400 * 40, rel=0.05)


def test_other_columns_may_bear_any_name(spark):
    docs = documents(spark, [(i, prose(30, i)) for i in range(20)])
    extra = {name: docs.doc_id for name in ("id", "size", "taken", "row", "words", "before", "_id")}
    found = mixing.mixed(docs.withColumns(extra))
    assert found.columns == docs.columns + list(extra)
    rows = found.collect()
    assert len(rows) >= 20 and all(r.taken == r.doc_id == r["_id"] for r in rows)


def test_blocks_go_to_the_highest_quotients(spark):
    for blocks in (0, 1, 7, 100, 1001):
        weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 23.0}
        claims = spark.createDataFrame(list(weights.items()), "name string, weight double").selectExpr("*", f"{blocks}L as blocks")
        found = {r.name: r.quota for r in mixing.apportion(claims, "name", "weight", "blocks").collect()}
        best = sorted(((-w / (2 * i + 1), n, i) for n, w in weights.items() if w for i in range(blocks)))[:blocks]
        assert found == {n: sum(b[1] == n for b in best) for n in weights}


def test_empty_table(spark):
    assert mixing.mix_plan(documents(spark, [])).count() == 0
