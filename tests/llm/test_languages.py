import os
import random

import numpy as np
import pytest

from texts import ODD
from tillpoint.llm import languages
from tillpoint.llm.common import read_documents


def all_segmentations(word, chances):
    """The probability of a word by listing every way to cut it."""
    if not word:
        return 1.0
    return sum(chances.get(word[:i], languages.UNKNOWN * (i == 1)) * all_segmentations(word[i:], chances) for i in range(1, len(word) + 1))


def uses(word, chances, used=()):
    """Every segmentation with its probability."""
    if not word:
        yield used, 1.0
    for i in range(1, len(word) + 1):
        own = chances.get(word[:i], languages.UNKNOWN * (i == 1))
        if own:
            yield from ((pieces, own * rest) for pieces, rest in uses(word[i:], chances, (*used, word[:i])))


def test_forward_sums_all_segmentations():
    draw = random.Random(1)
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "cab", "bcabc"]
    chances = np.array([draw.random() for _ in pieces])
    named = dict(zip(pieces, chances))
    words = ["▁" + "".join(draw.choice("abcd") for _ in range(n)) for n in (1, 2, 3, 5, 8, 9) for _ in range(4)]
    (lattice,) = languages.lattices(words, languages._hashed(pieces))
    assert lattice.forward(chances)[0] == pytest.approx([all_segmentations(w, named) for w in words])
    times, wanted = np.arange(1, len(words) + 1), dict.fromkeys(pieces, 0.0)
    for word, n in zip(words, times):
        ways = list(uses(word, named))
        for used, chance in ways:
            for piece in set(used) & set(pieces):
                wanted[piece] += n * used.count(piece) * chance / sum(c for _, c in ways)
    assert lattice.expected(chances, times) == pytest.approx(list(wanted.values()))


def test_held_out_documents(spark, sf001):
    found = languages.document_languages(spark, sf001).join(read_documents(spark, sf001), "doc_id").where("held_out").collect()
    right = [r.lang == r.lang_pred for r in found]
    assert len(right) > 100 and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    known = [("a", "rosa mara sola " * 20), ("a", None), ("b", "kritz wutzk ztrik " * 20), (None, "kritz"), ("c", "123 !?"), ("c", None)]
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in known], "text string, lang string, score int")
    model = languages.fit(docs, languages.read_pieces(languages.vocabulary_file()))
    assert model[0] == ["a", "b"]
    texts = ["Sola, rosa!", "KRITZ\nztrik", None, "", " 12 \t", "́", "漢字", "x" * 100_000, *(t for _, t in ODD)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    found = [r.found for r in rows.select("doc_id", languages.language(rows, model).alias("found")).orderBy("doc_id").collect()]
    assert [r.lang for r in found[:6]] == ["a", "b", "und", "und", "und", "und"]
    assert all((r.lang == "und") == (r.score == 0) for r in found) and all(r.lang != "und" for r in found[6:8])
    nothing = languages.fit(docs.where("false"), languages.read_pieces(languages.vocabulary_file()))
    assert [r[0].lang for r in docs.select(languages.language(docs, nothing)).collect()] == ["und"] * len(known)
    assert docs.where("false").select(languages.language(docs, model)).count() == 0
