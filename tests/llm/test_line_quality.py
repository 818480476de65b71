import re
from collections import Counter

from texts import ODD, documents, prose
from tillpoint.llm.line_quality import MAX_DOCUMENTS, judge_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_verdicts(spark):
    shared = prose(30, 99)
    rows = [(i, f"{shared}\n{prose(40, i)}\n{prose(9, i)}", "a") for i in range(MAX_DOCUMENTS + 5)]  # boilerplate and own text
    rows += [(100 + i, f"{shared.upper()}\n{prose(9, 100 + i)}", "a") for i in range(3)]  # hardly anything else
    rows += [(200 + i, f"{shared}\n{prose(9, 200 + i)}", "b") for i in range(3)]  # same line on a quiet host
    rows += [(300 + i, f"{prose(50, 7)}\n{prose(50, 8)}", None) for i in range(60)]  # copies of one text
    period = prose(13, 5)
    rows += [(400, " ".join([period] * 9)), (401, f"{prose(90, 1)} {period} | x# {period}\n\nä ö\nä ö\n"), (402, "a b c d e f g h " * 2 + prose(40, 3))]
    rows += ODD
    found = judge_lines(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        expected = statistics(texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.id
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed and not 100 <= r.id < 200), r.id
        if r.id < 200:
            assert r.text == texts[r.id].split("\n", 1)[1] and r.shared_words == 30
        else:
            assert r.text == texts[r.id] and r.shared_words == 0


def test_few_words_left(spark):
    shared = prose(30, 99)
    rows = [(i, f"{shared}\n{prose(15 + i % 2 * 5, i)}") for i in range(MAX_DOCUMENTS + 5)]
    assert all(r.kept == (r.id % 2 == 1) for r in judge_lines(documents(spark, rows)).collect())


def test_empty_table(spark):
    assert judge_lines(documents(spark, [])).count() == 0
