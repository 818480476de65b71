"""Small document tables built inside the tests; all text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join("w" + "".join("abcdefghij"[int(c)] for c in str(draw.randrange(vocabulary))) for _ in range(words))


def edited(text: str, edits: int, seed: int) -> str:
    """``text`` with ``edits`` of its words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for i in draw.sample(range(len(words)), edits):
        words[i] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


# Rows that every operator has to take: missing, blank, short, repeated and very long texts.
ODD = [(901, None), (902, ""), (903, " \t\n "), (904, "one"), (905, "one"), (905, "one"), (906, "ä ö ü\n\n|"), (907, "x " * 30_000), (908, "y" * 100_000)]
