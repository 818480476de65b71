"""Language of texts from the pieces that words can be made of.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so no single segmentation has to be right.  The
probabilities are learned by expectation maximisation: words are shared out
among their segmentations, which gives the expected number of each piece.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import read_documents, split_words
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

SAMPLE = 2000  # texts of each language that are learned from, about
TURNS = 4  # of expectation maximisation
PART = 32  # letters that are cut into pieces at a time; longer words are taken in parts
WORDS = 20_000  # words cut at a time
UNKNOWN = 1e-7  # probability of a letter that the vocabulary lacks, in every language
PRIOR = 200.0  # pieces by which every language leans towards the average of all
WHOLE = 2**20  # expected numbers are added up as multiples of 1 / WHOLE, so that their order doesn't matter
SLOT = np.uint64(47)  # hashes are looked up by their first 17 bits before they are searched for
START = "▁"  # marks the start of a word in the vocabulary
UNDETERMINED = "und"


def read_pieces(path: str) -> list[str]:
    """The lower-case pieces of a SentencePiece vocabulary that consist of letters, and the mark of a word's start."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PART and p == p.lower() and (p.removeprefix(START).isalpha() or p == START))


def fit(docs: DataFrame, pieces: list[str], text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray, dict]:
    """A model: the languages of ``docs`` in order, each piece's probability in each, and the pieces by hash.

    About SAMPLE texts of each language are used, chosen by their hash.  Rows without a
    language or without letters teach nothing.  The model's size depends on the
    number of languages and pieces only.
    """
    named = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    counts = named.groupBy("lang").agg(F.count("*").alias("texts"))
    sample = named.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("text"), "texts") < SAMPLE)
    words = sample.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
    words = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    langs = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]
    table = _hashed(pieces)
    chances = np.full((len(langs), len(pieces)), 1 / max(len(pieces), 1))
    for _ in range(TURNS if langs else 0):
        expected = words.mapInArrow(_expecter(langs, chances, table), "lang int, piece int, n long")
        found = expected.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()  # a row per language and piece
        numbers = np.zeros_like(chances)
        numbers[np.asarray(found.column("lang")), np.asarray(found.column("piece"))] = np.asarray(found.column("n")) / WHOLE
        average = (numbers / numbers.sum(axis=1, keepdims=True).clip(1)).mean(axis=0) + 1e-3 / len(pieces)
        chances = numbers + PRIOR * average / average.sum()
        chances /= chances.sum(axis=1, keepdims=True)
    return langs, chances, table


def language(docs: DataFrame, model: tuple, text_column: str = "text") -> Column:
    """A column with the ``lang`` of each text and its ``score``, the probability that it is that one.

    NULL texts and texts without a letter are ``und`` with score 0, as are all if the model
    knows no language.  Languages are equally likely beforehand; ties go to the first by code point.
    """
    langs, chances, table = model
    held = docs.sparkSession.sparkContext.broadcast((chances, table))

    def tell(texts: pa.Array) -> pa.Array:
        chances, table = held.value
        offsets, codes, words = letters(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        found, score = np.full(len(texts), len(langs)), np.zeros(len(texts))
        if len(words) and langs:
            by_word = np.concatenate([np.stack([np.log(part.forward(own)[0]) for own in chances]) for part in lattices(words, table)], axis=1)
            by_text = np.stack([np.bincount(rows, own[codes], minlength=len(texts)) for own in by_word])
            some = np.diff(offsets) > 0
            found[some] = by_text.argmax(axis=0)[some]
            score[some] = 1 / np.exp(by_text - by_text.max(axis=0)).sum(axis=0)[some]
        names = pa.array([*langs, UNDETERMINED], pa.string()).take(pa.array(found))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    return F.arrow_udf(tell, "lang string, score double")(F.col(text_column))


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of each text as runs of letters in lower case: offsets, codes and vocabulary.

    Runs above PART letters are taken in parts, of which the later ones don't start a word.
    """
    texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[^\p{L}\p{M}]+", " ")
    offsets, codes, vocabulary = split_words(texts)
    words = pc.utf8_lower(pc.utf8_normalize(vocabulary.cast(pa.string()), "NFC")).to_pylist()
    parts, sizes = [], []
    for word in words:
        own = []
        if any(map(str.isalpha, word)):  # not only marks
            word = START + word
            own = [word] if len(word) <= PART else [word[i : i + PART] for i in range(0, len(word), PART)]
        parts += own
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    taken = sizes[codes]
    ends = np.concatenate(([0], np.cumsum(taken)))
    spread = np.repeat(starts[codes] - ends[:-1], taken) + np.arange(ends[-1]) if len(codes) else np.zeros(0, np.int64)
    return ends[offsets], spread, parts


class Lattice:
    """All ways to cut some words into pieces: an edge for each piece that fits somewhere."""

    def __init__(self, lengths: np.ndarray, word: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray):
        self.lengths, self.edges = lengths, (word, start, end, piece)
        self.by_end = np.split(np.argsort(end, kind="stable"), np.cumsum(np.bincount(end, minlength=lengths.max() + 1))[:-1])
        self.by_start = np.split(np.argsort(start, kind="stable"), np.cumsum(np.bincount(start, minlength=lengths.max() + 1))[:-1])

    def forward(self, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability over all segmentations, and that of what stands before each place."""
        word, start, _, piece = self.edges
        own = np.append(chances, UNKNOWN)[piece]
        before = np.zeros((self.lengths.max() + 1, len(self.lengths)))
        before[0] = 1
        for end, edges in enumerate(self.by_end):
            if end:
                before[end] = np.bincount(word[edges], before[start[edges], word[edges]] * own[edges], minlength=len(self.lengths))
        return before[self.lengths, np.arange(len(self.lengths))], before

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used if every word occurs so many times."""
        word, start, end, piece = self.edges
        own = np.append(chances, UNKNOWN)[piece]
        whole, before = self.forward(chances)
        after = np.zeros_like(before)
        after[self.lengths, np.arange(len(self.lengths))] = 1
        for edges in self.by_start[::-1]:
            if len(edges):
                at = start[edges[0]]
                after[at] += np.bincount(word[edges], after[end[edges], word[edges]] * own[edges], minlength=len(self.lengths))
        used = before[start, word] * own * after[end, word] * (times / whole)[word]
        known = piece >= 0
        return np.bincount(piece[known], used[known], minlength=len(chances))


def lattices(words: list[str], table: dict) -> Iterator[Lattice]:
    """The segmentations of ``words``, WORDS at a time."""
    for first in range(0, len(words), WORDS):
        part = words[first : first + WORDS]
        signs = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        word = np.repeat(np.arange(len(part)), lengths)
        place = np.arange(len(signs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at, hashes, edges = np.arange(len(signs)), np.zeros(len(signs), np.uint64), []
        for size, (keys, pieces, marked) in table.items():
            inside = place[at] + size <= lengths[word[at]]
            at, hashes = at[inside], hashes[inside]
            hashes = _extended(hashes, signs[at + size - 1])
            maybe = np.flatnonzero(marked[hashes >> SLOT])
            found = np.searchsorted(keys, hashes[maybe])
            hit = keys[found] == hashes[maybe]
            edges.append((at[maybe[hit]], np.full(hit.sum(), size), pieces[found[hit]]))
            if size == 1:
                known = np.zeros(len(signs), bool)
                known[edges[0][0]] = True
                missing = np.flatnonzero(~known)
                edges.append((missing, np.ones(len(missing), np.int64), np.full(len(missing), -1)))
        at, size, piece = (np.concatenate(x) for x in zip(*edges))
        yield Lattice(lengths, word[at], place[at], place[at] + size, piece)


def _hashed(pieces: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: the sorted hashes of the pieces, their numbers, and the slots that any of them takes."""
    table = {}
    for size in range(1, max(map(len, pieces)) + 1):
        own = np.array([i for i, piece in enumerate(pieces) if len(piece) == size], np.int64)
        signs = np.frombuffer("".join(pieces[i] for i in own).encode("utf-32-le"), np.uint32).reshape(len(own), size)
        hashes = np.zeros(len(own), np.uint64)
        for column in signs.T:
            hashes = _extended(hashes, column.astype(np.uint64))
        order = np.argsort(hashes)
        marked = np.zeros(2**17, bool)
        marked[hashes >> SLOT] = True
        # The last key ends every search.
        table[size] = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(own[order], -1), marked
    return table


def _extended(hashes: np.ndarray, signs: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (hashes + signs) * np.uint64(0x9E3779B97F4A7C15)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts of each language."""
    for batch in batches:
        encoded = batch.column("lang").dictionary_encode()
        langs = np.asarray(encoded.indices)
        offsets, codes, words = letters(batch.column("text"))
        if len(codes):
            pairs, n = np.unique(np.repeat(langs, np.diff(offsets)).astype(np.int64) * len(words) + codes, return_counts=True)
            lang, word = np.divmod(pairs, len(words))
            columns = [encoded.dictionary.take(pa.array(lang)), pa.array(words, pa.string()).take(pa.array(word)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def _expecter(langs: list[str], chances: np.ndarray, table: dict):
    """Expected numbers of pieces in each language, given counted words."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(pc.index_in(batch.column("lang"), pa.array(langs, pa.string())))
            for lang in np.unique(own):
                rows = pa.array(np.flatnonzero(own == lang))
                words, times = batch.column("word").take(rows).to_pylist(), np.asarray(batch.column("n").take(rows))
                numbers, first = np.zeros(chances.shape[1]), 0
                for part in lattices(words, table):
                    numbers += part.expected(chances[lang], times[first : first + WORDS])
                    first += WORDS
                used = np.flatnonzero(numbers)
                columns = [np.full(len(used), lang, np.int32), used.astype(np.int32), np.rint(numbers[used] * WHOLE).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "piece", "n"])

    return expect


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark, data_dir):
    """Every document's language, learned from four fifths of those with a known one; the rest is held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs.where(~held_out), read_pieces(vocabulary_file()))
    found = docs.select("doc_id", held_out.alias("held_out"), language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
