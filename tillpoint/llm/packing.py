"""Packing tokenized documents into training sequences of fixed length.

Only the histogram of piece lengths is planned, so planning costs the same for
any number of documents.  Patterns of one to three lengths that fill a sequence
exactly are enumerated; non-negative least squares fits how often to repeat
each of them to the histogram; the counts are rounded down, and the lengths left
over are packed best fit, longest first.  Pieces then take the planned places
of their length in order.
"""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm import common
from tillpoint.llm.common import read_documents, split_words
from tillpoint.sources.sinks import materialize

for _module in (sys.modules[__name__], common):
    cloudpickle.register_pickle_by_value(_module)

LENGTH = 2048  # tokens in a sequence
SWEEPS = 3  # passes of the least-squares fit over all patterns
GROUP = 1_000_000  # pieces that are numbered together, about
GATHERED = 6_000_000  # bytes of text that are tokenized together, about; each of their words is looked at once
REMEMBERED = 1_000_000  # words whose token ids a task remembers, about


def tokenize_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0, ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``piece`` from 0, ``start`` in the
    document's tokens, ``length``, the token ``ids`` (if asked for) and their ``ids_crc32``.

    ``tokenizer`` is the path of a tokenizer file, readable by every executor,
    whose tokens span neither white space nor a letter and a mark.  ``end_id`` ends each document.  Only
    documents above ``length`` tokens are cut, and only their last piece is shorter.
    NULL and blank texts consist of the end token.
    """

    def cut(batches):
        words = _Words(tokenizer)
        for batch in _gathered(batches):
            first = 0
            for offsets, tokens in _encode(batch.column("text"), words, end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // length)
                rows = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = offsets[rows] + piece * length
                ends = np.minimum(starts + length, offsets[rows + 1])
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [batch.column("id").take(pa.array(first + rows)).cast(pa.int64()), piece.astype(np.int32), piece * length, ends - starts, np.array(sums, np.int64)]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if ids:  # pieces follow each other without gaps
                    columns.append(pa.ListArray.from_arrays(np.append(starts, ends[-1:]).astype(np.int32), pa.array(tokens.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
                first += len(sizes)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def _gathered(batches):
    """Batches put together until their texts take GATHERED bytes."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.column("text").nbytes
        if size > GATHERED:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class _Words:
    """Token ids of words.  A word is encoded when it first comes up and then remembered."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(tokenizer)
        suffix = getattr(self.encoder.model, "end_of_word_suffix", None)
        vocabulary = self.encoder.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it the ids of each of the distinct ``words`` start and how many they are."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        new = np.asarray(at.is_null())
        at = np.asarray(at.fill_null(0)).astype(np.int64)
        if new.any():
            order, ids, sizes = self._encode_new(words.filter(pa.array(new)))
            at[np.flatnonzero(new)[order]] = len(self.known) + np.arange(len(order))
            self.known = pa.concat_arrays([self.known, words.filter(pa.array(new)).take(pa.array(order))])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return self.ids, self.starts[at], self.sizes[at]

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the words, their ids in that order, and how many ids each has.

        Words of letters only are encoded in long lines, in which some tokens tell that a word ends.
        """
        letters = np.asarray(pc.utf8_is_alpha(words)) & self.ends_word.any()
        single, plain = [np.flatnonzero(~letters)], np.flatnonzero(letters)
        found, order, sizes = [], [], []
        for start in range(0, len(plain), 1000):
            line = plain[start : start + 1000]
            text = " ".join(words.take(pa.array(line)).to_pylist())
            ids = np.array(self.encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(line):
                found.append(ids)
                order.append(line)
                sizes.append(np.diff(ends, prepend=0))
            else:  # some word falls into parts, as those with a letter that has no one-letter lower case
                single.append(line)
        order.append(np.concatenate(single))
        for start in range(0, len(order[-1]), 5000):  # the tokenizer's own results take far more memory than the ids
            line = words.take(pa.array(order[-1][start : start + 5000])).to_pylist()
            encoded = [e.ids for e in self.encoder.encode_batch_fast(line, add_special_tokens=False)]
            found.append(np.array([i for own in encoded for i in own], np.uint32))
            sizes.append(np.array([len(own) for own in encoded], np.int64))
        return np.concatenate(order), np.concatenate(found), np.concatenate(sizes)


def _encode(texts: pa.Array, words: _Words, end_id: int):
    """Token ids of all texts in a row, with the offset of each text; some texts at a time.

    Each distinct word is looked at once, apart from the marks that end it:
    a tokenizer of words never joins a letter and a mark.
    """
    offsets, codes, vocabulary = split_words(texts)
    stems = pc.replace_substring_regex(vocabulary, r"^(.*\p{L})[.,!?;:*#$%&|]+$", r"\1")
    marked = pc.not_equal(stems, vocabulary)
    marks = pc.replace_substring_regex(vocabulary.filter(marked), r"^.*\p{L}", "")
    parts = pa.concat_arrays([stems, marks]).dictionary_encode()
    ids, starts, sizes = words.encode(parts.dictionary)
    # One more part for words without marks: nothing.
    by_word = np.full((len(vocabulary), 2), len(starts), np.int64)
    by_word[:, 0] = np.asarray(parts.indices)[: len(vocabulary)]
    by_word[np.asarray(marked), 1] = np.asarray(parts.indices)[len(vocabulary) :]
    ids, ends = _strung(by_word.ravel(), ids, np.append(starts, 0), np.append(sizes, 0))
    # One more word: the end token, which follows the last word of each text.
    ids, starts, sizes = np.append(ids, np.uint32(end_id)), ends[::2], np.append(np.diff(ends[::2]), 1)
    for first in range(0, len(texts), 500):
        own = offsets[first : first + 501]
        read = np.insert(codes[own[0] : own[-1]], own[1:] - own[0], len(vocabulary))
        tokens, ends = _strung(read, ids, starts, sizes)
        yield ends[own - own[0] + np.arange(len(own))], tokens


def _strung(read: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the parts numbered in ``read``, one part after another, and the offset of each part."""
    many = sizes[read]
    ends = np.concatenate(([0], np.cumsum(many)))
    at = np.repeat(starts[read] - ends[:-1], many)
    at += np.arange(len(at))
    return ids[at], ends


def pack(pieces: DataFrame, key: list[str], length: int = LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    ``pieces`` has a ``length`` column from 1 to ``length``; ``key`` orders the
    pieces of one length.  Sequences are filled from offset 0 without gaps.  Further
    columns are kept, but none may be named like the two that are added.
    """
    if {"sequence_id", "offset"} & {name.lower() for name in pieces.columns}:
        raise ValueError("pieces have a column sequence_id or offset already")
    spark = pieces.sparkSession
    counted = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``length`` rows
    histogram = np.zeros(length + 1, np.int64)
    histogram[list(counted)] = list(counted.values())
    slots = spark.createDataFrame(plan_sequences(histogram), "length long, first long, last long, sequence long, offset long")
    # Number the pieces of each length from 0.  Common lengths are numbered in groups.
    groups = int(histogram.sum() // GROUP) + 1
    # The row travels as one value, so that its columns can't clash with those below.
    grouped = pieces.select(F.struct(*pieces.columns).alias("row"), "length", F.struct(*key).alias("key"), F.pmod(F.xxhash64(*key), F.lit(groups)).alias("group"))
    sizes = grouped.groupBy("length", "group").count()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("key")) - 1
    numbered = grouped.withColumn("number", number).join(sizes, ["length", "group"]).withColumn("number", F.col("number") + F.col("before"))
    # A length's places by number; as many rows as the histogram has bins, whatever the data.
    by_length = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "offset"))).alias("slots"))
    found = F.filter("slots", lambda s: F.col("number").between(s["first"], s["last"]))[0]
    return (
        numbered.join(F.broadcast(by_length), "length")
        .withColumn("slot", found)
        .select("row.*", (F.col("slot.sequence") + F.col("number") - F.col("slot.first")).alias("sequence_id"), F.col("slot.offset").alias("offset"))
    )


def plan_sequences(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Each row ``(length, first, last, sequence, offset)`` places the pieces
    number ``first`` to ``last`` of a length at ``offset`` in the sequences from
    ``sequence`` on, one each.
    """
    left, plans = histogram.copy(), []
    for pattern, count in fit_patterns(histogram):
        count = min([count, *(left[size] // pattern.count(size) for size in set(pattern))])
        if count > 0:
            np.subtract.at(left, list(pattern), count)
            plans.append((pattern, int(count)))
    plans += best_fit(left)
    used, rows, sequence = np.zeros_like(histogram), [], 0
    for pattern, count in plans:
        offset = 0
        for size in pattern:
            rows.append((int(size), int(used[size]), int(used[size]) + count - 1, sequence, offset))
            used[size] += count
            offset += int(size)
        sequence += count
    return rows


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of one to three lengths that fill a sequence, with their repeat counts.

    In patterns of three, one length takes over half a sequence: short pieces are
    better kept to fill up long ones than spent on each other.
    Coordinate descent on the least squares between the histogram and what
    the patterns use: each count in turn takes its best value that isn't negative.
    """
    length = len(histogram) - 1
    present = [int(s) for s in np.flatnonzero(histogram)]
    held = set(present)
    patterns = [(length,)] * (length in held)
    patterns += [(length - s, s) for s in present if 2 * s <= length and length - s in held]
    patterns += [
        (length - a - b, b, a)
        for i, a in enumerate(present)
        for b in present[i : bisect_left(present, (length + 1) // 2 - a)]
        if length - a - b in held
    ]
    rest, counts = histogram.astype(float).tolist(), [0.0] * len(patterns)
    norms = [sum(p.count(s) ** 2 for s in set(p)) for p in patterns]
    for _ in range(SWEEPS):
        for i, pattern in enumerate(patterns):
            step = sum([rest[s] for s in pattern]) / norms[i]
            step = max(step, -counts[i])
            if step:
                counts[i] += step
                for s in pattern:
                    rest[s] -= step
    return [(p, int(c)) for p, c in zip(patterns, counts) if c >= 1]


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    length = len(histogram) - 1
    opened: dict[int, list] = {}  # room left -> [pattern, count] of sequences with that room
    rooms: list[int] = []
    for size in range(length, 0, -1):
        left = int(histogram[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                fits = length // size
                placed = [((size,) * fits, left // fits), ((size,) * (left % fits), 1)]
                left = 0
            else:
                room = rooms[at]
                pattern, count = opened[room].pop()
                if not opened[room]:
                    rooms.pop(at)
                many = min(room // size, left)
                times = min(count, left // many)
                placed = [(pattern + (size,) * many, times), (pattern, count - times)]
                left -= many * times
            for pattern, count in placed:
                if count and pattern:
                    room = length - sum(pattern)
                    if not opened.get(room):
                        opened[room] = []
                        insort(rooms, room)
                    opened[room].append((pattern, count))
    return [plan for plans in opened.values() for plan in plans]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark, data_dir):
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = materialize(tokenize_pieces(read_documents(spark, data_dir), tokenizer_file(), ids=False), "pieces")
    return pack(pieces, ["doc_id", "piece"])
