import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import tillpoint.llm.packing as packing
from texts import ODD, documents, prose

TOKENIZER = packing.tokenizer_file()


@pytest.mark.parametrize("group", [packing.GROUP, 40])
def test_pieces_hold_all_tokens_and_fill_sequences(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    rows = [(i, prose(5 + (i * 37) % 900, i)) for i in range(150)] + [(i, "same text, don't cut!") for i in range(200, 300)]
    rows += [(900, "<|endoftext|> It's ÀÉ x<|STARTOFTEXT|>!"), *[r for r in ODD if r[0] != 905]]
    pieces = packing.tokenize_pieces(documents(spark, rows), TOKENIZER)
    found = packing.pack(pieces, ["doc_id", "piece"]).collect()
    encoder, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc_id, text in rows:
        own = sorted(by_doc.pop(doc_id), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert [(r.piece, r.start) for r in own] == [(i, 2048 * i) for i in range(len(own))]
        assert all(r.length == 2048 for r in own[:-1])
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in found) // 2048) + 1


@pytest.mark.parametrize("remembered", [packing.REMEMBERED, 0])
def test_words_are_encoded_once_and_texts_given_out_in_parts(monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    encoder, words = Tokenizer.from_file(TOKENIZER), packing._Words(TOKENIZER)
    texts = [prose(20, i) for i in range(1200)] + [None, "", "don't ÀÉ x9!?"]

    def encoded():
        parts = list(packing._encode(pa.array(texts), words, 0))
        assert len(parts) == 3
        return [tokens[a:b].tolist() for offsets, tokens in parts for a, b in zip(offsets, offsets[1:])]

    expected = [encoder.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    assert encoded() == expected
    if remembered:
        words.encoder = None  # nothing is left to encode
    assert encoded() == expected


@pytest.mark.parametrize("copies", [1, 50])
def test_plan_is_close_to_the_bound(copies):
    lengths = np.random.default_rng(copies).integers(1, 2049, 3000)
    histogram = np.bincount(lengths, minlength=2049) * copies
    rows = packing.plan_sequences(histogram)
    places = np.zeros(2049, np.int64)
    for length, first, last, _, _ in rows:
        assert places[length] == first <= last
        places[length] = last + 1
    assert (places == histogram).all()
    sequences = max(sequence + last - first + 1 for _, first, last, sequence, _ in rows)
    assert sequences <= 1.02 * (histogram @ np.arange(2049)) / 2048 + 1


def test_empty_table(spark):
    assert packing.pack(packing.tokenize_pieces(documents(spark, []), TOKENIZER), ["doc_id", "piece"]).count() == 0


def test_tokenizer_comes_from_its_folder():
    assert TOKENIZER.startswith(os.environ["TOKENIZER_DIR"])
