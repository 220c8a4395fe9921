"""Packed sequences: every token is there once, in few sequences, also for odd rows and one common length."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.sequence_packing import best_fit, pack, packed_sequences, packing_plan, token_pieces
from larder.llm.vocabularies import parts, vocabulary_path

SCHEMA = "doc_id long, text string, length string, sequence_id string"


def texts():
    """Made-up texts: null, empty, special names, long runs, repeats and a long one."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé,1", k=rng.randint(1, 8))) for _ in range(n))
    return [None, "", "a<|endoftext|>b", " " * 12_000 + "x", "ab" * 3000, words(3000),
            *(words(rng.randint(1, 500)) for _ in range(60)), *["same text"] * 40]


def test_pieces_rebuild_every_document(spark):
    rows = [(i, t, "own", None) for i, t in enumerate(texts())]
    packed = pack(token_pieces(spark.createDataFrame(rows, SCHEMA)))
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokens = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t, *_ in rows}
    pieces = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packed_sequences(packed).collect()}
    for i, ids in tokens.items():
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and [r.length for r in own[1:]] == [1024] * (len(own) - 1)
        assert np.array_equal(np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]), ids)
        for r in own:
            assert r.start == sum(x.length for x in own[:r.piece])
            assert np.array_equal(sequences[r.sequence_id][r.offset:r.offset + r.length], np.frombuffer(r.ids, "<u4"))
    total = sum(map(len, tokens.values()))
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= 1024
    assert len(sequences) <= -(-total // 1024) + 2


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1, 900, 20_000),
    np.where(np.random.default_rng(2).random(9000) < 0.4, 700, np.random.default_rng(3).integers(1, 1024, 9000)),
    np.full(1000, 300), np.array([1024]), np.zeros(0, int)])
def test_plan_holds_all_documents(lengths):
    histogram = np.bincount(lengths, minlength=1025)
    plan = packing_plan(histogram)
    held = np.zeros(1025, int)
    for repeats, contents in plan:
        assert sum(length * times for length, times in contents) <= 1024
        for length, times in contents:
            held[length] += repeats * times
    sequences = sum(repeats for repeats, _ in plan)
    assert np.array_equal(held, histogram)
    assert sequences <= sum(repeats for repeats, _ in best_fit(histogram, 1024))
    if len(lengths) == 20_000:  # many different lengths leave almost no gap
        assert sequences <= 1.0005 * lengths.sum() / 1024


def test_empty_table_and_wrong_lengths(spark):
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA))).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 1025)], "doc_id long, length long"))


def test_parts_join_to_the_text():
    text = "some words, 12 more\n words " * 50
    cut = parts(text, 100)
    assert "".join(cut) == text and len(cut) > 5
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert sum((library.encode(p).ids for p in cut), []) == library.encode(text).ids


def test_checksum_of_ids(spark):
    row = token_pieces(spark.createDataFrame([(1, "hello", "", "")], SCHEMA)).selectExpr("crc32(ids) AS crc", "ids").first()
    assert row.crc == zlib.crc32(row.ids)
