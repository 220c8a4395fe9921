"""Byte-pair encoding against the vocabulary's own library, and exact round trips."""

import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer as Library

from larder.llm.byte_pairs import Tokenizer, Transducer, encode_texts, load_definition, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: odd letters, marks, blanks, special tokens and very long words.
ODD = ["", " \n", "It's we'LL 12½ ²", "ΣΑΣ İstanbul ǅ ﬁ", "é ẛ̣", "a<|endoftext|>B <|startoftext|><|end",
       "日本語のテキスト 🙂🙃", "x\x1cy\x85z᠎ w​q﻿", "!!!???...''''s", "a" * 5000, "the" * 3000, "\x00 _a_b"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Library.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_equals_library(library, sf_small):
    own = Tokenizer(load_definition())
    rng = random.Random(3)
    noise = ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0x2FFF)])) for _ in range(200))
             for _ in range(200)]
    texts = pq.read_table(f"{sf_small}/documents.parquet")["text"].to_pylist()
    for text in ODD + noise + [t or "" for t in texts]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text[:80]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_words_leave_the_transducer_early():
    """Only a bounded tail is held back while the word goes on."""
    transducer = Transducer([("a", "b"), ("ab", "ab"), ("abab", "a"), ("b", "b</w>")])
    fed = 0

    def symbols():
        nonlocal fed
        for i in range(10_000):
            fed += 1
            yield "ab"[i % 2]

    first = next(transducer.word(symbols()))
    assert first == "abab" and fed < 20 * transducer.lookahead


def test_round_trip_of_plain_words():
    own = Tokenizer(load_definition())
    assert "".join(own.readable(own.encode("naïve 日本 words"))) == "naïve 日本 words "


def test_digests(spark, library):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([None, *ODD])], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in token_digests(docs).collect()}
    lists = {r.doc_id: r.ids for r in encode_texts(docs).collect()}
    for i, text in enumerate([None, *ODD]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert lists[i] == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert token_digests(docs.limit(0)).count() == 0
