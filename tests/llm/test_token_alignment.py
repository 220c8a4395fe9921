"""Aligned tokens of two vocabularies against a token-by-token version."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm.token_alignment import PerfectHash, token_links
from larder.llm.vocabularies import vocabulary_path

SCHEMA = "doc_id long, text string, row string, n_a string"


def texts():
    """Made-up texts with control characters, special names, other scripts, long runs and repeats."""
    rng = random.Random(7)
    words = [" ".join("".join(rng.choices("abcdeéß,1", k=rng.randint(1, 8))) for _ in range(rng.randint(1, 90)))
             for _ in range(40)]
    return [None, "", " ", "  two\n\nlines ", "a<|endoftext|>b </s><s>", "▁not kept", "日本語 и русский 😀", "\x00\x7f",
            " " * 11_000 + "x", *words, *words[:5]]


def direct(rows):
    """Walk both token lists of every text side by side."""
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    found, counts = [], Counter()
    for key, text in rows:
        ends, ids = [[], []], [[], []]
        if text and "▁" not in text:
            one = library.encode(" " + text, add_special_tokens=False)
            # Characters that several tokens share end in the last of them, so count bytes by name.
            ids = [one.ids, pieces.encode(text)]
            sizes = [[len(token) for token in one.tokens],
                     [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1]]]
            ends = [np.cumsum(size).tolist() for size in sizes]
            assert ends[0][-1] == ends[1][-1] == len(text.encode()) + 1
        links, groups, i, j, first = [], [], 0, 0, (0, 0)
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            a, b = ends[0][i], ends[1][j]
            i, j = i + (a <= b), j + (b <= a)
            if a == b:
                groups.append("|".join(",".join(map(str, side[s:e])) for side, s, e in zip(ids, first, (i, j))))
                first = i, j
        counts.update(links)
        found.append((key, len(ids[0]), len(ids[1]), ";".join(groups), len(groups), links))
    best = {b: max(n for (_, x), n in counts.items() if x == b) for b in {b for _, b in counts}}
    return sorted((key, a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "") for key, a, b, groups, n, links in found)


@pytest.mark.parametrize("part_pairs", [50, 1 << 21])
def test_links_match_direct_walk(spark, part_pairs):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, token_links(docs, part_pairs=part_pairs).collect())) == direct(rows)


def test_no_tokens_at_all(spark):
    assert token_links(spark.createDataFrame([], SCHEMA)).count() == 0
    row = token_links(spark.createDataFrame([(None, None, "", "")], SCHEMA)).first()
    assert tuple(row) == (None, 0, 0, 0, 0, 0, 0, "")


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(8).integers(0, 1 << 60, 200_000)).astype(np.uint64)
    number = PerfectHash(keys)
    assert np.array_equal(np.sort(number(keys)), np.arange(len(keys)))
    assert number(np.array([5], np.uint64))[0] < len(keys)
    assert not len(PerfectHash(keys[:0])(keys[:0]))
