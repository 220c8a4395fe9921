"""Repeated strings and phrases against brute force over small generated corpora."""

import random
from collections import defaultdict

import pytest

from larder.llm.phrase_dedup import remove_known_phrases
from larder.llm.suffix_dedup import drop_repeated_strings, remove_repeated_bytes

SCHEMA = "doc_id long, text string, content string"


def corpus(seed):
    """Made-up texts with copies, shared passages, edits, blanks, nulls and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \t\n", "é", "x" * 500, "ab " * 300, passage, passage + " end", "start " + passage]
    for _ in range(25):
        own = " ".join(word() for _ in range(rng.randint(1, 60)))
        texts += [own, own[: len(own) // 2] + passage + own[len(own) // 2:]]
    texts += texts[9:20] + [t.replace("a b", "a é") for t in texts[20:30]]
    return [(i * 3, t, "other") for i, t in enumerate(texts)]


@pytest.fixture(autouse=True, params=[1, 1 << 16])
def common_runs(request, monkeypatch):
    """With few common runs nearly all repeats are joined, with many nearly none."""
    monkeypatch.setattr("larder.llm.repeat_runs.COMMON_RUNS", request.param)


@pytest.mark.parametrize("largest_group", [2, 20_000])
def test_repeated_bytes_match_brute_force(spark, largest_group):
    rows, length = corpus(1), 40
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=length,
                                                      largest_group=largest_group).collect()}
    starts = defaultdict(int)
    data = {k: (t or "").encode() for k, t, _ in rows}
    for b in data.values():
        for i in range(len(b) - length + 1):
            starts[b[i:i + length]] += 1
    assert len(got) == len(rows)
    for k, b in data.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if starts[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, bytes(got[k].kept)) == (
            len(b), sum(gone), spans, kept)


@pytest.mark.parametrize("largest_group", [2, 20_000])
def test_known_phrases_match_brute_force(spark, largest_group):
    rows, length = corpus(2), 13
    got = {r.doc_id: r for r in remove_known_phrases(spark.createDataFrame(rows, SCHEMA),
                                                     largest_group=largest_group).collect()}
    words = {k: (t or "").split() for k, t, _ in rows}
    owner = {}
    for k in sorted(words):
        for i in range(len(words[k]) - length + 1):
            owner.setdefault(tuple(words[k][i:i + length]), k)
    for k, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if owner[tuple(w[i:i + length])] < k:
                gone[i:i + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g).encode()
        assert (got[k].n_words, got[k].n_removed, bytes(got[k].kept)) == (len(w), sum(gone), kept)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none).count() == remove_known_phrases(none).count() == 0


def test_cleaned_documents_keep_their_columns(spark):
    long = "é" * 150
    rows = [(1, "ä" + long, "s", 151), (2, long + "ö", "s", 151), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = drop_repeated_strings(docs)
    assert got.columns == docs.columns
    # The first byte of "ö" is also that of "é", so it goes with the repeat, and the character with it.
    assert sorted(map(tuple, got.collect())) == [(1, "ä", "s", 1), (2, "", "s", 0), (3, "", None, 0)]
