"""Near-duplicate groups against exact comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from larder.llm import minhash_dedup
from larder.llm.minhash_dedup import near_duplicates, signature


def brute_force(rows):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in rows}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {k: (len(sets[k]), label[k], label[k] == k) for k in sets}


def test_groups_match_all_pairs(spark):
    """Made-up texts: chains of edits, copies, short, blank, missing and long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \n", "one two", "One TWO", "one two three", "É a b c d e", "é a b c d e", "w " * 3000]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(5, 90))]
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(5):
            words = list(words)
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, bands int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_crowded_bands(spark, monkeypatch):
    """Many near-copies of one made-up text around the limit, in several small blocks."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 20)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(90):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            words[rng.randrange(80)] = f"x{rng.random()}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000, np.uint64)
    agree = np.mean([np.mean(signature(values[i:i + 800]) == signature(values[i + 200:i + 1000]))
                     for i in range(0, 2000, 250)])
    assert abs(agree - 0.6) < 0.05


def test_first_shared_band_lists_the_pair():
    """Made-up pairs near the limit: exactly one of the bands that a pair shares lists it."""
    rng = random.Random(9)
    texts = []
    for i in range(600):
        words = [f"w{rng.random()}" for _ in range(60)]
        texts += [" ".join(words), " ".join(words[:50] + [f"x{i}"] + words[51:])]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc", "text"])
    rows = pa.Table.from_batches(minhash_dedup._sketch(iter([batch])))
    rows = rows.append_column("group", rows["doc"])
    bands = np.stack(rows["bands"].to_numpy())
    for i in range(0, len(texts), 2):
        pair = rows.slice(i, 2)
        shared = np.flatnonzero(bands[i] == bands[i + 1])
        listed = [minhash_dedup._rivals(pair.append_column("place", pa.array([int(p)] * 2))).num_rows for p in shared]
        alike = minhash_dedup._alike(*(np.frombuffer(f, np.uint8)[None] for f in pair["face"].to_pylist()))
        assert sum(listed) == (len(shared) > 0 and alike[0, 0] >= minhash_dedup.PROMISING)
