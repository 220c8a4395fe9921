"""Leak detection, language and quality models, and vector search on small made-up rows."""

import random
from itertools import combinations

import numpy as np

from larder.llm.decontaminate import benchmark_leaks, drop_leaks
from larder.llm.language_id import fit_languages, held_out, languages
from larder.llm.neighbours import nearest
from larder.llm.quality import FactorisationMachine, quality_scores

TEXTS = "doc_id long, text string, lang string, score double"


def test_leaks_with_other_values(spark):
    question = ("A shop sells pens. In June Anna buys 12 pens for 3 dollars each and gives 12 of them away, "
                "how much money did she spend on all of the pens?")
    other = question.replace("12", "40").replace("Anna", "Maria").replace("dollars", "euros")
    texts = [question, "so then " + other.upper().replace("MARIA", "Maria").replace("JUNE", "June") + " right",
             other.replace("gives 40", "gives 41"), None, "", "A shop sells pens.", "7 " * 500]
    docs = spark.createDataFrame([(i, t, None, 0.0) for i, t in enumerate(texts)], TEXTS)
    benchmark = spark.createDataFrame([(5, question), (6, None), (7, "")], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_leaks(docs, benchmark, keys_at_once=5).collect()}
    assert got[0].matched == got[0].windows and 1 in got and not {3, 4, 5, 6} & set(got)
    # Other fillings than the question's make windows with both numbers inconsistent.
    assert 2 not in got or got[2].matched < got[0].matched
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == set(range(7)) - set(got)
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_made_of_values(spark):
    """Made-up question of numbers, names and units: a copy is found, other values are not."""
    question = "Add 3 m, 14 m, 15 m, 92 m, 65 m, 35 m, 89 m and 79 m in Oslo, Rome, Paris and Bonn."
    texts = ["see: " + question + " Thanks", question.replace("9", "8").replace("5", "6")]
    docs = spark.createDataFrame([(i, t, None, 0.0) for i, t in enumerate(texts)], TEXTS)
    benchmark = spark.createDataFrame([(5, question)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == {0} and got[0].matched == got[0].windows == 12


def test_short_questions_drop_no_clean_documents(spark):
    """Made-up short questions: chance matches stay, whole questions and lists of short ones go."""
    short = ["Who wrote Hamlet?", "Who wrote Emma?", "Who painted Guernica?", "Where is Oslo?", "Why?"]
    longer = "What is the name of the river that flows through Paris?"
    texts = ["We asked who wrote Dracula and why.", "Nobody knows who wrote Hamlet, or why.", " ".join(short),
             "So, " + longer.lower(), longer.replace("Paris", "London"), "Who wrote Hamlet? " * 9]
    docs = spark.createDataFrame([(i, t, None, 0.0) for i, t in enumerate(texts)], TEXTS)
    benchmark = spark.createDataFrame(list(enumerate([*short, short[0], short[0], short[0], longer])),
                                      "item_id long, text string")
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {0, 1, 5}


def test_language_limits_come_from_all_training_texts(spark):
    rng = random.Random(9)
    # Made-up words; few texts are odd, so a part of the texts gives another limit.
    rows = [(i, " ".join("".join(rng.choices("abcdefgh" if i % 150 else "uvwxyz", k=5)) for _ in range(3)), "aa", 0.0)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, TEXTS)
    fitted = fit_languages(docs)
    bits = [r.bits for r in languages(docs.where(~held_out()), fitted).collect()]
    assert abs(fitted.limits["aa"] - np.percentile(bits, 99.5)) < 0.0005


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["kru", "sch", "ei", "grü"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang, 0.0)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(1000, None, "aa", 0.0), (1001, "", None, 0.0), (1002, "12 !?", "bb", 0.0), (1003, "balo " * 20_000, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, TEXTS)
    got = {r.doc_id: r for r in languages(docs, fit_languages(docs)).collect()}
    unseen = [r.doc_id for r in docs.where(held_out()).collect() if r.doc_id < 1000]
    assert len(unseen) > 10 and all(got[i].lang == rows[i][2] for i in unseen)
    assert [got[i].lang for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang for r in languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_rare_language_keeps_its_grams(spark):
    """Made-up texts: one language has nearly all of them, and the weights need several passes."""
    rng = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["kru", "sch", "ei", "grü"]}
    langs = ["aa"] * 150 + ["bb"] * 8
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang, 0.0)
            for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, TEXTS)
    got = {r.doc_id: r for r in languages(docs, fit_languages(docs, 100)).collect()}
    assert [got[i].lang for i in range(len(rows))] == langs
    whole = {r.doc_id: r for r in languages(docs, fit_languages(docs)).collect()}
    assert all(np.isclose(got[i].bits, whole[i].bits) and got[i].accepted == whole[i].accepted for i in got)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    rows = [(i, " ".join(word() for _ in range(40)) + "." if i % 2 else "|".join(word() + "!!" for _ in range(40)),
             None, 0.0) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None, 0.0), (901, "", None, 0.0)], TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None), (5000, 1)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(got) == 202 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == r.doc_id % 2 for r in unseen]) > 0.9
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [
        (900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [None] * 8, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest(table, table.where("vec_id % 50 = 0"), k=5, codes=4, share=1.0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = vectors.astype(float)
    for query in range(0, 300, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(300), distance))[:5]
        assert [got[query][i + 1][0] for i in range(5)] == best.tolist()
        assert np.allclose([got[query][i + 1][1] for i in range(5)], distance[best])
    assert len(got) == 6 and nearest(table.limit(0), table).count() == 0


def test_changed_questions_are_found(spark):
    """Made-up questions: equal new values, curly quotation marks, and names in other scripts."""
    first = "A boy has 3 apples and 5 pears in his bag, how many pieces of fruit does he carry home?"
    second = "It's said that Anna didn't count the stones, so how many steps did Émile walk along the old river?"
    repeated = "They put 7 red balls into one box and then 7 more into it, how many balls are in the box?"
    texts = [first.replace("3", "4").replace("5", "4"), second.replace("'", "’").replace("Émile", "Анна"),
             repeated.replace("7", "8", 1), repeated.replace("7", "8"), "in the box there were many more things than he said"]
    docs = spark.createDataFrame([(i, "“Well.” " + t, None, 0.0) for i, t in enumerate(texts)], TEXTS)
    benchmark = spark.createDataFrame([(0, first), (1, second), (2, repeated)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, benchmark).collect()}
    assert {(0, 0), (1, 1), (3, 2)} <= set(got) and 4 not in {doc for doc, _ in got}
    assert all(got[k].matched == got[k].windows for k in ((0, 0), (1, 1), (3, 2)))
    # One of two equal numbers was changed, so windows with both of them don't count.
    assert (2, 2) not in got or got[2, 2].matched < got[2, 2].windows


def test_languages_with_a_clashing_column(spark):
    docs = spark.createDataFrame([(i, "aba bab", "aa", 0.5) for i in range(9)], "doc_id long, text string, lang string, share double")
    assert {r.lang for r in languages(docs, fit_languages(docs)).collect()} == {"aa"}


def test_margin_is_the_sum_over_all_pairs():
    machine = FactorisationMachine(np.array([0.5, -1.0, 2.0, 0.0]), np.random.default_rng(1).normal(size=(4, 3)))
    rows = [([0, 1, 3], [1.0, 0.5, 2.0]), ([2], [3.0]), ([0, 1, 2, 3], [0.1, 0.2, 0.3, 0.4])]
    expected = [sum(machine.weights[i] * x for i, x in zip(*row)) + sum(
        machine.vectors[i] @ machine.vectors[j] * x * y for (i, x), (j, y) in combinations(zip(*row), 2)) for row in rows]
    numbers, values = (np.concatenate([row[k] for row in rows]) for k in range(2))
    assert np.allclose(machine.margin(np.array([0, 3, 4]), numbers.astype(int), values)[0], expected)


def test_queries_of_mixed_lengths(spark):
    """Most queries are too short for the table; the one that fits still gets its neighbours."""
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(20)] + [(i, [1.0]) for i in range(20, 25)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id = 7 OR vec_id >= 20"), k=2, codes=2, share=1.0).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == [(7, 6, 1.0), (7, 8, 1.0)]
