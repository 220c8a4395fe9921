"""The JVM-side JSON-object rule agrees with a strict parser on generated lines."""

import json
import random

from pyspark.sql import functions as F

from larder.functions import is_blank_line, is_json_object


def strict_object(text: str) -> bool:
    def reject(token):
        raise ValueError(token)

    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


def _value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(7 if depth < 2 else 5)
    if kind == 0:
        return rng.randrange(-10**6, 10**6)
    if kind == 1:
        return rng.random() * 1000 - 500
    if kind == 2:
        return "".join(rng.choice("ab 'é\\\"\t/{}[],:nul") for _ in range(rng.randrange(8)))
    if kind == 3:
        return rng.choice([True, False, None])
    if kind == 4:
        return rng.choice(["tkt-1", "", "o'brien", "x\ny"])
    if kind == 5:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return {f"k{i}": _value(rng, depth + 1) for i in range(rng.randrange(3))}


def _mutate(rng: random.Random, text: str) -> str:
    choice = rng.randrange(9)
    if choice == 0:
        return text[: rng.randrange(len(text))]
    if choice == 1:
        return text.replace('"', "'", 1 + rng.randrange(3))
    if choice == 2:
        return text + rng.choice([" trailing", "]", "}", ",1", " {}", "\n", "  "])
    if choice == 3:
        return text.replace("1", "NaN", 1)
    if choice == 4:
        return rng.choice(["[", "", " "]) + text
    if choice == 5:
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(["\t", ",", ":", '"', "\\"]) + text[pos:]
    if choice == 6:
        return json.dumps([json.loads(text)])
    return text


def test_rule_matches_strict_parser(spark):
    rng = random.Random(20240105)
    # Generated lines for the test: valid objects and broken variants of them.
    lines = []
    for _ in range(3000):
        text = json.dumps({f"key{i}": _value(rng) for i in range(rng.randrange(5))},
                          ensure_ascii=rng.random() < 0.5)
        lines.append(_mutate(rng, text) if rng.random() < 0.6 else text)
    df = spark.createDataFrame([(s,) for s in lines], "body string")
    got = df.select("body", is_json_object("body").alias("ok"), is_blank_line("body").alias("blank")).collect()
    wrong = [(r.body, r.ok) for r in got if not r.blank and r.ok != strict_object(r.body)]
    assert not wrong, wrong[:5]
    assert sum(r.ok for r in got) > 1000
    assert df.where(~is_json_object(F.col("body"))).count() > 500
