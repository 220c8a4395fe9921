"""Connected components against a plain search."""

import random

from larder.operators.components import components


def smallest_reachable(pairs):
    label = {n: n for n, _ in pairs}
    changed = True
    while changed:
        low = {}
        for n, v in pairs:
            low[v] = min(low.get(v, label[n]), label[n])
        new = dict(label)
        for n, v in pairs:
            new[n] = min(new[n], low[v])
        changed, label = new != label, new
    return label


def test_components_match_plain_search(spark):
    rng = random.Random(3)
    chain = [(i, f"v{j}") for i in range(12) for j in (i, i + 1)]
    pairs = chain + [(rng.randrange(20, 60), f"w{rng.randrange(30)}") for _ in range(45)] * 2
    links = spark.createDataFrame(pairs, "node long, via string")
    expected = smallest_reachable(pairs)
    assert {r.node: r.component for r in components(links, "node", "via").collect()} == expected
    partial = {r.node: r.component for r in components(links, "node", "via", rounds=1).collect()}
    assert set(partial) == set(expected)
    assert all(expected[label] == expected[n] for n, label in partial.items())


def test_no_links(spark):
    assert components(spark.createDataFrame([], "node long, via string"), "node", "via").count() == 0
