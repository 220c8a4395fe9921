"""Jobs without a single statement, checked against brute-force Python."""

from collections import defaultdict

from larder.plans import customers, quality
from larder.sources import raw
from tests.oracle import duck


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for cid, email in rows:
        parent.setdefault(cid, cid)
        by_email[email.strip().lower()].append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for cid in parent:
        members[find(cid)].add(cid)
    return {cid: (min(members[find(cid)]), len(members[find(cid)])) for cid in parent}


def test_email_groups_match_union_find(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        rows = [(r.id, r.email) for r in raw.customers(spark, d).where("email IS NOT NULL").collect()]
        want = _union_find_groups(rows)
        got = {r.id: (r.group_id, r.group_size) for r in customers.run_customer_email_groups(spark, d).collect()}
        assert got == want


def test_email_groups_chain_transitively(spark):
    # Made-up records: 1-2 share an address, 2-3 share another, 4 is alone.
    df = spark.createDataFrame(
        [(3, "b@x.test"), (1, " A@x.test"), (2, "a@x.test"), (2, "B@X.TEST "), (4, "c@x.test"), (5, None)],
        "id bigint, email string")
    got = {r.id: (r.group_id, r.group_size) for r in customers.customer_email_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_column_profile_matches_counts(spark, odd_dir):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in quality.run_column_null_profile(spark, odd_dir).collect()}
    con = duck(odd_dir)
    want = {}
    for table in raw.ALL_EXPORTS:
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        for c in cols:
            n, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}').fetchone()
            want[(table, c)] = (n, nulls, distinct)
    assert got == want


def test_top_k_per_group_with_a_hot_group(spark):
    import random

    import pandas as pd
    from pyspark.sql import functions as F

    from larder.operators.topk import top_k_per_group

    rng = random.Random(3)
    # Made-up counts: group "hot" holds a third of all rows.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", f"w{i}", rng.randrange(50)) for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, word string, n bigint")
    got = top_k_per_group(df, ["grp"], [F.desc("n"), F.asc("word")], 20, spread_by="word", buckets=16)
    got_rows = sorted((r.grp, r["rank"], r.word, r.n) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["grp", "word", "n"]).sort_values(["grp", "n", "word"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("grp").cumcount() + 1
    want = sorted((r.grp, r.rank, r.word, r.n) for r in pdf[pdf["rank"] <= 20].itertuples())
    assert got_rows == want
