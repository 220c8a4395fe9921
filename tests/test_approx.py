"""Estimates stay within their stated error of exact DuckDB answers."""

import math

from larder.plans import approx
from tests.oracle import assert_matches_sql, duck


def test_distinct_customers_within_five_percent(spark, sf_mid):
    got = {r.month: r.customers for r in approx.run_approx_distinct_customers_by_month(spark, sf_mid).collect()}
    exact = dict(duck(sf_mid).execute(approx.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_products_exact(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_matches_sql(approx.run_approx_heavy_products(spark, d), approx.HEAVY_PRODUCTS_SQL, d)


def test_quantiles_are_inputs_with_close_rank(spark, sf_small):
    totals = [r[0] for r in duck(sf_small).execute(approx.ORDER_TOTALS_SORTED_SQL).fetchall()]
    n = len(totals)
    for row in approx.run_approx_order_total_quantiles(spark, sf_small).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == row.value]
        assert ranks, f"{row.value} is not an order total"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sampled_estimate_is_a_one_percent_sample(spark, sf_mid):
    row = approx.run_sampled_aov_estimate(spark, sf_mid).first()
    exact = duck(sf_mid).execute(
        "SELECT count(*) FROM read_parquet('" + sf_mid + "/raw_orders.parquet')").fetchone()[0]
    assert 0.5 * 0.01 * exact <= row.sample_orders <= 1.5 * 0.01 * exact
    assert row.ci_low <= row.estimated_aov <= row.ci_high
