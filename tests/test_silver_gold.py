"""Silver tables and gold marts against DuckDB statements and known laws."""

import pytest
from pyspark.sql import functions as F

from larder.plans import gold, silver
from tests.oracle import assert_matches_sql

CASES = [
    (silver.run_dim_orders, silver.DIM_ORDERS_SQL),
    (silver.run_fact_order_items, silver.FACT_ORDER_ITEMS_SQL),
    (silver.run_conform_tickets, silver.CONFORM_TICKETS_SQL),
    (gold.run_gold_avg_order_value, gold.GOLD_AVG_ORDER_VALUE_SQL),
    (gold.run_gold_tickets_per_order, gold.GOLD_TICKETS_PER_ORDER_SQL),
    (gold.run_order_totals, gold.ORDER_TOTALS_SQL),
    (gold.run_ticket_counts, gold.TICKET_COUNTS_SQL),
    (gold.run_overall_aov, gold.OVERALL_AOV_SQL),
    (gold.run_orders_with_tickets, gold.ORDERS_WITH_TICKETS_SQL),
    (gold.run_avg_tickets_per_order, gold.AVG_TICKETS_PER_ORDER_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, odd_dir, run, sql):
    for d in (sf_small, odd_dir):
        assert_matches_sql(run(spark, d), sql, d)


def test_dim_customers_title_case_matches_python(spark, odd_dir):
    got = silver.run_dim_customers(spark, odd_dir)
    assert got.columns == ["customer_id", "first_name", "last_name", "email"]
    raw_rows = spark.read.parquet(f"{odd_dir}/raw_customers.parquet").collect()
    want = sorted(((r.id, r.first_name and r.first_name.title(), r.last_name and r.last_name.title(), r.email)
                   for r in raw_rows), key=repr)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_aov_mart_laws(spark, sf_small):
    mart = gold.run_gold_avg_order_value(spark, sf_small)
    orders = spark.read.parquet(f"{sf_small}/raw_orders.parquet").count()
    row = mart.agg(F.count(F.lit(1)).alias("n"), F.sum("order_total").alias("s"),
                   F.min("overall_avg_order_value").alias("lo"),
                   F.max("overall_avg_order_value").alias("hi")).first()
    assert row.n == orders
    assert row.lo == row.hi
    assert row.lo * row.n == pytest.approx(row.s, rel=1e-9)


def test_first_orders_by_id(spark, sf_small):
    got = gold.run_first_orders_by_id(spark, sf_small).collect()
    assert len(got) == 20
    ids = [r.order_id for r in got]
    assert ids == sorted(ids)
    assert ids[0] == spark.read.parquet(f"{sf_small}/raw_orders.parquet").agg(F.min("id")).first()[0]
