"""Results must not depend on the session time zone."""

import pytest

from larder.plans import sales, silver, support
from tests.oracle import assert_same_rows, rows_of_spark

RUNS = [silver.run_dim_orders, silver.run_conform_tickets, sales.run_daily_revenue,
        sales.run_hourly_order_load, sales.run_store_rolling_revenue,
        support.run_time_to_first_ticket, support.run_late_ticket_lines]


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__[4:] for r in RUNS])
def test_same_result_in_other_zone(spark, sf_small, run):
    utc = rows_of_spark(run(spark, sf_small))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of_spark(run(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)
