"""Reports against DuckDB statements over the same raw exports."""

import pytest

from larder.plans import customers, quality, sales, silver, support
from tests.oracle import assert_matches_sql

CASES = [
    (sales.run_daily_revenue, sales.DAILY_REVENUE_SQL),
    (sales.run_store_monthly_revenue, sales.STORE_MONTHLY_REVENUE_SQL),
    (sales.run_product_sales, sales.PRODUCT_SALES_SQL),
    (sales.run_top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.run_returned_revenue_by_store, sales.RETURNED_REVENUE_BY_STORE_SQL),
    (sales.run_store_rolling_revenue, sales.STORE_ROLLING_REVENUE_SQL),
    (sales.run_status_mix_by_month, sales.STATUS_MIX_BY_MONTH_SQL),
    (sales.run_hourly_order_load, sales.HOURLY_ORDER_LOAD_SQL),
    (sales.run_price_deviation, sales.PRICE_DEVIATION_SQL),
    (sales.run_product_supply_cost, sales.PRODUCT_SUPPLY_COST_SQL),
    (sales.run_basket_pairs, sales.BASKET_PAIRS_SQL),
    (customers.run_customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.run_repeat_customer_rate, customers.REPEAT_CUSTOMER_RATE_SQL),
    (customers.run_customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.run_customers_without_orders, customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (customers.run_orders_of_unknown_customers, customers.ORDERS_OF_UNKNOWN_CUSTOMERS_SQL),
    (support.run_ticket_rate_by_store, support.TICKET_RATE_BY_STORE_SQL),
    (support.run_tickets_by_channel_status, support.TICKETS_BY_CHANNEL_STATUS_SQL),
    (support.run_ticket_rate_by_product, support.TICKET_RATE_BY_PRODUCT_SQL),
    (support.run_time_to_first_ticket, support.TIME_TO_FIRST_TICKET_SQL),
    (support.run_late_ticket_lines, support.LATE_TICKET_LINES_SQL),
    (support.run_order_scorecard, support.ORDER_SCORECARD_SQL),
    (support.run_ticket_subject_terms, support.TICKET_SUBJECT_TERMS_SQL),
    (support.run_ticket_current_state, support.TICKET_CURRENT_STATE_SQL),
    (quality.run_order_date_failures, quality.ORDER_DATE_FAILURES_SQL),
    (quality.run_order_status_conflicts, quality.ORDER_STATUS_CONFLICTS_SQL),
    (quality.run_orphan_lines, quality.ORPHAN_LINES_SQL),
    (quality.run_unknown_products, quality.UNKNOWN_PRODUCTS_SQL),
    (quality.run_orphan_tickets, quality.ORPHAN_TICKETS_SQL),
    (quality.run_feed_file_validation, quality.FEED_FILE_VALIDATION_SQL),
    (quality.run_quarantined_ticket_lines, quality.QUARANTINED_TICKET_LINES_SQL),
    (quality.run_revenue_reconciliation, quality.REVENUE_RECONCILIATION_SQL),
    (support.run_ticket_status_history, support.TICKET_STATUS_HISTORY_SQL),
    (silver.run_dim_orders_with_slashes, silver.DIM_ORDERS_WITH_SLASHES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_report_matches_sql(spark, sf_small, odd_dir, run, sql):
    for d in (sf_small, odd_dir):
        assert_matches_sql(run(spark, d), sql, d)


OWN_CASES = [
    (sales.run_revenue_by_menu_type_monthly, sales.REVENUE_BY_MENU_TYPE_MONTHLY_SQL),
    (support.run_open_ticket_backlog, support.OPEN_TICKET_BACKLOG_SQL),
    (support.run_store_scorecard, support.STORE_SCORECARD_SQL),
    (sales.run_daily_supply_usage, sales.DAILY_SUPPLY_USAGE_SQL),
]


@pytest.mark.parametrize("run,sql", OWN_CASES, ids=[c[0].__name__[4:] for c in OWN_CASES])
def test_operational_report_matches_sql(spark, sf_small, odd_dir, run, sql):
    for d in (sf_small, odd_dir):
        assert_matches_sql(run(spark, d), sql, d)
