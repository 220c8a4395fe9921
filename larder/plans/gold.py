"""Gold marts: order totals with the overall average, and tickets per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.sums import exact_sum
from larder.operators.joins import left_join_on_key, zero_if_null
from larder.operators.schema import make_room, require_columns
from larder.plans import silver
from larder.plans.sql_views import with_views
from larder.sources import raw


def finite(c: str) -> Column:
    """The value, with NaN read as missing so sums skip it."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Revenue per non-null ``order_id``: sum of ``line_total``, 0.0 when all are null.

    Aggregated before any join, with a map-side partial sum, so an order with a
    huge number of lines adds one row per map task to the shuffle.
    """
    require_columns(fact, ["order_id", "line_total"], "fact_order_items")
    return (fact.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.coalesce(exact_sum(finite("line_total")), F.lit(0.0)).alias("order_total")))


def ticket_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per non-null ``order_id``: rows with a non-null ``ticket_id``."""
    require_columns(tickets, ["order_id", "ticket_id"], "tickets")
    return (tickets.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count("ticket_id").alias("ticket_count")))


def gold_avg_order_value(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Every order row with its ``order_total`` and the overall average repeated.

    Orders without priced lines total 0.0 and count in the average; a repeated
    order row gets the full total on each copy.  The average is a scalar subquery
    over the same plan, so Spark reuses the join's shuffles instead of moving all
    rows into one partition as ``avg() over ()`` would.
    """
    return with_overall_average(with_order_totals(orders, order_totals(fact)))


def with_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Order rows joined to (order_id, order_total), 0.0 when an order has no total."""
    require_columns(orders, ["order_id"], "dim_orders")
    orders = make_room(make_room(orders, "order_total"), "overall_avg_order_value")
    return zero_if_null(left_join_on_key(orders, totals, "order_id"), "order_total", 0.0)


def with_overall_average(orders: DataFrame) -> DataFrame:
    """Repeat the mean ``order_total`` on every row."""
    overall = orders.agg(exact_sum(F.col("order_total")) / F.count("order_total")).scalar()
    return orders.withColumn("overall_avg_order_value", overall)


def gold_tickets_per_order(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every order row with its ``ticket_count`` (0 when none)."""
    return with_ticket_counts(orders, ticket_counts(tickets))


def with_ticket_counts(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """Order rows joined to (order_id, ticket_count)."""
    require_columns(orders, ["order_id"], "dim_orders")
    orders = make_room(orders, "ticket_count")
    mart = left_join_on_key(orders, counts, "order_id")
    return mart.withColumn("ticket_count", F.coalesce(F.col("ticket_count"), F.lit(0)).cast("bigint"))


def overall_aov(aov_mart: DataFrame) -> DataFrame:
    """Rows, revenue and mean order total of the order-value mart (one row)."""
    return aov_mart.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("revenue"),
        F.avg("order_total").alias("overall_avg_order_value"),
    )


def orders_with_tickets(ticket_mart: DataFrame) -> DataFrame:
    """Rows of the tickets mart, and how many have at least one ticket (one row)."""
    return ticket_mart.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("ticket_count") > 0).alias("orders_with_tickets"),
    )


def avg_tickets_per_order(ticket_mart: DataFrame) -> DataFrame:
    """Mean ``ticket_count`` over all order rows, zeros included (one row)."""
    return ticket_mart.agg(F.avg(F.col("ticket_count").cast("double")).alias("avg_tickets_per_order"))


def first_orders_by_id(ticket_mart: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the tickets mart by ascending order id, nulls last.

    Planned as a top-k (each task keeps its best ``n``), not a full sort.
    """
    return ticket_mart.orderBy(F.asc_nulls_last("order_id")).limit(n)


# Entry points over the raw exports.

def aov_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.dim_orders(raw.orders(spark, source_dir))
    fact = silver.fact_order_items(raw.items(spark, source_dir), raw.products(spark, source_dir))
    return gold_avg_order_value(orders, fact)


def tickets_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.dim_orders(raw.orders(spark, source_dir))
    return gold_tickets_per_order(orders, silver.run_conform_tickets(spark, source_dir))


def run_gold_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return aov_mart(spark, source_dir)


def run_gold_tickets_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return tickets_mart(spark, source_dir)


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(silver.run_fact_order_items(spark, source_dir))


def run_ticket_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_counts(silver.run_conform_tickets(spark, source_dir))


def run_overall_aov(spark: SparkSession, source_dir: str) -> DataFrame:
    return overall_aov(aov_mart(spark, source_dir))


def run_orders_with_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_with_tickets(tickets_mart(spark, source_dir))


def run_avg_tickets_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_tickets_per_order(tickets_mart(spark, source_dir))


def run_first_orders_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_orders_by_id(tickets_mart(spark, source_dir))


# DuckDB statements of the marts and their summaries over the raw exports, for tests.
GOLD_AVG_ORDER_VALUE_SQL = with_views("SELECT * FROM gold_avg_order_value")
GOLD_TICKETS_PER_ORDER_SQL = with_views("SELECT * FROM gold_tickets_per_order")
ORDER_TOTALS_SQL = with_views("SELECT * FROM order_totals")
TICKET_COUNTS_SQL = with_views("SELECT * FROM ticket_counts")
OVERALL_AOV_SQL = with_views(
    "SELECT count(*) AS orders, coalesce(sum(order_total), 0.0) AS revenue, "
    "avg(order_total) AS overall_avg_order_value FROM gold_avg_order_value")
ORDERS_WITH_TICKETS_SQL = with_views(
    "SELECT count(*) AS orders, count(*) FILTER (WHERE ticket_count > 0) AS orders_with_tickets "
    "FROM gold_tickets_per_order")
AVG_TICKETS_PER_ORDER_SQL = with_views(
    "SELECT avg(ticket_count) AS avg_tickets_per_order FROM gold_tickets_per_order")
