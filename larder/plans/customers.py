"""Customer reports: value, retention, repeat rate, gaps and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import normalise_email
from larder.operators.components import components
from larder.plans import gold, silver
from larder.plans.sql_views import with_views
from larder.sources import raw


def customer_lifetime_value(aov_mart: DataFrame) -> DataFrame:
    """Orders, distinct orders, spend, mean order value and first/last order per customer.

    Aggregated per (customer, order) first and then per customer, so a customer
    with very many orders is spread over tasks and no distinct count is needed.
    """
    per_order = (aov_mart.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum("order_total").alias("spend"),
                      F.min("order_date").alias("first_order_at"),
                      F.max("order_date").alias("last_order_at")))
    return (per_order.groupBy("customer_id")
            .agg(F.sum("rows").alias("orders"),
                 F.count("order_id").alias("distinct_orders"),
                 F.sum("spend").alias("spend"),
                 F.min("first_order_at").alias("first_order_at"),
                 F.max("last_order_at").alias("last_order_at"))
            .select("customer_id", "orders", "distinct_orders", "spend",
                    (F.col("spend") / F.col("orders")).alias("avg_order_value"),
                    "first_order_at", "last_order_at"))


def repeat_customer_rate(bronze_orders: DataFrame) -> DataFrame:
    """Ordering customers, those with two or more distinct orders, and their share."""
    per_customer = (bronze_orders.where(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count_distinct("id").alias("n")))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.when(F.col("customers") > 0,
                                       F.col("repeat_customers") / F.col("customers")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and month offset, with cohort size.

    Orders are reduced to distinct (customer, month) first, so a customer with
    very many orders contributes at most one row per month.
    """
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
              .distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort", cohort)
    offsets = (with_cohort
               .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
               .groupBy("cohort", "months_since")
               .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = offsets.where(F.col("months_since") == 0).select(
        "cohort", F.col("active_customers").alias("cohort_size"))
    return (offsets.join(sizes, "cohort")
            .select("cohort", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer ids that no order names, with their smallest email and record count."""
    ordering = orders.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return (customers.join(ordering, "id", "left_anti")
            .groupBy("id").agg(F.min("email").alias("email"), F.count(F.lit(1)).alias("records")))


def orders_of_unknown_customers(aov_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and customers for orders with a null or unknown customer."""
    known = customers.select(F.col("id").alias("customer_id")).distinct().withColumn("known", F.lit(True))
    flagged = aov_mart.join(known, "customer_id", "left")
    null_c = F.col("customer_id").isNull()
    unknown_c = F.col("customer_id").isNotNull() & F.col("known").isNull()
    one = flagged.agg(
        F.count_if(null_c).alias("n_orders"),
        F.coalesce(F.sum(F.when(null_c, F.col("order_total"))), F.lit(0.0)).alias("n_revenue"),
        F.count_if(unknown_c).alias("u_orders"),
        F.coalesce(F.sum(F.when(unknown_c, F.col("order_total"))), F.lit(0.0)).alias("u_revenue"),
        F.count_distinct(F.when(unknown_c, F.col("customer_id"))).alias("u_customers"),
    )
    return one.select(F.expr(
        "stack(2, 'null_customer', n_orders, n_revenue, CAST(0 AS BIGINT), "
        "'unknown_customer', u_orders, u_revenue, u_customers) "
        "AS (reason, orders, revenue, customers)"))


def customer_email_groups(customers: DataFrame) -> DataFrame:
    """Group customer ids sharing a normalised email, transitively.

    One row per id with an email: the smallest id of its group and the group's
    number of distinct ids.  Built from graph rounds over (id, email) links.
    """
    links = (customers.where(F.col("email").isNotNull())
             .select("id", normalise_email("email").alias("email")))
    labelled = components(links, "id", "email")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labelled.join(sizes, "component")
            .select("id", F.col("component").alias("group_id"), "group_size"))


# Entry points over the raw exports.

def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(gold.aov_mart(spark, source_dir))


def run_repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_customer_rate(raw.orders(spark, source_dir))


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(silver.run_dim_orders(spark, source_dir))


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_without_orders(raw.customers(spark, source_dir), raw.orders(spark, source_dir))


def run_orders_of_unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_of_unknown_customers(gold.aov_mart(spark, source_dir), raw.customers(spark, source_dir))


def run_customer_email_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_email_groups(raw.customers(spark, source_dir))


# DuckDB statements of the reports over the raw exports, for tests.
CUSTOMER_LIFETIME_VALUE_SQL = with_views("""
SELECT customer_id, count(*) AS orders, count(DISTINCT order_id) AS distinct_orders,
       sum(order_total) AS spend, sum(order_total) / count(*) AS avg_order_value,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM gold_avg_order_value WHERE customer_id IS NOT NULL GROUP BY 1""")

REPEAT_CUSTOMER_RATE_SQL = """
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n >= 2) / count(*) END AS repeat_rate
FROM (SELECT user_id, count(DISTINCT id) AS n FROM raw_orders WHERE user_id IS NOT NULL GROUP BY 1)"""

CUSTOMER_COHORT_RETENTION_SQL = with_views("""
SELECT * FROM (WITH act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
          FROM dim_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
  coh AS (SELECT customer_id, min(month) AS cohort FROM act GROUP BY 1),
  sz AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_since, sz.cohort_size,
       count(*) AS active_customers, count(*) / sz.cohort_size AS retention
FROM act a JOIN coh c USING (customer_id) JOIN sz USING (cohort)
GROUP BY c.cohort, months_since, sz.cohort_size)""")

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT id, min(email) AS email, count(*) AS records FROM raw_customers
WHERE id NOT IN (SELECT user_id FROM raw_orders WHERE user_id IS NOT NULL) GROUP BY 1"""

ORDERS_OF_UNKNOWN_CUSTOMERS_SQL = with_views("""
SELECT 'null_customer' AS reason, count(*) FILTER (WHERE customer_id IS NULL) AS orders,
       coalesce(sum(order_total) FILTER (WHERE customer_id IS NULL), 0.0) AS revenue, CAST(0 AS BIGINT) AS customers
FROM gold_avg_order_value
UNION ALL
SELECT 'unknown_customer', count(*), coalesce(sum(order_total), 0.0), count(DISTINCT customer_id)
FROM gold_avg_order_value
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)""")
