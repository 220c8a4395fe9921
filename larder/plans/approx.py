"""Cheap estimates for refresh-time dashboards: sketches, quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import left_join_on_key, zero_if_null
from larder.plans import gold, silver
from larder.plans.sql_views import with_views
from larder.sources import raw


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per UTC month, by HyperLogLog++ (``rsd`` relative error).

    Each task builds a fixed-size sketch per month and the sketches are merged,
    so the cost does not grow with the number of customers.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return (dated.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def heavy_products(items: DataFrame, share: float = 0.02) -> DataFrame:
    """Products on at least ``share`` of order lines (with a product), with line counts.

    Counted with map-side partial aggregation, which is as cheap as a sketch
    here because the menu is small: each task emits one row per product, and a
    product on a large share of lines never concentrates rows in one task.
    The counts are exact, so the report has no false positives or misses.
    """
    lines = items.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= F.lit(share) * total)


def approx_order_total_quantiles(aov_mart: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Order-total quantiles by Greenwald-Khanna summaries (rank error about n / accuracy).

    Every returned value is an order total that occurs in the input.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = aov_mart.agg(F.percentile_approx("order_total", qs, accuracy).alias("v"))
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("p")) \
        .select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def sampled_aov_estimate(orders: DataFrame, items: DataFrame, menu: DataFrame, fraction: float = 0.01,
                         seed: int = 7) -> DataFrame:
    """Average order value estimated from a Bernoulli sample of order rows.

    Only the order lines of sampled orders are priced and added up.

    Returns the sample size, the estimate, its standard error and a 95%
    normal-approximation interval, next to the sampling fraction.  The sample
    is drawn per partition, so no task sees more than its own rows.
    """
    sampled = orders.sample(withReplacement=False, fraction=fraction, seed=seed)
    lines = items.join(sampled.select("order_id"), "order_id", "left_semi")
    totals = gold.order_totals(silver.fact_order_items(lines, menu))
    values = zero_if_null(left_join_on_key(sampled, totals, "order_id"), "order_total", 0.0)
    stats = values.agg(F.count(F.lit(1)).alias("sample_orders"),
                       F.avg("order_total").alias("estimated_aov"),
                       F.stddev_samp("order_total").alias("sd"))
    se = F.col("sd") / F.sqrt(F.col("sample_orders"))
    return stats.select(
        F.lit(fraction).alias("fraction"), "sample_orders", "estimated_aov",
        se.alias("std_error"),
        (F.col("estimated_aov") - 1.96 * se).alias("ci_low"),
        (F.col("estimated_aov") + 1.96 * se).alias("ci_high"))


# Entry points over the raw exports.

def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(silver.run_dim_orders(spark, source_dir))


def run_approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_products(raw.items(spark, source_dir))


def run_approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_total_quantiles(gold.aov_mart(spark, source_dir))


def run_sampled_aov_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampled_aov_estimate(silver.dim_orders(raw.orders(spark, source_dir)), raw.items(spark, source_dir),
                                raw.products(spark, source_dir))


# Exact answers the estimates are checked against, in DuckDB over the raw exports.
EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = with_views("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT customer_id) AS customers
FROM dim_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1""")

HEAVY_PRODUCTS_SQL = """
SELECT product_id, count(*) AS lines FROM raw_items WHERE product_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.02 * (SELECT count(*) FROM raw_items WHERE product_id IS NOT NULL)"""

ORDER_TOTALS_SORTED_SQL = with_views("SELECT order_total FROM gold_avg_order_value ORDER BY order_total")
