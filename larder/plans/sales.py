"""Sales reports over the order-value mart and the priced order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans import gold, silver
from larder.plans.sql_views import with_views
from larder.sources import raw


def _month(c: str):
    return F.trunc(F.to_date(F.col(c)), "month")


def daily_revenue(aov_mart: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per UTC day (null day for undated)."""
    return (aov_mart.groupBy(F.to_date("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("orders")))


def store_monthly_revenue(aov_mart: DataFrame) -> DataFrame:
    """Orders, revenue and zero-total orders per store and month of dated orders."""
    return (aov_mart.where(F.col("order_date").isNotNull())
            .groupBy("store_id", _month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").alias("revenue"),
                 F.count_if(F.col("order_total") == 0).alias("zero_total_orders")))


def product_sales(fact: DataFrame) -> DataFrame:
    """Lines, units, distinct orders, revenue and a name per product (null its own group).

    Two plain aggregations instead of a distinct count: first per (product,
    order), which spreads a product on a large share of lines over many tasks
    and shrinks the rows, then per product, where the orders are the non-null
    order keys left.
    """
    per_order = fact.groupBy("product_id", "order_id").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )
    return per_order.groupBy("product_id").agg(
        F.min("name").alias("name"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def top_products_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue (ties: smaller id) and their revenue share.

    ``orderBy().limit()`` is a distributed top-k; only ``n`` rows get ranked.
    """
    per_product = product_sales(fact)
    # The grand total comes from the per-product sums (the null product
    # included), so the order lines are aggregated once and the shuffle reused.
    total = per_product.agg(F.sum("revenue")).scalar()
    top = (per_product.where(F.col("product_id").isNotNull())
           .orderBy(F.desc("revenue"), F.asc("product_id")).limit(n))
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "revenue",
                      F.when(total != 0, F.col("revenue") / total).alias("share"))


def returned_revenue_by_store(aov_mart: DataFrame) -> DataFrame:
    """Revenue, revenue in returned or return-pending orders, and its share, per store."""
    returned = F.col("status").isin("returned", "return_pending")
    return (aov_mart.groupBy("store_id")
            .agg(F.sum("order_total").alias("revenue"),
                 F.coalesce(F.sum(F.when(returned, F.col("order_total"))), F.lit(0.0))
                 .alias("returned_revenue"))
            .withColumn("returned_share",
                        F.when(F.col("revenue") != 0, F.col("returned_revenue") / F.col("revenue"))))


def store_rolling_revenue(aov_mart: DataFrame) -> DataFrame:
    """Trailing seven-day revenue and orders per store for each day with orders.

    Rows are first reduced to one per (store, day), so the window per store
    sorts at most one row per calendar day, however many orders a store takes.
    """
    daily = (aov_mart.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("store_id", F.to_date("order_date").alias("day"))
             .agg(F.sum("order_total").alias("revenue_day"), F.count(F.lit(1)).alias("orders_day")))
    span = (Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select(
        "store_id", "day", "revenue_day",
        F.sum("revenue_day").over(span).alias("revenue_7d"),
        F.sum("orders_day").over(span).alias("orders_7d"),
    )


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Order status counts per month of order date and their share of the month."""
    counts = (orders.groupBy(_month("order_date").alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("orders")))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("orders") / month_total)


def hourly_order_load(orders: DataFrame) -> DataFrame:
    """Orders per ISO weekday and hour, the days they fell on, and orders per day."""
    dated = orders.where(F.col("order_date").isNotNull())
    per_day = dated.groupBy(F.to_date("order_date").alias("day"),
                            F.hour("order_date").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy((F.weekday("day") + 1).cast("int").alias("weekday"), "hour")
            .agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("days"))
            .withColumn("orders_per_day", F.col("orders") / F.col("days")))


def price_deviation(fact: DataFrame) -> DataFrame:
    """Lines charged away from the menu price, and the mean charged/menu ratio, per product."""
    priced = fact.where(F.col("amount").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.abs(F.col("amount") - F.col("price")) > 0.005).alias("off_price_lines"),
        F.avg(F.when(F.col("price") > 0, F.col("amount") / F.col("price"))).alias("avg_ratio"),
    )


def product_supply_cost(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Supply count, cost and perishability per menu item, and margin against its price.

    Supplies are aggregated per sku before the join, so the join sees one row
    per sku on each side.
    """
    per_sku = supplies.groupBy("sku").agg(
        F.count(F.lit(1)).alias("supplies"),
        F.sum("cost").alias("supply_cost"),
        F.bool_or(F.col("perishable")).alias("has_perishable"),
    )
    menu = products.where(F.col("sku").isNotNull()).select("sku", F.col("id").alias("product_id"), "price")
    joined = menu.join(per_sku, "sku", "left")
    return joined.select(
        "sku", "product_id", "price",
        F.coalesce("supplies", F.lit(0)).alias("supplies"),
        F.coalesce("supply_cost", F.lit(0.0)).alias("supply_cost"),
        F.coalesce("has_perishable", F.lit(False)).alias("has_perishable"),
        (F.col("price") - F.coalesce("supply_cost", F.lit(0.0))).alias("margin"),
    )


def basket_pairs(items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products bought in the same order with support at least ``min_support``.

    Exact, by the a-priori rule: a pair can only reach the threshold if each of
    its products does, so products below it are dropped before any pair is
    formed.  Each order then holds at most ``1 / min_support`` frequent products
    per unit of average basket size, which bounds the pairs one order can emit.
    """
    lines = (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id").distinct())
    baskets = lines.agg(F.count_distinct("order_id")).scalar()
    product_orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = product_orders.where(F.col("n") >= F.lit(min_support) * baskets).select("product_id")
    kept = lines.join(frequent, "product_id", "left_semi")
    per_order = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("p"))
    pairs = per_order.select(F.explode(F.flatten(F.transform(
        "p", lambda a: F.transform(F.filter("p", lambda b: b > a),
                                   lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    )).alias("pair"))
    counted = pairs.groupBy("pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("orders"))
    return (counted.withColumn("support", F.col("orders") / baskets)
            .where(F.col("support") >= min_support))


# Entry points over the raw exports.

def run_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(gold.aov_mart(spark, source_dir))


def run_store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_monthly_revenue(gold.aov_mart(spark, source_dir))


def run_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales(silver.run_fact_order_items(spark, source_dir))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(silver.run_fact_order_items(spark, source_dir))


def run_returned_revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return returned_revenue_by_store(gold.aov_mart(spark, source_dir))


def run_store_rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_rolling_revenue(gold.aov_mart(spark, source_dir))


def run_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_mix_by_month(silver.run_dim_orders(spark, source_dir))


def run_hourly_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_order_load(silver.run_dim_orders(spark, source_dir))


def run_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_deviation(silver.run_fact_order_items(spark, source_dir))


def run_product_supply_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_supply_cost(raw.products(spark, source_dir), raw.supplies(spark, source_dir))


def run_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(raw.items(spark, source_dir))


# DuckDB statements of the reports over the raw exports, for tests.
DAILY_REVENUE_SQL = with_views("""
SELECT CAST(order_date AS DATE) AS day, count(*) AS orders, sum(order_total) AS revenue,
       sum(order_total) / count(*) AS avg_order_value
FROM gold_avg_order_value GROUP BY 1""")

STORE_MONTHLY_REVENUE_SQL = with_views("""
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       sum(order_total) AS revenue, count(*) FILTER (WHERE order_total = 0) AS zero_total_orders
FROM gold_avg_order_value WHERE order_date IS NOT NULL GROUP BY 1, 2""")

PRODUCT_SALES_SQL = with_views("""
SELECT product_id, min(name) AS name, count(*) AS lines, sum(quantity) AS units,
       count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0.0) AS revenue
FROM fact_order_items GROUP BY 1""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_views("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue,
       revenue / (SELECT sum(line_total) FROM fact_order_items) AS share
FROM (SELECT product_id, coalesce(sum(line_total), 0.0) AS revenue FROM fact_order_items
      WHERE product_id IS NOT NULL GROUP BY 1) ps
ORDER BY revenue DESC, product_id LIMIT 10""")

RETURNED_REVENUE_BY_STORE_SQL = with_views("""
SELECT store_id, sum(order_total) AS revenue,
       coalesce(sum(order_total) FILTER (WHERE status IN ('returned', 'return_pending')), 0.0) AS returned_revenue,
       CASE WHEN sum(order_total) <> 0 THEN
         coalesce(sum(order_total) FILTER (WHERE status IN ('returned', 'return_pending')), 0.0) / sum(order_total)
       END AS returned_share
FROM gold_avg_order_value GROUP BY 1""")

STORE_ROLLING_REVENUE_SQL = with_views("""
SELECT d.store_id, d.day, d.revenue_day,
       (SELECT sum(e.revenue_day) FROM (
          SELECT store_id, CAST(order_date AS DATE) AS day, sum(order_total) AS revenue_day
          FROM gold_avg_order_value WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) e
        WHERE e.store_id = d.store_id AND e.day BETWEEN d.day - 6 AND d.day) AS revenue_7d,
       (SELECT count(*) FROM gold_avg_order_value g
        WHERE g.store_id = d.store_id AND CAST(g.order_date AS DATE) BETWEEN d.day - 6 AND d.day) AS orders_7d
FROM (SELECT store_id, CAST(order_date AS DATE) AS day, sum(order_total) AS revenue_day
      FROM gold_avg_order_value WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) d""")

STATUS_MIX_BY_MONTH_SQL = with_views("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', order_date) AS DATE)) AS share
FROM dim_orders GROUP BY 1, 2""")

HOURLY_ORDER_LOAD_SQL = with_views("""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS orders, count(DISTINCT CAST(order_date AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(order_date AS DATE)) AS orders_per_day
FROM dim_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")

PRICE_DEVIATION_SQL = with_views("""
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE abs(amount - price) > 0.005) AS off_price_lines,
       avg(CASE WHEN price > 0 THEN amount / price END) AS avg_ratio
FROM fact_order_items WHERE amount IS NOT NULL AND price IS NOT NULL GROUP BY 1""")

PRODUCT_SUPPLY_COST_SQL = """
SELECT p.sku, p.id AS product_id, p.price, count(s.sku) AS supplies,
       coalesce(sum(s.cost), 0.0) AS supply_cost, coalesce(bool_or(s.perishable), false) AS has_perishable,
       p.price - coalesce(sum(s.cost), 0.0) AS margin
FROM raw_products p LEFT JOIN raw_supplies s ON s.sku = p.sku
WHERE p.sku IS NOT NULL GROUP BY p.sku, p.id, p.price"""

BASKET_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM raw_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id) AS baskets FROM l)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT baskets FROM n) AS support
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) / (SELECT baskets FROM n) >= 0.01"""


def order_days(orders: DataFrame) -> DataFrame:
    """One row per order id with its earliest valid order date (orders may repeat)."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min("order_date").alias("order_date")))


def revenue_by_menu_type_monthly(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, units, orders and revenue per month and menu type (food, beverage, ...).

    Each line takes the month of its order's earliest valid date; lines of
    unknown or undated orders, and lines off the menu, form null groups.
    Orders are reduced to one row per id first, so repeated order rows do not
    multiply lines.
    """
    dated = fact.join(order_days(orders), "order_id", "left")
    return (dated.groupBy(_month("order_date").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue")))


def run_revenue_by_menu_type_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_menu_type_monthly(silver.run_fact_order_items(spark, source_dir),
                                        silver.run_dim_orders(spark, source_dir))


REVENUE_BY_MENU_TYPE_MONTHLY_SQL = with_views("""
SELECT CAST(date_trunc('month', d.order_date) AS DATE) AS month, f.type, count(*) AS lines,
       sum(f.quantity) AS units, count(DISTINCT f.order_id) AS orders,
       coalesce(sum(f.line_total), 0.0) AS revenue
FROM fact_order_items f
LEFT JOIN (SELECT order_id, min(order_date) AS order_date FROM dim_orders
           WHERE order_id IS NOT NULL GROUP BY 1) d USING (order_id)
GROUP BY 1, 2""")


def daily_supply_usage(fact: DataFrame, orders: DataFrame, supplies: DataFrame) -> DataFrame:
    """Units of each supply consumed per day, and their cost, from the priced lines.

    A line uses every supply listed for its menu item's sku (one unit of supply
    per unit sold).  Lines are first reduced to (day, sku) units, so the join
    with the supplies list sees one row per sku and day, however popular an item.
    """
    dated = (fact.where(F.col("sku").isNotNull())
             .join(order_days(orders), "order_id")
             .where(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("day"), "sku")
             .agg(F.sum("quantity").alias("units")))
    uses = supplies.select(F.col("id").alias("supply_id"), F.col("name").alias("supply"), "cost", "sku")
    return (dated.join(uses, "sku")
            .groupBy("day", "supply_id", "supply")
            .agg(F.sum("units").alias("units"),
                 F.sum(F.col("units") * F.col("cost")).alias("cost")))


def run_daily_supply_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_supply_usage(silver.run_fact_order_items(spark, source_dir),
                              silver.run_dim_orders(spark, source_dir), raw.supplies(spark, source_dir))


DAILY_SUPPLY_USAGE_SQL = with_views("""
SELECT CAST(d.order_date AS DATE) AS day, s.id AS supply_id, s.name AS supply,
       sum(f.quantity) AS units, sum(f.quantity * s.cost) AS cost
FROM fact_order_items f
JOIN (SELECT order_id, min(order_date) AS order_date FROM dim_orders
      WHERE order_id IS NOT NULL GROUP BY 1) d USING (order_id)
JOIN raw_supplies s ON s.sku = f.sku
WHERE d.order_date IS NOT NULL
GROUP BY 1, 2, 3""")
