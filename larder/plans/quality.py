"""Data-quality reports: unparsable dates, conflicting copies, orphans, profiles, feed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import parse_iso_utc
from larder.plans import gold, silver
from larder.plans.sql_views import with_views
from larder.sources import raw, ticket_feed
from larder.warehouse import reports_warehouse


def _stack(one_row: DataFrame, label: str, rows: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one row of aggregates into one row per label (all labels always present)."""
    parts = ", ".join(f"'{name}', " + ", ".join(cols) for name, cols in rows)
    return one_row.select(F.expr(f"stack({len(rows)}, {parts}) AS ({label}, {', '.join(names)})"))


def order_date_failures(bronze_orders: DataFrame) -> DataFrame:
    """Order-date texts that are present but do not parse, with rows and first order id."""
    failing = bronze_orders.where(F.col("order_date").isNotNull() & parse_iso_utc("order_date").isNull())
    return failing.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"),
                                             F.min("id").alias("first_order_id"))


def order_status_conflicts(bronze_orders: DataFrame) -> DataFrame:
    """Order ids exported more than once: copies, distinct rows, statuses, conflict flag."""
    whole_row = F.struct(*[F.col(c) for c in bronze_orders.columns])
    # Exact copies collapse first (nulls compare equal when grouping), so the
    # per-id step sees one row per distinct version of the order.
    versions = bronze_orders.groupBy("id", whole_row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("row.status")).alias("statuses"))
    return (per_id.where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def orphan_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that reach no order or no menu item, counted under every reason met."""
    known_orders = orders.select(F.col("id").alias("order_id")).distinct().withColumn("ko", F.lit(True))
    known_products = products.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id")).distinct().withColumn("kp", F.lit(True))
    flagged = (items.select("order_id", "product_id", "quantity")
               .join(known_orders, "order_id", "left").join(known_products, "product_id", "left"))
    reasons = {
        "null_order": F.col("order_id").isNull(),
        "unknown_order": F.col("order_id").isNotNull() & F.col("ko").isNull(),
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("kp").isNull(),
    }
    aggs = []
    for i, cond in enumerate(reasons.values()):
        aggs += [F.count_if(cond).alias(f"l{i}"),
                 F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("bigint").alias(f"u{i}")]
    one = flagged.agg(*aggs)
    return _stack(one, "reason", [(r, [f"l{i}", f"u{i}"]) for i, r in enumerate(reasons)],
                  ["lines", "units"])


def unknown_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids sold on order lines but missing from the menu, with lines, units, amount."""
    menu = products.where(F.col("id").isNotNull()).select(F.col("id").alias("product_id")).distinct()
    lines = items.where(F.col("product_id").isNotNull()).join(menu, "product_id", "left_anti")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.col("amount") * F.col("quantity")), F.lit(0.0)).alias("amount_total"))


def orphan_tickets(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed tickets no order will count, under the first reason that applies."""
    known = orders.select(F.col("id").alias("order_id")).distinct().withColumn("ko", F.lit(True))
    flagged = tickets.select("ticket_id", "order_id", "orderID").join(known, "order_id", "left")
    reason = (F.when(F.col("ticket_id").isNull(), "null_ticket_id")
              .when(F.col("order_id").isNull() & F.col("orderID").isNotNull(), "legacy_order_key")
              .when(F.col("order_id").isNull(), "null_order")
              .when(F.col("ko").isNull(), "unknown_order"))
    names = ["null_ticket_id", "legacy_order_key", "null_order", "unknown_order"]
    one = flagged.withColumn("reason", reason).agg(
        *[F.count_if(F.col("reason") == n).alias(f"t{i}") for i, n in enumerate(names)])
    return _stack(one, "reason", [(n, [f"t{i}"]) for i, n in enumerate(names)], ["tickets"])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values for every column of one table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_distinct(F.col(c)).alias(f"d{i}")]
    one = df.agg(*aggs)
    parts = [(c, [f"n{i}", f"d{i}"]) for i, c in enumerate(df.columns)]
    stacked = _stack(one.withColumnRenamed("rows", "r"), "column_name",
                     [(c, ["r"] + cols) for c, cols in parts], ["rows", "nulls", "distinct_values"])
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                          "distinct_values")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


# Entry points over the raw exports.

def run_order_date_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_date_failures(raw.orders(spark, source_dir))


def run_order_status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_conflicts(raw.orders(spark, source_dir))


def run_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_lines(raw.items(spark, source_dir), raw.orders(spark, source_dir),
                        raw.products(spark, source_dir))


def run_unknown_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_products(raw.items(spark, source_dir), raw.products(spark, source_dir))


def run_orphan_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_tickets(silver.run_conform_tickets(spark, source_dir), raw.orders(spark, source_dir))


def run_column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_null_profile({name: raw.read_export(spark, source_dir, name) for name in raw.ALL_EXPORTS})


def run_feed_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = ticket_feed.classify_lines(raw.feed_lines(spark, source_dir))
    return ticket_feed.file_report(lines)


def run_quarantined_ticket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantined lines of the whole feed, stored as a table and read back."""
    wh = reports_warehouse(spark)
    wh.store("reports", "quarantined_ticket_lines", ticket_feed.load_feed(raw.feed_lines(spark, source_dir)).quarantine)
    return wh.table("reports", "quarantined_ticket_lines")


REVENUE_STEPS = ["distinct_lines", "repeated_lines", "repeated_menu_items", "null_order", "unknown_order",
                 "repeated_orders", "order_mart"]


def revenue_reconciliation(bronze_orders: DataFrame, bronze_items: DataFrame, bronze_products: DataFrame,
                           order_mart: DataFrame) -> DataFrame:
    """Where revenue is lost or counted more than once between the order lines and the order mart.

    Seven steps: the lines without copies; what copies of lines, repeated menu items and
    repeated order rows add; what lines without an order or with an unknown one take
    away; and the sum of the mart itself, which the first six must add up to.  Missing
    amounts count 0.  Lines are added up per order before they meet the orders.
    """
    lines = bronze_items.groupBy(*bronze_items.columns).agg(F.count(F.lit(1)).alias("copies"))
    menu = bronze_products.groupBy(F.col("id").alias("menu_id")).agg(F.count(F.lit(1)).alias("menu_rows"))
    value = F.coalesce(F.nanvl(F.col("amount") * F.col("quantity"), F.lit(None).cast("double")), F.lit(0.0))
    matched = F.coalesce("menu_rows", F.lit(1))
    per_order = (lines.join(menu, F.col("product_id").eqNullSafe(F.col("menu_id")), "left")
                 .groupBy("order_id")
                 .agg(F.sum(value).alias("once"), F.sum(value * (F.col("copies") - 1)).alias("again"),
                      F.sum(value * F.col("copies") * (matched - 1)).alias("menu"),
                      F.sum(value * F.col("copies") * matched).alias("total")))
    known = bronze_orders.where("id IS NOT NULL").groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("order_rows"))
    lost, no_order = F.col("order_rows").isNull(), F.col("order_id").isNull()
    steps = per_order.join(known, "order_id", "left").agg(
        F.sum("once").alias("s1"), F.sum("again").alias("s2"), F.sum("menu").alias("s3"),
        F.sum(F.when(no_order, -F.col("total"))).alias("s4"),
        F.sum(F.when(lost & ~no_order, -F.col("total"))).alias("s5"),
        F.sum(F.col("total") * (F.col("order_rows") - 1)).alias("s6"))
    both = steps.withColumn("s7", order_mart.agg(F.sum("order_total")).scalar())
    rows = [F.struct(F.lit(n).alias("step"), F.lit(item).alias("item"),
                     F.coalesce(f"s{n}", F.lit(0.0)).alias("revenue")) for n, item in enumerate(REVENUE_STEPS, 1)]
    return both.select(F.inline(F.array(*rows)))


def run_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_reconciliation(raw.orders(spark, source_dir), raw.items(spark, source_dir),
                                  raw.products(spark, source_dir), gold.aov_mart(spark, source_dir))


# DuckDB statements of the reports over the raw exports, for tests.
ORDER_DATE_FAILURES_SQL = r"""
SELECT order_date, count(*) AS rows, min(id) AS first_order_id FROM raw_orders
WHERE order_date IS NOT NULL AND NOT (
  regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
  AND left(order_date, 4) <> '0000'
  AND TRY_CAST(regexp_replace(order_date, '^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})?$', '\1 00:00:00\2')
               AS TIMESTAMPTZ) IS NOT NULL)
GROUP BY 1"""

ORDER_STATUS_CONFLICTS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT (id, user_id, order_date, status, store_id)) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses,
       count(DISTINCT (id, user_id, order_date, status, store_id)) > 1 AS conflicting
FROM raw_orders GROUP BY id HAVING count(*) > 1"""

ORPHAN_LINES_SQL = """
WITH f AS (SELECT i.quantity, i.order_id IS NULL AS c0,
                  i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT id FROM raw_orders) AS c1,
                  i.product_id IS NULL AS c2,
                  i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL) AS c3
           FROM raw_items i)
SELECT 'null_order' AS reason, count(*) FILTER (WHERE c0) AS lines, coalesce(sum(quantity) FILTER (WHERE c0), 0) AS units FROM f
UNION ALL SELECT 'unknown_order', count(*) FILTER (WHERE c1), coalesce(sum(quantity) FILTER (WHERE c1), 0) FROM f
UNION ALL SELECT 'null_product', count(*) FILTER (WHERE c2), coalesce(sum(quantity) FILTER (WHERE c2), 0) FROM f
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE c3), coalesce(sum(quantity) FILTER (WHERE c3), 0) FROM f"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product_id, count(*) AS lines, sum(quantity) AS units,
       coalesce(sum(amount * quantity), 0.0) AS amount_total
FROM raw_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL) GROUP BY 1"""

ORPHAN_TICKETS_SQL = with_views("""
, orphan AS (SELECT CASE WHEN ticket_id IS NULL THEN 'null_ticket_id'
                    WHEN order_id IS NULL AND orderID IS NOT NULL THEN 'legacy_order_key'
                    WHEN order_id IS NULL THEN 'null_order'
                    WHEN order_id NOT IN (SELECT id FROM raw_orders) THEN 'unknown_order' END AS reason
        FROM tickets)
SELECT n.reason, count(r.reason) AS tickets
FROM (VALUES ('null_ticket_id'), ('legacy_order_key'), ('null_order'), ('unknown_order')) n(reason)
LEFT JOIN orphan r USING (reason) GROUP BY 1""")

FEED_FILE_VALIDATION_SQL = with_views("""
SELECT source_file, lines, blank_lines, malformed_lines,
       malformed_lines = 0 AND lines > blank_lines AS accepted, first_bad_line_id
FROM feed_files""")

QUARANTINED_TICKET_LINES_SQL = with_views("""
SELECT k.line_id, k.source_file,
       CASE WHEN f.lines = f.blank_lines THEN 'empty_file'
            WHEN k.kind = 'malformed' THEN 'malformed' ELSE 'rejected_file' END AS reason, k.body
FROM feed_kind k JOIN feed_files f USING (source_file)
WHERE NOT (f.malformed_lines = 0 AND f.lines > f.blank_lines)
  AND (f.lines = f.blank_lines OR k.kind <> 'blank')""")

REVENUE_RECONCILIATION_SQL = with_views("""
, sums AS (SELECT
  (SELECT sum(amount * quantity) FROM (SELECT DISTINCT * FROM raw_items)) AS lines_once,
  (SELECT sum(amount * quantity) FROM raw_items) AS all_lines,
  (SELECT sum(line_total) FROM fact_order_items) AS fact,
  (SELECT sum(line_total) FROM fact_order_items WHERE order_id IS NULL) AS no_order,
  (SELECT sum(line_total) FROM fact_order_items f
   WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = f.order_id)) AS lost,
  (SELECT sum(order_total) FROM (SELECT DISTINCT order_id, order_total FROM gold_avg_order_value)) AS orders_once,
  (SELECT sum(order_total) FROM gold_avg_order_value) AS mart)
SELECT CAST(s.step AS INTEGER) AS step, s.item, coalesce(s.revenue, 0.0) AS revenue FROM sums, LATERAL (VALUES
  (1, 'distinct_lines', lines_once), (2, 'repeated_lines', all_lines - lines_once),
  (3, 'repeated_menu_items', fact - all_lines), (4, 'null_order', -no_order), (5, 'unknown_order', -lost),
  (6, 'repeated_orders', mart - orders_once), (7, 'order_mart', mart)) s(step, item, revenue)""")
