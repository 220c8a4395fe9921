"""Streaming order totals: order lines are priced as they land and added up on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.sums import exact_sum
from larder.plans import silver
from larder.plans.gold import finite
from larder.plans.sql_views import with_views
from larder.streaming.runner import StreamPaths, append_stream, appended

# Shape of a landed order line, declared up front.
ITEM_LINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])

def run_order_totals_stream(spark: SparkSession, landing_dir: str, menu: DataFrame, paths: StreamPaths,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Price each arriving line against the menu and append its order id and value.

    The menu is a static table joined to the stream (null keys match, duplicate
    menu ids fan out).
    """
    reader = spark.readStream.schema(ITEM_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fact = silver.fact_order_items(reader.parquet(landing_dir), menu)
    return append_stream(fact.where("order_id IS NOT NULL").select("order_id", "line_total"), paths, available_now)


def order_totals_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current totals: one row per order id seen, 0.0 when all its lines are unpriced."""
    lines = appended(spark, paths, "order_id bigint, line_total double")
    return lines.groupBy("order_id").agg(F.coalesce(exact_sum(finite("line_total")), F.lit(0.0)).alias("order_total"),
                                         F.count(F.lit(1)).alias("lines"))


# DuckDB statement of the final totals over all order lines, for tests.
STREAM_ORDER_TOTALS_UPSERT_SQL = with_views("""
SELECT order_id, coalesce(sum(line_total), 0.0) AS order_total, count(*) AS lines
FROM fact_order_items WHERE order_id IS NOT NULL GROUP BY 1""")
