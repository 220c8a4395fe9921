"""The seven raw exports as landed Parquet tables under one folder.

``<source_dir>/<name>.parquet`` holds each export.  The readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources import ticket_feed

CUSTOMERS = "raw_customers"
ORDERS = "raw_orders"
ITEMS = "raw_items"
PRODUCTS = "raw_products"
STORES = "raw_stores"
SUPPLIES = "raw_supplies"
FEED = "ticket_feed"

ALL_EXPORTS = [CUSTOMERS, ORDERS, ITEMS, PRODUCTS, STORES, SUPPLIES, FEED]


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, CUSTOMERS)


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, ORDERS)


def items(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, ITEMS)


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, PRODUCTS)


def stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, STORES)


def supplies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, SUPPLIES)


def feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed ticket-feed lines: line_id, source_file, landed_at, body."""
    return read_export(spark, source_dir, FEED)


def bronze_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket records from the accepted feed files (the strict batch load)."""
    return ticket_feed.load_feed(feed_lines(spark, source_dir)).records
