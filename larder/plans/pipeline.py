"""Batch jobs: the full layered build, the gold-only refresh and single ingests.

Each layer reads the stored tables of the layer below, so every job restarts
from committed Parquet rather than from a long lineage, and a lost executor only
re-runs tasks of the current stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import gold, silver
from larder.session import stored
from larder.sources import ticket_feed
from larder.sources.csv_export import read_csv_export
from larder.warehouse import StoredTable, Warehouse

log = logging.getLogger("larder")


@dataclass
class SourceLocations:
    """Where the seven sources land: six CSV exports and the ticket feed.

    The feed is a folder of JSON Lines text files, or with ``lines_as_table`` a Parquet
    table of landed lines.
    """

    customers: str
    orders: str
    items: str
    products: str
    stores: str
    supplies: str
    ticket_lines: str
    lines_as_table: bool = True


# Bronze table name for each CSV export field of SourceLocations.
CSV_BRONZE_TABLES = [
    ("customers", "bronze_raw_customers"),
    ("orders", "bronze_raw_orders"),
    ("items", "bronze_raw_items"),
    ("products", "bronze_raw_products"),
    ("stores", "bronze_raw_stores"),
    ("supplies", "bronze_raw_supplies"),
]

SILVER_INPUTS = ["dim_orders", "fact_order_items", "tickets"]

# Orders, order lines and both marts are stored bucketed by order, so the hourly refresh
# groups and joins them without shuffling.  Tickets are mostly text and are only counted
# per order, so moving the counts at each refresh is cheaper than moving the tickets once.
ORDER_KEY = ("order_id",)

# Menus of up to so many rows are sent whole to every executor.
BROADCAST_MENU_ROWS = 500_000


def ingest_csv(wh: Warehouse, table_name: str, path: str) -> StoredTable:
    """Land one CSV export in bronze, replacing the previous copy whole."""
    return wh.store("bronze", table_name, read_csv_export(wh.spark, path))


def ingest_ticket_lines(wh: Warehouse, lines: DataFrame) -> StoredTable:
    """Strict batch load of the landed feed into bronze.

    The report of all files and the lines that were left out are stored beside it, in
    the quarantine layer.
    """
    load = ticket_feed.load_feed(lines)
    ticket_feed.log_rejected_files(load.report)
    aside = Warehouse(wh.spark, wh.root, layers=("quarantine",))
    aside.store("quarantine", "ticket_files", load.report)
    aside.store("quarantine", "ticket_lines", load.quarantine)
    return wh.store("bronze", "bronze_raw_tickets", load.records)


def _store_fact(wh: Warehouse, items: DataFrame, menu: DataFrame) -> StoredTable:
    """Store the priced order lines; the menu's long texts are added after the lines are dealt to buckets."""
    if menu.count() > BROADCAST_MENU_ROWS:
        return wh.store("silver", "fact_order_items", silver.fact_order_items(items, menu), bucket_by=ORDER_KEY)
    return wh.store("silver", "fact_order_items", items, bucket_by=ORDER_KEY,
                    finish=lambda lines: silver.fact_order_items(lines, F.broadcast(menu)))


def build_silver(wh: Warehouse) -> list[StoredTable]:
    """Conform the stored bronze tables into the four silver tables.

    Orders and order lines are written bucketed by ``order_id``: one shuffle
    here instead of one per refresh.
    """
    def b(name: str) -> DataFrame:
        return wh.table("bronze", name)

    return [
        wh.store("silver", "dim_customers", silver.dim_customers(b("bronze_raw_customers"))),
        wh.store("silver", "dim_orders", silver.dim_orders(b("bronze_raw_orders")), bucket_by=ORDER_KEY),
        _store_fact(wh, b("bronze_raw_items"), b("bronze_raw_products")),
        wh.store("silver", "tickets", silver.conform_tickets(b("bronze_raw_tickets"))),
    ]


def store_ticket_mart(wh: Warehouse) -> StoredTable:
    """Recompute the tickets mart from the stored silver tables; order rows stay in their buckets."""
    counts = gold.ticket_counts(wh.table("silver", "tickets")).repartition(wh.buckets, *ORDER_KEY)
    return wh.store("gold", "gold_tickets_per_order",
                    [gold.with_ticket_counts(part, counts) for part in wh.parts("silver", "dim_orders")],
                    bucket_by=ORDER_KEY, orders_with_tickets=F.count_if(F.col("ticket_count") > 0))


def refresh_gold(wh: Warehouse) -> list[StoredTable]:
    """Recompute both marts from the stored silver tables; each is published on its own.

    Orders with and without an id are joined apart, so that the former stay in their buckets.
    Their totals are stored before the overall average is taken, so order lines are read once.
    """
    missing = [t for t in SILVER_INPUTS if not wh.exists("silver", t)]
    if missing:
        raise RuntimeError(f"silver tables missing, run a full build first: {missing}")
    orders = wh.parts("silver", "dim_orders")
    totals = gold.order_totals(wh.table("silver", "fact_order_items"))
    with_totals = stored(reduce(DataFrame.unionAll, [gold.with_order_totals(part, totals) for part in orders]))
    aov = wh.store("gold", "gold_avg_order_value", gold.with_overall_average(with_totals),
                   bucket_by=ORDER_KEY, overall_avg_order_value=F.avg("order_total"))
    log.info("overall average order value: %s", aov.metrics["overall_avg_order_value"])
    tpo = store_ticket_mart(wh)
    log.info("orders with at least one ticket: %s", tpo.metrics["orders_with_tickets"])
    return [aov, tpo]


def _counts(spark: SparkSession, tables: list[StoredTable], with_layer: bool = True) -> DataFrame:
    if with_layer:
        return spark.createDataFrame([(s.layer, s.table_name, s.row_count) for s in tables],
                                     "layer string, table_name string, row_count bigint")
    return spark.createDataFrame([(s.table_name, s.row_count) for s in tables],
                                 "table_name string, row_count bigint")


def full_build(spark: SparkSession, sources: SourceLocations, warehouse_root: str,
               buckets: int | None = None) -> DataFrame:
    """Build all thirteen tables in layer order and return their row counts.

    A failing step stops the job; tables stored before it keep their new
    version and all others their previous one.  Rerunning on the same sources
    stores equal tables.  Tables keyed by order are split into ``buckets``, by default as
    many as a shuffle has partitions.
    """
    wh = Warehouse(spark, warehouse_root, buckets=buckets)
    wh.ensure_layers()
    tables = [ingest_csv(wh, table, getattr(sources, field)) for field, table in CSV_BRONZE_TABLES]
    read_lines = spark.read.parquet if sources.lines_as_table else partial(ticket_feed.read_jsonl_files, spark)
    tables.append(ingest_ticket_lines(wh, read_lines(sources.ticket_lines)))
    tables += build_silver(wh)
    tables += refresh_gold(wh)
    for s in tables:
        log.info("built %s.%s with %s rows", s.layer, s.table_name, s.row_count)
    return _counts(spark, tables)


def gold_refresh(spark: SparkSession, warehouse_root: str, buckets: int | None = None) -> DataFrame:
    """The hourly refresh: re-register committed tables, then rebuild both marts from silver."""
    wh = Warehouse(spark, warehouse_root, buckets=buckets)
    wh.restore()
    return _counts(spark, refresh_gold(wh), with_layer=False)


def quarantine_feed(spark: SparkSession, lines: DataFrame, warehouse_root: str) -> StoredTable:
    """Store the lines the strict feed load leaves out, with reasons, for replay."""
    wh = Warehouse(spark, warehouse_root, layers=("quarantine",))
    return wh.store("quarantine", "ticket_lines", ticket_feed.load_feed(lines).quarantine)
