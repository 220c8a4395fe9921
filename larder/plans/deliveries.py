"""Keep the order marts up to date from deliveries of new exports, without reading old ones.

Every delivery adds three small tables: its conformed orders, the revenue of its lines
per order id and the tickets of its accepted feed files per order id.  These add up in any
order, so lines and tickets may arrive before their order.  A delivery counts from the moment
its name is in the log; what a stopped run left behind has no log entry and is ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sums import exact_parts, joined_parts
from larder.operators.joins import left_join_on_key
from larder.plans import gold, silver
from larder.plans.incremental import COUNT_KEYS
from larder.session import shared_dir
from larder.sources import ticket_feed
from larder.warehouse import Warehouse

LOG = "delivery string, run string, ticket_keys array<string>, loaded_at timestamp_ntz"
TOTALS = "order_id bigint, exact decimal(38,12), large double, run string"
TICKETS = "order_id bigint, orderID bigint, ids bigint, ticket_ids bigint, run string"
REPORT = ("source_file string, lines bigint, blank_lines bigint, malformed_lines bigint, accepted boolean, "
          "first_bad_line_id bigint, run string")


@dataclass
class Delivery:
    """New rows of one or more exports under a name that no other delivery has."""

    name: str
    orders: DataFrame | None = None
    items: DataFrame | None = None
    ticket_lines: DataFrame | None = None


def _read(wh: Warehouse, part: str, schema: str | None = None) -> DataFrame | None:
    """A table of the delivery store; None before its first row."""
    reader = wh.spark.read.schema(schema) if schema else wh.spark.read.option("mergeSchema", True)
    try:
        return reader.parquet(f"{wh.root}/_deliveries/{part}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def loaded_deliveries(wh: Warehouse) -> DataFrame:
    """One row (delivery, run, ticket_keys, loaded_at) per loaded delivery."""
    log = _read(wh, "log", LOG)
    return wh.spark.createDataFrame([], LOG) if log is None else log


def load_delivery(wh: Warehouse, delivery: Delivery, menu: DataFrame) -> bool:
    """Add one delivery to the warehouse and renew both marts; False if it was loaded before.

    Offering a delivery again, or running one again that stopped part-way, leaves the marts
    as one complete run does.  Ticket files are accepted or rejected whole; rejected ones
    are listed in the table ``quarantine.rejected_ticket_files``.
    """
    shared_dir(wh.spark)
    fresh = loaded_deliveries(wh).where(F.col("delivery") == delivery.name).isEmpty()
    if fresh:
        run, keys = uuid.uuid4().hex, []
        add = lambda part, rows: rows.write.parquet(f"{wh.root}/_deliveries/{part}/run={run}")
        if delivery.orders is not None:
            add("orders", silver.dim_orders(delivery.orders))
        if delivery.items is not None:
            exact, large = exact_parts(gold.finite("line_total"))
            add("totals", silver.fact_order_items(delivery.items, menu).where("order_id IS NOT NULL")
                .groupBy("order_id").agg(exact.alias("exact"), large.alias("large")))
        if delivery.ticket_lines is not None:
            keys = _add_tickets(delivery.ticket_lines, add)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (wh.spark.createDataFrame([(delivery.name, run, keys, now)], LOG).coalesce(1)
         .write.mode("append").parquet(f"{wh.root}/_deliveries/log"))
    _store_marts(wh)
    return fresh


def _add_tickets(lines: DataFrame, add) -> list[str]:
    """Count the tickets of accepted files under both key names; returns the key names found."""
    report = ticket_feed.stored_report(ticket_feed.classify_lines(lines))
    ticket_feed.log_rejected_files(report)
    add("ticket_files", report)
    if report.where("accepted").isEmpty():
        return []
    records = ticket_feed.parse_records(ticket_feed.accepted_object_lines(lines, report), COUNT_KEYS, keep=())
    add("tickets", records.groupBy("order_id", "orderID")
        .agg(F.count("id").alias("ids"), F.count("ticket_id").alias("ticket_ids")))
    return ticket_feed.record_schema(lines, report, COUNT_KEYS).fieldNames()


def _loaded(wh: Warehouse, part: str, schema: str | None = None) -> DataFrame | None:
    """Rows of a part that belong to loaded deliveries."""
    rows = _read(wh, part, schema)
    return None if rows is None else rows.join(loaded_deliveries(wh).select("run"), "run", "left_semi")


def current_orders(wh: Warehouse) -> DataFrame:
    """All delivered order rows with ``order_total`` and ``ticket_count`` over all deliveries."""
    orders, totals, tickets = (_loaded(wh, "orders"), _loaded(wh, "totals", TOTALS), _loaded(wh, "tickets", TICKETS))
    if orders is None:
        raise ValueError("no delivery with orders has been loaded")
    rows = orders.drop("run")
    if totals is None:
        rows = rows.withColumn("order_total", F.lit(0.0))
    else:
        total = joined_parts(F.sum("exact"), F.sum("large"))
        rows = left_join_on_key(rows, totals.groupBy("order_id").agg(total.alias("order_total")), "order_id")
    if tickets is None:
        rows = rows.withColumn("ticket_count", F.lit(0).cast("bigint"))
    else:
        # The older key names win if any delivery has them, as in a load of all files at once.
        found = {key for row in loaded_deliveries(wh).select(F.explode("ticket_keys")).distinct().collect() for key in row}
        order_id = "order_id" if "order_id" in found else "orderID"
        counts = (tickets.where(F.col(order_id).isNotNull()).groupBy(F.col(order_id).alias("order_id"))
                  .agg(F.sum("ids" if "id" in found else "ticket_ids").alias("ticket_count")))
        rows = left_join_on_key(rows, counts, "order_id")
    return rows.fillna({"order_total": 0.0, "ticket_count": 0})


def _store_marts(wh: Warehouse) -> None:
    """Renew both marts and the list of rejected ticket files."""
    if _read(wh, "orders") is not None:
        rows = current_orders(wh)
        wh.store("gold", "gold_avg_order_value", gold.with_overall_average(rows.drop("ticket_count")),
                 bucket_by=("order_id",))
        wh.store("gold", "gold_tickets_per_order", rows.drop("order_total"), bucket_by=("order_id",))
    files = _loaded(wh, "ticket_files", REPORT)
    if files is not None:
        Warehouse(wh.spark, wh.root, layers=("quarantine",)).store(
            "quarantine", "rejected_ticket_files", files.where(~F.col("accepted")).drop("run", "accepted"))


def orders_with_marts(wh: Warehouse) -> DataFrame:
    """The stored order-value mart with the ticket count that the other mart has for each order."""
    counts = wh.table("gold", "gold_tickets_per_order").groupBy("order_id").agg(F.max("ticket_count").alias("ticket_count"))
    return (left_join_on_key(wh.table("gold", "gold_avg_order_value"), counts, "order_id")
            .fillna({"ticket_count": 0}))
