"""What changed between two builds of the order marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.warehouse import Warehouse

TOLERANCE = 0.005


@dataclass
class OrderMarts:
    """Both marts of one build, with the same order columns."""

    order_value: DataFrame
    tickets: DataFrame


def stored_marts(wh: Warehouse) -> OrderMarts:
    """The newest marts of a warehouse."""
    return OrderMarts(wh.table("gold", "gold_avg_order_value"), wh.table("gold", "gold_tickets_per_order"))


def mart_changes(old: OrderMarts, new: OrderMarts, tolerance: float = TOLERANCE) -> DataFrame:
    """Order ids that are ``added``, ``removed`` or ``changed``, with totals and tickets before and after.

    An order changed if its rows differ in any column or in how often they occur; totals
    within ``tolerance`` are equal, and the overall average is not compared.  Rows are
    counted with a plus for the new and a minus for the old build, so equal rows cancel
    out without pairing them, and an order with many copies costs no more than one.
    """
    result = ("order_total", "overall_avg_order_value", "ticket_count")
    details = sorted({c for mart in (old.order_value, new.order_value) for c in mart.columns} - {"order_id", *result})

    def rows(build: OrderMarts, side: int) -> DataFrame:
        have = build.order_value.columns
        values = build.order_value.select(
            "order_id", F.struct(*(F.col(c) if c in have else F.lit(None).alias(c) for c in details)).alias("row"),
            F.lit(side).alias("side"), "order_total", F.lit(None).cast("bigint").alias("ticket_count"))
        # Each order has one count, so its tickets row needs no details and adds nothing to the rows.
        tickets = build.tickets.select(
            "order_id", F.lit(None).alias("row"), F.lit(side).alias("side"),
            F.lit(None).cast("double").alias("order_total"), "ticket_count")
        return values.unionByName(tickets)

    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    summaries = [of(-1, "order_total").alias("old_total"), of(1, "order_total").alias("new_total"),
                 of(-1, "ticket_count").alias("old_tickets"), of(1, "ticket_count").alias("new_tickets")]
    differing = (rows(old, -1).unionByName(rows(new, 1))
                 .groupBy("order_id", "row").agg(F.sum("side").alias("surplus"), *summaries)
                 .groupBy("order_id").agg(
                     F.max(F.col("surplus") != 0).alias("rows_differ"),
                     *(F.max(c).alias(c) for c in ("old_total", "new_total", "old_tickets", "new_tickets"))))
    change = (F.when(F.col("old_total").isNull(), "added").when(F.col("new_total").isNull(), "removed")
              .when(F.col("rows_differ") | (F.abs(F.col("old_total") - F.col("new_total")) > tolerance)
                    | (F.col("old_tickets") != F.col("new_tickets")), "changed"))
    return (differing.withColumn("change", change).where(F.col("change").isNotNull())
            .select("order_id", "change", "old_total", "new_total", "old_tickets", "new_tickets"))
