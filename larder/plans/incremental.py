"""Incremental tickets-per-order: count newly landed feed files and renew the mart.

Each run judges only files it has not seen, with the batch rules (a file with a
malformed line, or with only blank lines, is rejected whole).  It stores their ticket
counts for every order id, known or not, then records the files; counts without
recorded files belong to a stopped run and are ignored, so no file counts twice.  The
mart joins all recorded counts to the current orders, so it always equals a full
rebuild, whatever happened to the stored mart or the orders in between.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import gold, silver
from larder.session import shared_dir
from larder.sources import ticket_feed
from larder.warehouse import Warehouse

log = logging.getLogger("larder")

MART = ("gold", "gold_tickets_per_order")

FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("first_bad_line_id", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

# Only the keys the counts need are parsed from each line.
COUNT_KEYS = T.StructType([f for f in ticket_feed.TICKET_LINE_SCHEMA.fields
                           if f.name in ("id", "ticket_id", "order_id", "orderID")])


def _files_log(wh: Warehouse) -> DataFrame | None:
    try:
        return wh.spark.read.schema(FILES_SCHEMA).parquet(f"{wh.root}/_ticket_feed_files")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


COUNTS_SCHEMA = "order_id bigint, ticket_count bigint, run string"


def _new_counts(lines: DataFrame, report: DataFrame) -> DataFrame | None:
    """Tickets per order id over the accepted files of ``report``; None if there is none."""
    if report.where("accepted").isEmpty():
        return None
    found = ticket_feed.record_schema(lines, report, COUNT_KEYS).fieldNames()
    schema = T.StructType([f for f in COUNT_KEYS.fields if f.name in found])
    records = ticket_feed.parse_records(ticket_feed.accepted_object_lines(lines, report), schema)
    return gold.ticket_counts(silver.conform_tickets(records))


def refresh_from_new_files(wh: Warehouse, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add feed files not loaded before and store the mart for the current ``orders`` (dim_orders).

    Returns the per-file report of this run (empty when no new file landed).
    """
    shared_dir(wh.spark)
    wh.restore()
    seen = _files_log(wh)
    if seen is not None:
        lines = lines.join(seen.select("source_file").distinct(), "source_file", "left_anti")
    report = ticket_feed.stored_report(ticket_feed.classify_lines(lines))
    ticket_feed.log_rejected_files(report)
    folder = f"{wh.root}/_ticket_counts"
    if not report.isEmpty():
        run = uuid.uuid4().hex
        counts = _new_counts(lines, report)
        if counts is not None:
            counts.write.parquet(f"{folder}/run={run}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (report.select("source_file", "accepted", "first_bad_line_id", F.lit(run).alias("run"),
                       F.lit(now).alias("recorded_at"))
         .coalesce(1).write.mode("append").parquet(f"{wh.root}/_ticket_feed_files"))
    recorded = _files_log(wh)
    if recorded is None or recorded.where("accepted").isEmpty():
        totals = wh.spark.createDataFrame([], "order_id bigint, ticket_count bigint")
    else:
        totals = (wh.spark.read.schema(COUNTS_SCHEMA).parquet(folder)
                  .join(recorded.select("run").distinct(), "run", "left_semi")
                  .groupBy("order_id").agg(F.sum("ticket_count").alias("ticket_count")))
    wh.store(*MART, gold.with_ticket_counts(orders, totals), bucket_by=("order_id",))
    return report
