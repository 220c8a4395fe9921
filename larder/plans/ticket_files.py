"""Load folders of ticket files, and load corrected files in place of rejected ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans import silver
from larder.plans.pipeline import store_ticket_mart
from larder.session import shared_dir
from larder.sources import ticket_feed
from larder.warehouse import StoredTable, Warehouse

log = logging.getLogger("larder")

BRONZE = ("bronze", "bronze_raw_tickets")
FILES, LINES = ("quarantine", "ticket_files"), ("quarantine", "ticket_lines")


def _quarantine(wh: Warehouse) -> Warehouse:
    return Warehouse(wh.spark, wh.root, layers=("quarantine",))


def load_ticket_folder(wh: Warehouse, folder: str) -> StoredTable:
    """Load all JSON Lines files below ``folder`` into bronze, one row per record.

    Each row names its ``source_file`` and ``line_number``; nested objects become typed
    fields at any depth.  The report of all files and the lines of rejected ones are stored
    in the quarantine layer first, also when no file is accepted, which fails the load.
    """
    shared_dir(wh.spark)
    lines = ticket_feed.read_numbered_files(wh.spark, folder)
    classified = ticket_feed.classify_lines(lines)
    report = ticket_feed.stored_report(classified)
    ticket_feed.log_rejected_files(report)
    aside = _quarantine(wh)
    aside.store(*FILES, report)
    aside.store(*LINES, ticket_feed.quarantined_lines(classified, report))
    good = ticket_feed.accepted_object_lines(lines, report)
    records = ticket_feed.parse_records(good, ticket_feed.nested_schema(good), keep=("source_file", "line_id"))
    return wh.store(*BRONZE, records.withColumnRenamed("line_id", "line_number"))


def replay_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load corrected ticket files and renew the tickets mart; returns the report of these files.

    ``lines`` are the landed lines of the corrected files alone.  An accepted file replaces
    whatever the stored tickets hold under its name, so replaying it again changes nothing,
    and it leaves the quarantine.  A file that still holds a malformed line stays there
    with its new lines; if an earlier version of it was accepted, that version stays loaded.
    """
    shared_dir(wh.spark)
    wh.restore()
    aside = _quarantine(wh)
    old_files, old_lines = aside.table(*FILES), aside.table(*LINES)
    classified = ticket_feed.classify_lines(lines)
    report = ticket_feed.stored_report(classified)
    ticket_feed.log_rejected_files(report)
    accepted = report.where("accepted").select("source_file")
    if not accepted.isEmpty():
        records = ticket_feed.parse_records(ticket_feed.accepted_object_lines(lines, report),
                                            ticket_feed.record_schema(lines, report))
        kept = wh.table(*BRONZE).join(accepted, "source_file", "left_anti")
        wh.store(*BRONZE, kept.unionByName(records, allowMissingColumns=True).select(*_column_order(wh, records)))
        wh.store("silver", "tickets", silver.conform_tickets(wh.table(*BRONZE)))
    loaded_before = old_files.where("accepted").select("source_file")
    judged = report.join(loaded_before, "source_file", "left_anti").unionByName(
        report.where("accepted").join(loaded_before, "source_file", "left_semi"))
    fresh = ticket_feed.quarantined_lines(classified, judged)
    aside.store(*LINES, old_lines.join(judged, "source_file", "left_anti").unionByName(fresh))
    aside.store(*FILES, old_files.join(judged, "source_file", "left_anti").unionByName(judged))
    store_ticket_mart(wh)
    return report


def _column_order(wh: Warehouse, records: DataFrame) -> list[str]:
    """Stored columns first, then those that only the new records have."""
    stored = wh.table(*BRONZE).columns
    return [*stored, *(c for c in records.columns if c not in stored)]
