"""Streams over small landed files, merge laws and fetch failures."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from larder.plans import silver, support
from larder.sources import raw
from larder.sources.remote import FetchError, fetch_to_landing
from larder.streaming import tickets as ticket_streams
from larder.streaming.runner import StreamPaths
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture()
def scratch(spark):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_current_state_merges_in_any_batches(spark, sf_small):
    tickets = silver.run_conform_tickets(spark, sf_small)
    feed = raw.feed_lines(spark, sf_small)
    whole = support.ticket_current_state(tickets, feed)
    rows = support.ticket_state_rows(tickets, feed)
    parts = [rows.where(F.col("latest.line_id") % 3 == k) for k in range(3)]
    stepwise = support.merge_ticket_states(support.merge_ticket_states(parts[0], parts[1]), parts[2])
    assert_same_rows(rows_of_spark(support.current_state_view(stepwise)), rows_of_spark(whole))


def test_stream_bronze_judges_lines_alone(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up feed lines for the test, one file per landing: valid, blank, malformed.
    lines = [
        (1, "f1", t0, '{"id": "t1", "order_id": 5, "status": "open"}'),
        (2, "f1", t0 + dt.timedelta(minutes=1), "   "),
        (3, "f1", t0 + dt.timedelta(minutes=2), "{'id': 't2'}"),
        (4, "f2", t0 + dt.timedelta(hours=1), '{"id": "t1", "order_id": 5, "status": "closed"}'),
        (5, "f2", t0 + dt.timedelta(hours=2), '{"id": "t1", "order_id": 5, "status": "open"}'),
    ]
    schema = ticket_streams.LANDED_LINE_SCHEMA
    landing = f"{scratch}/landing"
    paths = StreamPaths(f"{scratch}/cp-{uuid.uuid4().hex}", f"{scratch}/out")
    spark.createDataFrame(lines[:3], schema).coalesce(1).write.mode("append").parquet(landing)
    ticket_streams.run_bronze_stream(spark, landing, paths)
    ticket_streams.run_bronze_stream(spark, landing, paths)
    spark.createDataFrame(lines[3:], schema).coalesce(1).write.mode("append").parquet(landing)
    ticket_streams.run_bronze_stream(spark, landing, paths)
    bronze = ticket_streams.bronze_table(spark, paths)
    assert sorted(r.line_id for r in bronze.collect()) == [1, 4, 5]
    quarantine = ticket_streams.quarantine_table(spark, paths)
    assert [(r.line_id, r.reason) for r in quarantine.collect()] == [(3, "malformed")]

    cpaths = StreamPaths(f"{scratch}/cp-{uuid.uuid4().hex}", f"{scratch}/counts")
    ticket_streams.run_ticket_counts_stream(spark, landing, cpaths, files_per_batch=1)
    counts = ticket_streams.ticket_counts_table(spark, cpaths).collect()
    assert [(r.order_id, r.ticket_count) for r in counts] == [(5, 3)]

    dpaths = StreamPaths(f"{scratch}/cp-{uuid.uuid4().hex}", f"{scratch}/dedup")
    ticket_streams.run_dedup_stream(spark, landing, dpaths, files_per_batch=1)
    dedup = sorted((r.line_id, r.status, r.copies) for r in ticket_streams.dedup_table(spark, dpaths).collect())
    assert dedup == [(1, "open", 2), (4, "closed", 1)]


def test_fetch_fails_on_unreachable_source(spark, scratch):
    urls = spark.createDataFrame([(f"file://{scratch}/missing.csv",)], "url string")
    with pytest.raises(Exception, match="FetchError|missing.csv"):
        fetch_to_landing(urls, f"{scratch}/landing").collect()
    assert FetchError.__mro__[1] is RuntimeError


def test_created_windows_drop_lines_behind_the_watermark(spark, scratch):
    t0 = dt.datetime(2024, 1, 8)
    schema = ticket_streams.LANDED_LINE_SCHEMA
    # Made-up lines: the second file brings one line created two days before
    # the newest creation time already seen, so its hour is behind the watermark.
    first = [(1, "a", t0, '{"id": "t1", "created_at": "2024-01-05T10:05:00Z"}'),
             (2, "a", t0, '{"id": "t2", "created_at": "2024-01-07T10:10:00Z"}')]
    second = [(3, "b", t0, '{"id": "t3", "created_at": "2024-01-05T11:00:00Z"}'),
              (4, "b", t0, '{"id": "t4", "created_at": "2024-01-07T10:30:00Z"}')]
    landing = f"{scratch}/landing"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    paths = StreamPaths(f"{scratch}/cp-{uuid.uuid4().hex}", f"{scratch}/windows")
    ticket_streams.run_created_windows_stream(spark, landing, paths)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    ticket_streams.run_created_windows_stream(spark, landing, paths)
    got = sorted((r.window_start, r.tickets) for r in ticket_streams.created_windows_table(spark, paths).collect())
    assert got == [(dt.datetime(2024, 1, 5, 10), 1), (dt.datetime(2024, 1, 7, 10), 2)]


def test_fetch_lands_exact_copies(spark, scratch, sf_small):
    from pathlib import Path

    sources = [Path(sf_small, f"{name}.parquet") for name in raw.ALL_EXPORTS]
    urls = spark.createDataFrame([(p.resolve().as_uri(),) for p in sources], "url string")
    landed = {r.url: r for r in fetch_to_landing(urls, f"{scratch}/landing", parallelism=3).collect()}
    for p in sources:
        row = landed[p.resolve().as_uri()]
        assert row.status == 200
        assert Path(row.path).read_bytes() == p.read_bytes()
        assert row.bytes == p.stat().st_size


def landed(spark, landing, rows):
    """Land made-up lines (id, landing time, body) as one file."""
    lines = [(i, f"f{i}", at, body) for i, at, body in rows]
    spark.createDataFrame(lines, ticket_streams.LANDED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_output_of_another_checkpoint_is_refused(spark, scratch):
    landing, t0 = f"{scratch}/landing", dt.datetime(2024, 1, 1)
    paths = StreamPaths(f"{scratch}/one", f"{scratch}/counts")
    for i in range(5):  # one batch per file, all for order 7
        landed(spark, landing, [(i, t0, '{"id": "t%d", "order_id": 7}' % i)])
    ticket_streams.run_ticket_counts_stream(spark, landing, paths, files_per_batch=1)
    with pytest.raises(ValueError, match="another checkpoint"):
        ticket_streams.run_ticket_counts_stream(spark, landing, StreamPaths(f"{scratch}/two", paths.output))
    assert [tuple(r) for r in ticket_streams.ticket_counts_table(spark, paths).collect()] == [(7, 5)]


def test_order_ids_are_read_as_in_the_batch_load(spark, scratch):
    landing, paths = f"{scratch}/landing", StreamPaths(f"{scratch}/cp", f"{scratch}/counts")
    landed(spark, landing, [(i, dt.datetime(2024, 1, 1), '{"id": "a", "order_id": %s}' % n)
                            for i, n in enumerate(['"12"', "12.0", "12", "12.5"])])
    ticket_streams.run_ticket_counts_stream(spark, landing, paths)
    assert [tuple(r) for r in ticket_streams.ticket_counts_table(spark, paths).collect()] == [(12, 3)]


def test_arrival_hours_follow_no_time_zone(spark, scratch):
    landing, paths = f"{scratch}/landing", StreamPaths(f"{scratch}/cp", f"{scratch}/volume")
    landed(spark, landing, [(1, dt.datetime(2024, 3, 10, 2, 30), '{"id": "a", "channel": "web"}')])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # no such hour there
    try:
        ticket_streams.run_volume_hourly_stream(spark, landing, paths)
        rows = ticket_streams.volume_hourly_table(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(dt.datetime(2024, 3, 10, 2), "web", 1, 1)]
