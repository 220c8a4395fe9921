"""Restarts, late files, repeated refreshes and unusual source files.  All rows are made up."""

import json
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import parse_iso_utc, utc_instant
from larder.plans import gold, incremental, silver, support
from larder.sources import ticket_feed
from larder.sources.csv_export import read_csv_export
from larder.streaming import tickets
from larder.streaming.runner import StreamPaths
from larder.warehouse import Warehouse

START = datetime(2024, 1, 2, 12)


def feed(spark, files):
    """Lines of {file: [record or text]}, landed an hour apart."""
    rows = [(100 * i + j, name, START + timedelta(hours=i), r if isinstance(r, str) else json.dumps(r))
            for i, (name, records) in enumerate(files.items()) for j, r in enumerate(records)]
    return spark.createDataFrame(rows, tickets.LANDED_LINE_SCHEMA)


def test_stateful_stream_resumes_after_output_without_commit(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    feed(spark, {"a": [{"id": "1", "order_id": 7}] * 3}).coalesce(1).write.mode("append").parquet(landing)
    tickets.run_ticket_counts_stream(spark, landing, StreamPaths(str(tmp_path / "one"), out))
    # The same checkpoint as if the stream had stopped before its last commit.
    shutil.copytree(tmp_path / "one", tmp_path / "two", ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n.strip(".").startswith("0")])
    feed(spark, {"b": [{"id": "2", "order_id": 7}]}).coalesce(1).write.mode("append").parquet(landing)
    paths = StreamPaths(str(tmp_path / "two"), out)
    tickets.run_ticket_counts_stream(spark, landing, paths)
    assert [tuple(r) for r in tickets.ticket_counts_table(spark, paths).collect()] == [(7, 4)]


def test_files_out_of_order_are_counted(spark, tmp_path):
    landing, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    lines = feed(spark, {"a": [{"id": "1", "channel": "web"}]})
    lines.coalesce(1).write.mode("append").parquet(landing)
    tickets.run_volume_hourly_stream(spark, landing, paths)
    early = lines.withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 10 HOURS"))
    early.coalesce(1).write.mode("append").parquet(landing)
    tickets.run_volume_hourly_stream(spark, landing, paths)
    assert tickets.volume_hourly_table(spark, paths).agg(F.sum("lines")).first()[0] == 2


def test_timestamps_on_days_when_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z", "2024-03-10T02:30:00Z", "2024-03-10T07:00:00.25Z",
                 "2024-03-10\n"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_utc("t").alias("utc"))
        rows = df.select("t", F.col("utc").cast("string"), parse_iso_utc("t").eqNullSafe(F.col("utc")),
                         F.unix_micros(utc_instant("utc")).alias("micros")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for row in rows[:4]:
        assert row["utc"] == row["t"].replace("T", " ").removesuffix("Z")
        assert row["micros"] == datetime.fromisoformat(row["t"]).timestamp() * 1_000_000
    assert rows[4]["utc"] is None


def test_csv_with_line_breaks_and_long_rows(spark, tmp_path):
    broken, long = tmp_path / "broken.csv", tmp_path / "long.csv"
    broken.write_text('id,note\n1,"two\nlines"\n2,plain\n')
    long.write_text("id,note\n1,a,extra\n")
    assert [tuple(r) for r in read_csv_export(spark, str(broken)).orderBy("id").collect()] == [
        (1, "two\nlines"), (2, "plain")]
    with pytest.raises(Exception, match="more fields"):
        read_csv_export(spark, str(long), schema={"id": T.LongType()}).collect()


def test_feed_keeps_odd_keys_and_numbers(spark):
    lines = feed(spark, {"a": [{"id": "1", "order_id": "12", "status": "open", "Status": "OPEN"},
                               {"id": "2", "order_id": 12.0, "status": "closed"}, {"id": "3", "order_id": 12.5}]})
    got = ticket_feed.load_feed(lines).records.orderBy("line_id").collect()
    assert [r["order_id"] for r in got] == [12, 12, None]
    assert [r["status"] for r in got] == ["open", "closed", None] and got[0]["Status_"] == "OPEN"


def test_feed_keeps_nested_keys(spark, tmp_path):
    meta = {"agent": "a", "app_version": "2", "Agent": "b", "device": {"name": "n", "parts": [1, {"x": None}]}}
    records = ticket_feed.load_feed(feed(spark, {"a": [{"id": "1", "meta": meta}, {"id": "2", "meta": "text"}]})).records
    records.write.parquet(str(tmp_path / "records"))
    first, second = spark.read.parquet(str(tmp_path / "records")).orderBy("line_id").collect()
    assert list(first["meta"][:2]) == ["a", "2"] and first["meta"]["Agent_"] == "b"
    assert json.loads(first["meta"]["device"]) == meta["device"]
    assert second["id"] == "2"


def test_further_date_layouts(spark):
    texts = ["03/04/2024", "13/04/2024", "2024-04-03", " 03/04/2024", "03/04/+12024", "3/4/2024", "31/02/2024", None]
    orders = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, order_date string")
    got = [r["order_date"] for r in silver.dim_orders(orders, ["MM/dd/yyyy", "dd/MM/yyyy"]).orderBy("order_id").collect()]
    assert got == [datetime(2024, 3, 4), datetime(2024, 4, 13), datetime(2024, 4, 3)] + [None] * 5


def test_status_history_with_ties_and_missing_statuses(spark):
    rows = [(1, "t", None, 0), (2, "t", None, 0), (3, "t", "open", 0), (4, "t", "OPEN", 2), (5, "t", "open", 1),
            (6, None, "open", 0)]
    tickets_seen = spark.createDataFrame([(i, t, s, START + timedelta(hours=h)) for i, t, s, h in rows],
                                         "line_id long, ticket_id string, ticket_status string, landed_at timestamp_ntz")
    got = support.ticket_status_history(tickets_seen).orderBy("period").collect()
    assert [(r["ticket_status"], r["lines"]) for r in got] == [(None, 2), ("open", 2), ("OPEN", 1)]
    assert [r["valid_to"] for r in got] == [START, START + timedelta(hours=2), None]


def test_mart_equals_full_rebuild_after_any_history(spark, tmp_path):
    def orders(ids):
        return spark.createDataFrame([(i, "placed") for i in ids], "order_id long, status string")

    def mart(wh):
        return sorted(map(tuple, wh.table(*incremental.MART).collect()))

    files = {"a": [{"ticket_id": "1", "order_id": 1}, {"ticket_id": "2", "order_id": 3}], "b": ["{broken"],
             "c": [{"ticket_id": "3", "order_id": 1}]}
    wh = Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)
    # An earlier full build has already counted everything.
    everything = silver.conform_tickets(ticket_feed.load_feed(feed(spark, files)).records)
    wh.store(*incremental.MART, gold.gold_tickets_per_order(orders([1, 2]), everything))
    incremental.refresh_from_new_files(wh, feed(spark, {k: files[k] for k in "ab"}), orders([1, 2]))
    incremental.refresh_from_new_files(wh, feed(spark, files), orders([1, 2, 3]))
    incremental.refresh_from_new_files(wh, feed(spark, files), orders([1, 2, 3]))
    assert mart(wh) == [(1, "placed", 2), (2, "placed", 0), (3, "placed", 1)]
    other = Warehouse(spark, str(tmp_path / "other"))
    other.store("bronze", "only", orders([1]))
    assert [tuple(r) for r in other.list_tables().collect()] == [("bronze", "only")]
