"""Deliveries, ticket files, replays and changes between builds.  All rows are made up."""

import itertools
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.functions.sums import exact_sum
from larder.plans import gold, pipeline, silver, ticket_files
from larder.plans.changes import OrderMarts, mart_changes
from larder.plans.deliveries import Delivery, load_delivery, orders_with_marts
from larder.sources import ticket_feed
from larder.sources.csv_export import read_csv_export
from larder.warehouse import Warehouse

ORDERS = "id long, user_id long, order_date string, status string, store_id long"
ITEMS = "id long, order_id long, product_id long, quantity long, amount double"
LINES = "line_id long, source_file string, landed_at timestamp_ntz, body string"
MENU = [(1, "s1", "tea", "drink", 2.0, None)]
ORDER_ROWS = [(1, 5, "2024-01-01", "done", 1), (1, 5, "2024-01-01", "done", 1), (2, 5, "bad", None, 2), (3, None, None, "x", 1)]
ITEM_ROWS = [(1, 1, 1, 3, 0.1), (2, 1, 1, 1, 0.2), (3, 1, 9, 1, 0.7), (4, 2, None, 1, None), (5, 8, 1, 1, 5.0), (6, None, 1, 1, 1.0)]
FILES = {"a": ['{"id": "1", "order_id": 1}', '{"ticket_id": "2", "orderID": 2}'], "b": ['{"id": "3", "order_id": 3}', "broken"],
         "c": ['{"ticket_id": "4", "orderID": 2}', " "], "d": ['{"id": "5", "order_id": 1.0}']}


def lines(spark, files):
    rows = [(100 * ord(name[0]) + i, name, datetime(2024, 1, 2), body)
            for name, bodies in files.items() for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, LINES)


def expected(spark, orders, items, files):
    """The marts of a full build."""
    fact = silver.fact_order_items(spark.createDataFrame(items, ITEMS), menu(spark))
    rows = gold.gold_avg_order_value(silver.dim_orders(spark.createDataFrame(orders, ORDERS)), fact)
    tickets = silver.conform_tickets(ticket_feed.load_feed(lines(spark, files)).records)
    return sorted(map(repr, gold.with_ticket_counts(rows, gold.ticket_counts(tickets)).collect()))


def menu(spark):
    return spark.createDataFrame(MENU, "id long, sku string, name string, type string, price double, description string")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_any_order_of_deliveries_gives_the_full_build(spark, tmp_path, order):
    wh = Warehouse(spark, str(tmp_path), buckets=2)
    names = sorted(FILES)
    deliveries = [Delivery(str(i), spark.createDataFrame(ORDER_ROWS[i::3], ORDERS),
                           spark.createDataFrame(ITEM_ROWS[(i + 1) % 3::3], ITEMS),
                           lines(spark, {n: FILES[n] for n in names[i::3]})) for i in range(3)]
    # What a stopped run leaves: rows without an entry in the log.
    spark.createDataFrame([(1, 9)], "order_id long, ids long").write.parquet(f"{tmp_path}/_deliveries/tickets/run=stopped")
    assert [load_delivery(wh, deliveries[i], menu(spark)) for i in (*order, order[0])] == [True, True, True, False]
    assert sorted(map(repr, orders_with_marts(wh).collect())) == expected(spark, ORDER_ROWS, ITEM_ROWS, FILES)
    rejected = Warehouse(spark, str(tmp_path), layers=("quarantine",)).table("quarantine", "rejected_ticket_files")
    assert [(r.source_file, r.malformed_lines) for r in rejected.collect()] == [("b", 1)]


def test_lines_may_come_first(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=2)
    load_delivery(wh, Delivery("lines", items=spark.createDataFrame(ITEM_ROWS, ITEMS)), menu(spark))
    load_delivery(wh, Delivery("orders", orders=spark.createDataFrame(ORDER_ROWS, ORDERS)), menu(spark))
    assert sorted((r.order_id, r.order_total, r.ticket_count) for r in orders_with_marts(wh).collect()) == [
        (1, 1.2, 0), (1, 1.2, 0), (2, 0.0, 0), (3, 0.0, 0)]


def test_folder_keeps_line_numbers_and_nested_fields(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "day 1+2").mkdir(parents=True)
    record = {"id": 7, "order_id": "12.0", "meta": {"agent": "x", "device": {"name": {"short": "p"}, "Name": 1}}, "cost": 1.5}
    body = "".join(("" if i % 5 == 0 else json.dumps(record | {"id": i})) + "\n" for i in range(1, 900))
    (folder / "day 1+2" / "good.jsonl").write_text(body)
    (folder / "bad.jsonl").write_text('{"id": 1}\nnot json\n')
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")  # several tasks for one file
    try:
        ticket_files.load_ticket_folder(wh, str(folder))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = wh.table("bronze", "bronze_raw_tickets")
    rows = stored.collect()
    assert sorted((r.source_file, r.line_number, r.id) for r in rows) == [
        ("day 1+2/good.jsonl", i, str(i)) for i in range(1, 900) if i % 5]
    assert {r.order_id for r in rows} == {12} and {r.cost for r in rows} == {1.5}
    assert rows[0].meta.device["name_"].short == "p" or rows[0].meta.device["name"].short == "p"
    aside = Warehouse(spark, wh.root, layers=("quarantine",))
    bad = aside.table("quarantine", "ticket_files").where("NOT accepted").first()
    assert (bad.source_file, bad.first_bad_line_id) == ("bad.jsonl", 2)
    assert sorted(r.reason for r in aside.table("quarantine", "ticket_lines").collect()) == ["malformed", "rejected_file"]
    (folder / "day 1+2" / "good.jsonl").unlink()
    with pytest.raises(ValueError, match="no accepted"):
        ticket_files.load_ticket_folder(wh, str(folder))


def test_replayed_files_count_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=2)
    pipeline.ingest_ticket_lines(wh, lines(spark, FILES))
    wh.store("silver", "dim_orders", silver.dim_orders(spark.createDataFrame(ORDER_ROWS, ORDERS)))
    wh.store("silver", "tickets", silver.conform_tickets(wh.table("bronze", "bronze_raw_tickets")))
    counts = lambda: sorted({(r.order_id, r.ticket_count) for r in wh.table("gold", "gold_tickets_per_order").collect()})
    aside = lambda: Warehouse(spark, wh.root, layers=("quarantine",))
    again = lines(spark, {"b": FILES["b"], "d": ["broken"]})
    ticket_files.replay_files(wh, again)  # still faulty; the accepted version of d stays
    assert counts() == [(1, 2), (2, 0), (3, 0)]
    for _ in range(2):
        ticket_files.replay_files(wh, lines(spark, {"b": FILES["b"][:1]}))
        assert counts() == [(1, 2), (2, 0), (3, 1)]
    assert aside().table("quarantine", "ticket_lines").count() == 0
    assert aside().table("quarantine", "ticket_files").where("accepted").count() == 4


def test_swapped_builds_swap_changes(spark):
    def build(rows):
        frame = spark.createDataFrame(rows, "order_id long, status string, order_total double, ticket_count long")
        return OrderMarts(frame.drop("ticket_count").withColumn("overall_avg_order_value", F.rand()), frame.drop("order_total"))

    old = build([(1, "a", 1.0, 0), (2, "a", 1.0, 0), (3, "a", 1.0, 0), (4, "a", 1.0, 0), (5, "a", 1.0, 0), (6, None, 1.0, 2)])
    new = build([(1, "a", 1.004, 0), (2, "b", 1.0, 0), (3, "a", 1.0, 1), (4, "a", 1.0, 0), (4, "a", 1.0, 0), (6, None, 1.0, 2),
                 (7, "a", 2.0, 3)])
    found = sorted(map(tuple, mart_changes(old, new).collect()))
    assert found == [(2, "changed", 1.0, 1.0, 0, 0), (3, "changed", 1.0, 1.0, 0, 1), (4, "changed", 1.0, 1.0, 0, 0),
                     (5, "removed", 1.0, None, 0, None), (7, "added", None, 2.0, None, 3)]
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted(map(tuple, mart_changes(new, old).collect())) == [(i, turned[c], b, a, n, m) for i, c, a, b, m, n in found]
    assert mart_changes(old, old).isEmpty()


def test_sums_do_not_depend_on_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e9, -1e9, 7.7, 1e-3, None] * 50
    sums = {spark.createDataFrame([(v,) for v in order], "v double").repartition(n).agg(exact_sum(F.col("v"))).first()[0]
            for n, order in itertools.product((1, 3, 7), (values, values[::-1], sorted(values, key=str)))}
    assert sums == {415.05}
    rest = spark.createDataFrame([(float("inf"),), (1.0,)], "v double").agg(exact_sum(F.col("v")))
    assert rest.first()[0] == float("inf")


def test_large_csv_file_is_split_and_long_rows_fail(spark, tmp_path):
    plain, long = tmp_path / "plain.csv", tmp_path / "long.csv"
    plain.write_text("id,note\n" + "".join(f'{i},"a, ""{i}"""\n' for i in range(3000)) + "7\n")
    long.write_text("id,note\n1,a\n3,4,,lost\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = read_csv_export(spark, str(plain))
        assert rows.rdd.getNumPartitions() > 3 and rows.count() == 3001
        assert rows.where("id = 12").first().note == 'a, "12"'
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(ValueError, match="more fields"):
        read_csv_export(spark, str(long))
