"""Golden inputs with hand-derived results, and every alias and failure path.

All rows below are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.plans import gold, silver
from larder.sources import ticket_feed
from larder.warehouse import Warehouse

ORDERS = [(10, 1, "2024-01-05", "completed"), (11, 1, "2024-01-06", "completed"),
          (12, 2, "not-a-date", "returned"), (13, 3, "2024-02-30", "placed"),
          (14, 4, "2024-03-01", "placed")]
ITEMS_A = [(1, 10, 100, 2.0, 8.0), (2, 10, 101, 1.0, 3.0), (3, 11, 101, 2.9, 3.0),
           (4, 12, 999, 1.0, 5.0), (5, 14, 102, 1.0, None), (6, 99, 100, 1.0, 8.5),
           (7, None, 100, 1.0, 8.5)]
PRODUCTS_A = [(100, "toastie", 8.5), (101, "coffee", 3.0), (102, "soup", None)]
ITEMS_B = [(1, 10, "TOA-1"), (2, 10, "COF-1"), (3, 11, "TOA-1"), (4, 12, "NOPE")]
PRODUCTS_B = [("TOA-1", "toastie", 850.0), ("COF-1", "coffee", 300.0)]
T0 = dt.datetime(2024, 1, 6)
FEED = [
    '{"id":"t1","order_id":10,"created_at":"2024-01-05T12:00:00","status":"open","channel":"email"}',
    '{"id":"t2","order_id":10,"created_at":"junk","status":"closed","channel":"chat","tags":["late"]}',
    "",
    '{"id":"t2","order_id":10,"created_at":"2024-01-05T13:00:00","status":"closed","channel":"chat"}',
    '{"id":null,"order_id":11,"status":"open"}',
    '{"id":"t4","order_id":null,"status":"open"}',
    '{"id":"t5","order_id":99,"meta":{"agent":"a1"}}',
    '{"id":"t6","order_id":12,"channel":"phone"}',
]


@pytest.fixture()
def orders(spark):
    return silver.dim_orders(spark.createDataFrame(ORDERS, "id bigint, user_id bigint, order_date string, status string"))


def feed_lines(spark, bodies, source="f1.jsonl", first_id=1):
    rows = [(first_id + i, source, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, landed_at timestamp_ntz, body string")


def by_order(df, col):
    return {r.order_id: r[col] for r in df.collect()}


def test_customers_title_case(spark):
    raw = spark.createDataFrame(
        [(1, "ada", "LOVELACE"), (2, "mary-jane", "o'brien"), (3, "élodie", "McDONALD"), (4, None, "smith")],
        "id bigint, first_name string, last_name string")
    got = [tuple(r) for r in silver.dim_customers(raw).orderBy("customer_id").collect()]
    assert got == [(1, "Ada", "Lovelace"), (2, "Mary-Jane", "O'Brien"), (3, "Élodie", "Mcdonald"),
                   (4, None, "Smith")]


def test_customers_keep_both_keys(spark):
    raw = spark.createDataFrame([(1, 7, "a")], "id bigint, customer_id bigint, first_name string")
    assert silver.dim_customers(raw).columns == ["id", "customer_id", "first_name"]


def test_order_dates(orders):
    got = by_order(orders, "order_date")
    assert got == {10: dt.datetime(2024, 1, 5), 11: dt.datetime(2024, 1, 6), 12: None, 13: None,
                   14: dt.datetime(2024, 3, 1)}


def test_variant_a_amounts(spark, orders):
    items = spark.createDataFrame(ITEMS_A, "id bigint, order_id bigint, product_id bigint, quantity double, amount double")
    menu = spark.createDataFrame(PRODUCTS_A, "id bigint, name string, price double")
    fact = silver.fact_order_items(items, menu)
    totals = {r.order_item_id: r.line_total for r in fact.collect()}
    assert totals == {1: 16.0, 2: 3.0, 3: 6.0, 4: 5.0, 5: None, 6: 8.5, 7: 8.5}
    mart = gold.gold_avg_order_value(orders, fact)
    assert by_order(mart, "order_total") == {10: 19.0, 11: 6.0, 12: 5.0, 13: 0.0, 14: 0.0}
    assert {r.overall_avg_order_value for r in mart.collect()} == {6.0}


def test_variant_b_skus_and_price(spark, orders):
    items = spark.createDataFrame(ITEMS_B, "id bigint, order_id bigint, sku string")
    menu = spark.createDataFrame(PRODUCTS_B, "sku string, name string, price double")
    fact = silver.fact_order_items(items, menu)
    assert "amount" not in fact.columns
    assert {r.order_item_id: r.line_total for r in fact.collect()} == {1: 850.0, 2: 300.0, 3: 850.0, 4: None}
    mart = gold.gold_avg_order_value(orders, fact)
    assert by_order(mart, "order_total") == {10: 1150.0, 11: 850.0, 12: 0.0, 13: 0.0, 14: 0.0}
    assert {r.overall_avg_order_value for r in mart.collect()} == {400.0}


def test_tickets_mart(spark, orders):
    tickets = silver.conform_tickets(ticket_feed.load_feed(feed_lines(spark, FEED)).records)
    mart = gold.gold_tickets_per_order(orders, tickets)
    assert by_order(mart, "ticket_count") == {10: 3, 11: 0, 12: 1, 13: 0, 14: 0}
    summary = gold.avg_tickets_per_order(mart).first()[0]
    assert summary == pytest.approx(0.8)
    assert gold.orders_with_tickets(mart).first().orders_with_tickets == 2


def test_item_key_precedence_and_fanout(spark):
    items = spark.createDataFrame([(1, 10, 100, "X", 1, 1.0), (2, 10, None, "Y", 1, 2.0)],
                                  "id bigint, order_id bigint, product bigint, sku string, quantity bigint, amount double")
    menu = spark.createDataFrame([(100, "X", "a", 1.0), (100, "X2", "b", 1.0), (None, "Z", "c", 1.0)],
                                 "id bigint, sku string, name string, price double")
    fact = silver.fact_order_items(items, menu)
    # items key is `product`; menu key is `id`; null keys match; duplicate ids fan out
    assert sorted((r.order_item_id, r.name) for r in fact.collect()) == [(1, "a"), (1, "b"), (2, "c")]
    assert "sku_x" in fact.columns and "sku_y" in fact.columns


def test_measure_fallbacks(spark):
    items = spark.createDataFrame([(1, 10, 100)], "id bigint, order_id bigint, product_id bigint")
    no_price = spark.createDataFrame([(100, "a")], "id bigint, name string")
    fact = silver.fact_order_items(items, no_price)
    assert [(r.amount, r.quantity, r.line_total) for r in fact.collect()] == [(0.0, 1, 0.0)]
    both = spark.createDataFrame([(1, 10, 100, 2.0)], "id bigint, order_id bigint, product_id bigint, price double")
    menu = spark.createDataFrame([(100, 3.0)], "id bigint, price double")
    fact = silver.fact_order_items(both, menu)
    assert [r.line_total for r in fact.collect()] == [0.0]
    assert {"price_x", "price_y"} <= set(fact.columns)


def test_fact_failures(spark):
    menu = spark.createDataFrame([(100, 1.0)], "id bigint, price double")
    with pytest.raises(KeyError, match="product key"):
        silver.fact_order_items(spark.createDataFrame([(1, 10)], "id bigint, order_id bigint"), menu)
    with pytest.raises(KeyError, match="menu"):
        silver.fact_order_items(spark.createDataFrame([(1, 10, 100)], "id bigint, order_id bigint, product_id bigint"),
                                spark.createDataFrame([("a",)], "name string"))
    with pytest.raises(KeyError, match="order_id"):
        silver.fact_order_items(spark.createDataFrame([(1, 100)], "id bigint, product_id bigint"), menu)
    with pytest.raises(TypeError, match="differ in type"):
        silver.fact_order_items(spark.createDataFrame([(1, 10, 100)], "id bigint, order_id bigint, product_id bigint"),
                                spark.createDataFrame([("100", 1.0)], "sku string, price double"))
    nulls = spark.createDataFrame([(1, 10, 100, None, 1.0)],
                                  "id bigint, order_id bigint, product_id bigint, quantity bigint, amount double")
    with pytest.raises(Exception, match="null quantity"):
        silver.fact_order_items(nulls, menu).collect()
    bad = spark.createDataFrame([(1, 10, 100, 1, "x")],
                                "id bigint, order_id bigint, product_id bigint, quantity bigint, amount string")
    with pytest.raises(Exception):
        silver.fact_order_items(bad, menu).collect()


def test_ticket_aliases(spark):
    both = spark.createDataFrame([("a", "b", 1, None, "s", "c")],
                                 "id string, ticket_id string, order_id bigint, orderID bigint, status string, channel string")
    got = silver.conform_tickets(both)
    assert got.columns == ["ticket_id", "ticket_id_orig", "order_id", "orderID", "ticket_status", "ticket_channel"]
    legacy = spark.createDataFrame([("a", 5)], "ticket_id string, orderID bigint")
    assert silver.conform_tickets(legacy).columns == ["ticket_id", "order_id"]
    with pytest.raises(KeyError, match="ticket_id"):
        silver.conform_tickets(spark.createDataFrame([(5,)], "order_id bigint"))


def test_marts_need_order_ids(spark):
    orders = spark.createDataFrame([(1,)], "customer_id bigint")
    fact = spark.createDataFrame([(1, 2.0)], "order_id bigint, line_total double")
    with pytest.raises(KeyError):
        gold.gold_avg_order_value(orders, fact)
    tickets = spark.createDataFrame([("t", 1)], "ticket_id string, order_id bigint")
    with pytest.raises(KeyError):
        gold.gold_tickets_per_order(orders, tickets)


def test_orders_with_existing_total_keep_it(spark):
    orders = spark.createDataFrame([(1, 5.0)], "order_id bigint, order_total double")
    fact = spark.createDataFrame([(1, 2.0)], "order_id bigint, line_total double")
    mart = gold.gold_avg_order_value(orders, fact)
    assert mart.columns == ["order_id", "order_total_orig", "order_total", "overall_avg_order_value"]


def test_feed_rejections(spark):
    bad = feed_lines(spark, ['{"id":"a","order_id":1}', "{'id':'b'}"], source="bad.jsonl", first_id=100)
    blank = feed_lines(spark, ["", "  "], source="blank.jsonl", first_id=200)
    good = feed_lines(spark, ['{"id":"c","order_id":2}'], source="good.jsonl", first_id=300)
    load = ticket_feed.load_feed(bad.unionByName(blank).unionByName(good))
    assert [r.line_id for r in load.records.collect()] == [300]
    report = {r.source_file: (r.accepted, r.first_bad_line_id) for r in load.report.collect()}
    assert report == {"bad.jsonl": (False, 101), "blank.jsonl": (False, None), "good.jsonl": (True, None)}
    reasons = sorted((r.line_id, r.reason) for r in load.quarantine.collect())
    assert reasons == [(100, "rejected_file"), (101, "malformed"), (200, "empty_file"), (201, "empty_file")]
    with pytest.raises(ValueError, match="no accepted line"):
        ticket_feed.load_feed(blank)


def test_store_rejects_non_tables_and_keeps_old_copy(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    wh.store("bronze", "t", spark.createDataFrame([(1, "a")], "id bigint, x string"))
    with pytest.raises(TypeError):
        wh.store("bronze", "t", [(1, "a")])
    failing = spark.createDataFrame([(0,)], "d int").select((F.lit(1) / F.col("d")).alias("id"))
    with pytest.raises(Exception):
        wh.store("bronze", "t", failing)
    assert [tuple(r) for r in spark.table("bronze.t").collect()] == [(1, "a")]
    wh.store("bronze", "t", spark.createDataFrame([(2, None)], "id bigint, note string"))
    assert spark.table("bronze_t").columns == ["id", "note"]
    fresh = Warehouse(spark.newSession(), root)
    assert fresh.restore() == [("bronze", "t")]


def test_jsonl_text_files_load_per_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up landed files: one clean, one holding a line with trailing text, one blank.
    with open(f"{folder}/a.jsonl", "w") as fh:
        fh.write('{"id": "t1", "order_id": 1}\n\n{"id": "t2", "order_id": 2, "tags": ["x"]}\n')
    with open(f"{folder}/b.jsonl", "w") as fh:
        fh.write('{"id": "t3", "order_id": 3}\n{"id": "t4"} trailing\n')
    with open(f"{folder}/c.jsonl", "w") as fh:
        fh.write("\n   \n")
    lines = ticket_feed.read_jsonl_files(spark, folder)
    load = ticket_feed.load_feed(lines)
    assert sorted(r.id for r in load.records.collect()) == ["t1", "t2"]
    assert load.records.columns == ["line_id", "source_file", "id", "order_id", "tags"]
    accepted = {r.source_file.rsplit("/", 1)[-1]: r.accepted for r in load.report.collect()}
    assert accepted == {"a.jsonl": True, "b.jsonl": False, "c.jsonl": False}


def test_feed_keeps_undeclared_keys_as_text(spark):
    lines = feed_lines(spark, ['{"id": "a", "order_id": 1, "priority": 2, "extra": {"x": 1}}',
                               '{"id": "b", "order_id": 2}'], source="extra.jsonl")
    # Made-up keys for the test; a rejected file's keys must not appear.
    rejected = feed_lines(spark, ['{"id": "c", "hidden": 1}', "{'bad': 1}"], source="rej.jsonl", first_id=50)
    records = ticket_feed.load_feed(lines.unionByName(rejected)).records
    assert records.columns == ["line_id", "source_file", "id", "order_id", "extra", "priority"]
    got = {r.id: (r.priority, r.extra) for r in records.collect()}
    assert got == {"a": ("2", '{"x":1}'), "b": (None, None)}
