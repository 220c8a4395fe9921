"""Physical plans: JVM-only models, pruned scans, no single-partition windows, co-located refresh."""

import contextlib
import io
import tempfile

import pytest

from pyspark.sql import functions as F

from larder.plans import gold, pipeline, silver
from larder.sources import raw, ticket_feed
from larder.warehouse import Warehouse


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


MODELS = [silver.run_dim_customers, silver.run_dim_orders, silver.run_fact_order_items,
          silver.run_conform_tickets, gold.run_gold_avg_order_value, gold.run_gold_tickets_per_order]


@pytest.mark.parametrize("run", MODELS, ids=[r.__name__[4:] for r in MODELS])
def test_models_run_without_python(spark, sf_small, run):
    text = plan_text(run(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_average_is_not_a_global_window(spark, sf_small):
    text = plan_text(gold.run_gold_avg_order_value(spark, sf_small))
    assert "Window" not in text
    assert "Subquery" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    totals = gold.run_order_totals(spark, sf_small)
    text = plan_text(totals)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint,amount:double>" in text
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_refresh_over_stored_silver_has_no_shuffle_by_order(spark, sf_small):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    orders = silver.run_dim_orders(spark, sf_small)
    fact = silver.run_fact_order_items(spark, sf_small)
    wh.store("silver", "dim_orders", orders, bucket_by=pipeline.ORDER_KEY)
    wh.store("silver", "fact_order_items", fact, bucket_by=pipeline.ORDER_KEY)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = gold.gold_avg_order_value(wh.table("silver", "dim_orders"), wh.table("silver", "fact_order_items"))
        text = plan_text(mart)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in text
    assert "SortMergeJoin" in text


def test_menu_texts_are_not_moved_with_order_lines(spark, sf_small, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path), buckets=4)
    for name in ("customers", "orders", "items", "products"):
        wh.store("bronze", f"bronze_raw_{name}", spark.read.parquet(f"{sf_small}/raw_{name}.parquet"))
    wh.store("bronze", "bronze_raw_tickets", spark.createDataFrame([], "id string, order_id long"))
    moved, store = {}, Warehouse.store

    def watched(self, layer, name, df, *args, **kwargs):
        moved[name] = df.columns
        return store(self, layer, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "store", watched)
    pipeline.build_silver(wh)
    assert "description" not in moved["fact_order_items"]
    stored, expected = wh.table("silver", "fact_order_items"), silver.run_fact_order_items(spark, sf_small)
    assert stored.columns == expected.columns
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_rows_without_a_key_stay_outside_the_buckets(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=4)
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    lines = spark.range(3000).select(key.alias("order_id"), F.col("id").cast("double").alias("line_total"))
    orders = spark.range(60).select(F.when(F.col("id") < 50, F.col("id")).alias("order_id"), F.col("id").alias("row"))
    tickets = lines.select("order_id", F.col("line_total").cast("string").alias("ticket_id"))
    for name, rows in [("dim_orders", orders), ("fact_order_items", lines), ("tickets", tickets)]:
        wh.store("silver", name, rows, bucket_by=pipeline.ORDER_KEY)

    wh.store("gold", "no_rows", orders.where("row < 0"), bucket_by=pipeline.ORDER_KEY)

    # A session whose catalog doesn't know the tables registers them from their files.
    for table in spark.catalog.listTables("silver"):
        if table.name.startswith("fact_order_items__v"):
            spark.sql(f"DROP TABLE silver.{table.name}")
    again = Warehouse(spark.newSession(), str(tmp_path), buckets=4)
    for store in (again, wh):
        store.restore()
        assert store.table("gold", "no_rows").columns == ["order_id", "row"] and store.table("gold", "no_rows").isEmpty()
        assert sorted(map(tuple, store.table("silver", "fact_order_items").collect()), key=str) == sorted(
            map(tuple, lines.collect()), key=str)
        with_key, without = store.parts("silver", "fact_order_items")
        assert with_key.where("order_id IS NULL").isEmpty() and without.count() == 1000
        assert store.spark.table("silver.fact_order_items").count() == 3000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        without = wh.parts("silver", "fact_order_items")[1]
        per_task = without.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert per_task < 500

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = gold.order_totals(wh.table("silver", "fact_order_items"))
        plans = [plan_text(gold.with_order_totals(part, totals)) for part in wh.parts("silver", "dim_orders")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plans[0] and "SortMergeJoin" in plans[0]
    assert "Join" not in plans[1]

    pipeline.refresh_gold(wh)
    expected = gold.gold_avg_order_value(orders, lines)
    assert sorted(wh.table("gold", "gold_avg_order_value").collect(), key=str) == sorted(expected.collect(), key=str)
    expected = gold.gold_tickets_per_order(orders, tickets)
    assert sorted(wh.table("gold", "gold_tickets_per_order").collect(), key=str) == sorted(expected.collect(), key=str)


def test_feed_lines_are_not_moved_to_find_accepted_files(spark, sf_small):
    load = ticket_feed.load_feed(raw.feed_lines(spark, sf_small))
    for rows in (load.records, load.quarantine):
        text = plan_text(rows)
        assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_order_rows_stay_in_their_buckets_when_a_mart_is_stored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=4)
    orders = spark.range(60).select(F.when(F.col("id") > 5, F.col("id") % 40).alias("order_id"), F.col("id").alias("row"))
    tickets = spark.range(90).select((F.col("id") % 50).alias("order_id"), F.col("id").cast("string").alias("ticket_id"))
    wh.store("silver", "dim_orders", orders, bucket_by=pipeline.ORDER_KEY)
    wh.store("silver", "tickets", tickets)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans, store = [], Warehouse._dealt
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Warehouse, "_dealt", lambda *args: plans.append(store(*args)) or plans[-1])
            pipeline.store_ticket_mart(wh)
        text = plan_text(plans[0])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the counts are moved: once to add them up and once to the buckets.
    assert "SortMergeJoin" in text and text.count("Arguments: hashpartitioning") == 2
    mart, expected = wh.table("gold", "gold_tickets_per_order"), gold.gold_tickets_per_order(orders, tickets)
    assert sorted(mart.collect(), key=str) == sorted(expected.collect(), key=str)
