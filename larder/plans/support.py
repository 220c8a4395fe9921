"""Support reports: ticket rates, timing, channel mix, subjects and current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import subject_words
from larder.operators.topk import top_k_per_group
from larder.plans import gold, silver
from larder.plans.sql_views import with_views
from larder.sources import raw, ticket_feed
from larder.warehouse import reports_warehouse


def _hours_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def ticket_rate_by_store(ticket_mart: DataFrame) -> DataFrame:
    """Orders, tickets, orders with a ticket and tickets per order, per store."""
    return (ticket_mart.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("ticket_count").alias("tickets"),
                 F.count_if(F.col("ticket_count") > 0).alias("orders_with_tickets"))
            .withColumn("tickets_per_order", F.col("tickets") / F.col("orders")))


def tickets_by_channel_status(tickets: DataFrame) -> DataFrame:
    """Ticket rows and distinct ticket ids per (channel, status) exactly as written."""
    per_ticket = tickets.groupBy("ticket_channel", "ticket_status", "ticket_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_ticket.groupBy("ticket_channel", "ticket_status").agg(
        F.sum("n").alias("tickets"),
        F.count("ticket_id").alias("distinct_tickets"))


def _ticketed_orders(tickets: DataFrame) -> DataFrame:
    return (tickets.where(F.col("order_id").isNotNull() & F.col("ticket_id").isNotNull())
            .select("order_id").distinct())


def ticket_rate_by_product(items: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Orders containing each product, and how many of them drew a ticket."""
    known = orders.select(F.col("id").alias("order_id")).distinct()
    pairs = (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("product_id", "order_id").distinct()
             .join(known, "order_id", "left_semi"))
    flagged = pairs.join(_ticketed_orders(tickets).withColumn("has_ticket", F.lit(True)),
                         "order_id", "left")
    return (flagged.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("has_ticket").isNotNull()).alias("orders_with_ticket"))
            .withColumn("ticket_order_rate", F.col("orders_with_ticket") / F.col("orders")))


def time_to_first_ticket(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Hours from an order (with one unambiguous date) to its first dated ticket."""
    dated = (orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
             .select("order_id", "order_date").distinct()
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("dates"), F.min("order_date").alias("order_date"))
             .where(F.col("dates") == 1).drop("dates"))
    first = (tickets.where(F.col("ticket_id").isNotNull() & F.col("ticket_created_at").isNotNull()
                           & F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.min("ticket_created_at").alias("first_ticket_at")))
    return (dated.join(first, "order_id")
            .select("order_id", "order_date", "first_ticket_at",
                    _hours_between("order_date", "first_ticket_at").alias("hours")))


def late_ticket_lines(tickets: DataFrame, feed: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Ticket lines that landed more than ``threshold_hours`` after the ticket's creation."""
    landed = feed.select("line_id", "landed_at")
    joined = (tickets.where(F.col("ticket_created_at").isNotNull())
              .select("line_id", "ticket_id", "ticket_created_at")
              .join(landed, "line_id"))
    lag = _hours_between("ticket_created_at", "landed_at")
    return (joined.withColumn("lag_hours", lag).where(F.col("lag_hours") > threshold_hours)
            .select("line_id", "ticket_id", "ticket_created_at", "landed_at", "lag_hours"))


def ticket_status_history(tickets: DataFrame) -> DataFrame:
    """One row per period in which a ticket kept its status, numbered in order of arrival.

    ``tickets`` are conformed tickets with their line's ``landed_at``; ties are ordered
    by ``line_id``, and rows without a ticket id are left out.  Statuses are compared as
    written.  A period ends when the next one begins; the last is open (null).
    Everything is computed from one shuffle by ticket.
    """
    arrival = Window.partitionBy("ticket_id").orderBy("landed_at", "line_id")
    same = (F.row_number().over(arrival) > 1) & F.lag("ticket_status").over(arrival).eqNullSafe(F.col("ticket_status"))
    periods = (tickets.where(F.col("ticket_id").isNotNull())
               .select("ticket_id", "ticket_status", "landed_at", "line_id", (~same).cast("int").alias("starts"))
               .withColumn("period", F.sum("starts").over(arrival).cast("int"))
               .groupBy("ticket_id", "period")
               .agg(F.first("ticket_status").alias("ticket_status"), F.min("landed_at").alias("valid_from"),
                    F.count(F.lit(1)).alias("lines")))
    following = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("period"))
    return periods.select("ticket_id", "period", "ticket_status", "valid_from", following.alias("valid_to"), "lines")


def order_scorecard(orders: DataFrame, fact: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per order id: status, copies, total, tickets and tickets per $10."""
    per_order = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.max("status").alias("status"), F.count(F.lit(1)).alias("copies")))
    joined = (per_order.join(gold.order_totals(fact), "order_id", "left")
              .join(gold.ticket_counts(tickets), "order_id", "left"))
    total = F.coalesce(F.col("order_total"), F.lit(0.0))
    count = F.coalesce(F.col("ticket_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id", "status", "copies", total.alias("order_total"), count.alias("ticket_count"),
        F.when(total != 0, count * 10 / total).alias("tickets_per_10_dollars"))


def ticket_subject_terms(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent subject words per channel (ties by word), with ticket counts."""
    # Each row's distinct words with their occurrence counts, computed inside
    # the row, so only one (row, word) pair per distinct word is shuffled.
    words = tickets.where(F.col("subject").isNotNull()).select(
        "ticket_channel", subject_words("subject").alias("words"))
    per_row = words.select("ticket_channel", F.explode(F.transform(
        F.array_distinct("words"),
        lambda w: F.struct(w.alias("word"), F.size(F.filter("words", lambda x: x == w)).alias("n")),
    )).alias("p"))
    totals = per_row.groupBy("ticket_channel", F.col("p.word").alias("word")).agg(
        F.sum("p.n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("tickets"))
    ranked = top_k_per_group(totals, ["ticket_channel"], [F.desc("count"), F.asc("word")], k,
                             spread_by="word")
    return ranked.select("ticket_channel", "rank", "word", "count", "tickets")


def ticket_state_rows(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """One state row per ticket line: its arrival, its values and a version count of 1."""
    landed = feed.select("line_id", "landed_at")
    lines = tickets.where(F.col("ticket_id").isNotNull()).join(landed, "line_id")
    return lines.select(
        "ticket_id",
        F.struct("landed_at", "line_id", "order_id", "ticket_status", "ticket_channel",
                 "ticket_created_at").alias("latest"),
        F.lit(1).cast("bigint").alias("versions"))


def merge_ticket_states(*states: DataFrame) -> DataFrame:
    """Merge state rows by ticket id: the latest arrival wins (ties: larger line id).

    ``max`` over the (landed_at, line_id, ...) struct and ``sum`` of versions are
    associative, so merging batch by batch in any grouping gives the same table,
    and both are partial aggregates, so a ticket with many versions is reduced
    map-side.
    """
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("ticket_id").agg(F.max("latest").alias("latest"),
                                         F.sum("versions").alias("versions"))


def current_state_view(state: DataFrame) -> DataFrame:
    """The published columns of a ticket state table."""
    return state.select(
        "ticket_id", "latest.order_id", "latest.ticket_status", "latest.ticket_channel",
        "latest.ticket_created_at", F.col("latest.line_id").alias("last_line_id"), "versions")


def merge_into_stored_state(wh, new_rows: DataFrame, table: tuple[str, str] = ("silver", "ticket_state")) -> DataFrame:
    """Merge new ticket state rows into the stored state table and return the current view.

    The stored table keeps each ticket's latest (landed_at, line_id, ...) struct
    and version count, so later merges need nothing but it and the new lines.
    """
    merged = (merge_ticket_states(wh.table(*table), new_rows) if wh.exists(*table)
              else merge_ticket_states(new_rows))
    wh.store(*table, merged)
    return current_state_view(wh.table(*table))


def ticket_current_state(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """One current row per ticket id: the line that landed last (ties: larger line id)."""
    return current_state_view(merge_ticket_states(ticket_state_rows(tickets, feed)))


# Entry points over the raw exports.

def run_ticket_rate_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_rate_by_store(gold.tickets_mart(spark, source_dir))


def run_tickets_by_channel_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return tickets_by_channel_status(silver.run_conform_tickets(spark, source_dir))


def run_ticket_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_rate_by_product(raw.items(spark, source_dir), raw.orders(spark, source_dir),
                                  silver.run_conform_tickets(spark, source_dir))


def run_time_to_first_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_to_first_ticket(silver.run_dim_orders(spark, source_dir),
                                silver.run_conform_tickets(spark, source_dir))


def run_late_ticket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_ticket_lines(silver.run_conform_tickets(spark, source_dir),
                             raw.feed_lines(spark, source_dir))


def run_ticket_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status history of the whole feed, stored as a table and read back."""
    load = ticket_feed.load_feed(raw.feed_lines(spark, source_dir), keep=("line_id", "source_file", "landed_at"))
    wh = reports_warehouse(spark)
    wh.store("reports", "ticket_status_history", ticket_status_history(silver.conform_tickets(load.records)))
    return wh.table("reports", "ticket_status_history")


def run_order_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_scorecard(silver.run_dim_orders(spark, source_dir),
                           silver.run_fact_order_items(spark, source_dir),
                           silver.run_conform_tickets(spark, source_dir))


def run_ticket_subject_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_subject_terms(silver.run_conform_tickets(spark, source_dir))


def run_ticket_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_current_state(silver.run_conform_tickets(spark, source_dir),
                                raw.feed_lines(spark, source_dir))


# DuckDB statements of the reports over the raw exports, for tests.
TICKET_RATE_BY_STORE_SQL = with_views("""
SELECT store_id, count(*) AS orders, sum(ticket_count) AS tickets,
       count(*) FILTER (WHERE ticket_count > 0) AS orders_with_tickets,
       sum(ticket_count) / count(*) AS tickets_per_order
FROM gold_tickets_per_order GROUP BY 1""")

TICKETS_BY_CHANNEL_STATUS_SQL = with_views("""
SELECT ticket_channel, ticket_status, count(*) AS tickets, count(DISTINCT ticket_id) AS distinct_tickets
FROM tickets GROUP BY 1, 2""")

TICKET_RATE_BY_PRODUCT_SQL = with_views("""
SELECT product_id, count(*) AS orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM tickets
                                           WHERE order_id IS NOT NULL AND ticket_id IS NOT NULL)) AS orders_with_ticket,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM tickets
                                           WHERE order_id IS NOT NULL AND ticket_id IS NOT NULL)) / count(*)
         AS ticket_order_rate
FROM (SELECT DISTINCT product_id, order_id FROM raw_items
      WHERE product_id IS NOT NULL AND order_id IS NOT NULL
        AND order_id IN (SELECT id FROM raw_orders)) GROUP BY 1""")

TIME_TO_FIRST_TICKET_SQL = with_views("""
SELECT o.order_id, o.order_date, t.first_ticket_at,
       epoch_us(t.first_ticket_at - o.order_date) / 3600000000.0 AS hours
FROM (SELECT order_id, min(order_date) AS order_date FROM dim_orders WHERE order_id IS NOT NULL
      GROUP BY 1 HAVING count(DISTINCT order_date) = 1) o
JOIN (SELECT order_id, min(ticket_created_at) AS first_ticket_at FROM tickets
      WHERE ticket_id IS NOT NULL AND ticket_created_at IS NOT NULL GROUP BY 1) t USING (order_id)""")

LATE_TICKET_LINES_SQL = with_views("""
SELECT t.line_id, t.ticket_id, t.ticket_created_at, f.landed_at,
       epoch_us(f.landed_at - t.ticket_created_at) / 3600000000.0 AS lag_hours
FROM tickets t JOIN ticket_feed f USING (line_id)
WHERE t.ticket_created_at IS NOT NULL
  AND epoch_us(f.landed_at - t.ticket_created_at) / 3600000000.0 > 24""")

ORDER_SCORECARD_SQL = with_views("""
SELECT o.order_id, o.status, o.copies, coalesce(t.order_total, 0.0) AS order_total,
       coalesce(c.ticket_count, 0) AS ticket_count,
       CASE WHEN coalesce(t.order_total, 0.0) <> 0
            THEN coalesce(c.ticket_count, 0) * 10 / t.order_total END AS tickets_per_10_dollars
FROM (SELECT order_id, max(status) AS status, count(*) AS copies FROM dim_orders
      WHERE order_id IS NOT NULL GROUP BY 1) o
LEFT JOIN order_totals t USING (order_id) LEFT JOIN ticket_counts c USING (order_id)""")

TICKET_SUBJECT_TERMS_SQL = with_views("""
SELECT ticket_channel, CAST(rank AS INTEGER) AS rank, word, count, tickets FROM (
  SELECT ticket_channel, word, count(*) AS count, count(DISTINCT line_id) AS tickets,
         row_number() OVER (PARTITION BY ticket_channel ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT line_id, ticket_channel, unnest(regexp_split_to_array(lower(subject), '\\s+')) AS word
        FROM tickets WHERE subject IS NOT NULL)
  WHERE word <> '' GROUP BY 1, 2) WHERE rank <= 20""")

TICKET_CURRENT_STATE_SQL = with_views("""
SELECT ticket_id, arg_max_null(order_id, k) AS order_id, arg_max_null(ticket_status, k) AS ticket_status,
       arg_max_null(ticket_channel, k) AS ticket_channel, arg_max_null(ticket_created_at, k) AS ticket_created_at,
       arg_max_null(line_id, k) AS last_line_id, count(*) AS versions
FROM (SELECT t.*, CAST(epoch_us(f.landed_at) AS HUGEINT) * 1000000000 + t.line_id AS k
      FROM tickets t JOIN ticket_feed f USING (line_id) WHERE t.ticket_id IS NOT NULL) GROUP BY 1""")


def open_ticket_backlog(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Tickets whose current status is open or pending, per channel, with their age.

    Status is compared after trimming and lower-casing, since the feed carries
    odd case and blanks.  Ages are measured to the latest arrival in the feed.
    """
    state = ticket_current_state(tickets, feed)
    as_of = feed.agg(F.max("landed_at")).scalar()
    status = F.lower(F.trim(F.col("ticket_status")))
    open_now = state.where(status.isin("open", "pending"))
    age = F.timestamp_diff("MICROSECOND", F.col("ticket_created_at"), as_of) / F.lit(3_600_000_000.0)
    return (open_now.groupBy("ticket_channel")
            .agg(F.count(F.lit(1)).alias("open_tickets"),
                 F.count_if(status == "pending").alias("pending_tickets"),
                 F.min("ticket_created_at").alias("oldest_created_at"),
                 F.avg(age).alias("avg_age_hours")))


def store_scorecard(stores: DataFrame, aov_mart: DataFrame, ticket_mart: DataFrame) -> DataFrame:
    """Per store on record: orders, revenue, tickets, tickets per 100 orders, returned share.

    Both marts are reduced to one row per store before joining the store list,
    so a store taking most orders adds one row per task to the shuffle.
    """
    returned = F.col("status").isin("returned", "return_pending")
    sales = aov_mart.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"),
        F.sum(F.when(returned, F.col("order_total"))).alias("returned_revenue"))
    support_load = ticket_mart.groupBy("store_id").agg(F.sum("ticket_count").alias("tickets"))
    joined = (stores.select(F.col("id").alias("store_id"), "name")
              .join(sales, "store_id", "left").join(support_load, "store_id", "left"))
    orders = F.coalesce("orders", F.lit(0))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return joined.select(
        "store_id", "name", orders.alias("orders"), revenue.alias("revenue"),
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.when(orders > 0, F.coalesce("tickets", F.lit(0)) * 100.0 / orders).alias("tickets_per_100_orders"),
        F.when(revenue != 0, F.coalesce("returned_revenue", F.lit(0.0)) / revenue).alias("returned_share"))


def run_open_ticket_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_ticket_backlog(silver.run_conform_tickets(spark, source_dir), raw.feed_lines(spark, source_dir))


def run_store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_scorecard(raw.stores(spark, source_dir), gold.aov_mart(spark, source_dir),
                           gold.tickets_mart(spark, source_dir))


OPEN_TICKET_BACKLOG_SQL = with_views("""
SELECT ticket_channel, count(*) AS open_tickets,
       count(*) FILTER (WHERE lower(trim(ticket_status)) = 'pending') AS pending_tickets,
       min(ticket_created_at) AS oldest_created_at,
       avg(epoch_us((SELECT max(landed_at) FROM ticket_feed) - ticket_created_at) / 3600000000.0) AS avg_age_hours
FROM (SELECT ticket_id, arg_max_null(ticket_status, k) AS ticket_status,
             arg_max_null(ticket_channel, k) AS ticket_channel,
             arg_max_null(ticket_created_at, k) AS ticket_created_at
      FROM (SELECT t.*, CAST(epoch_us(f.landed_at) AS HUGEINT) * 1000000000 + t.line_id AS k
            FROM tickets t JOIN ticket_feed f USING (line_id) WHERE t.ticket_id IS NOT NULL)
      GROUP BY 1)
WHERE lower(trim(ticket_status)) IN ('open', 'pending')
GROUP BY 1""")

STORE_SCORECARD_SQL = with_views("""
SELECT s.id AS store_id, s.name, coalesce(a.orders, 0) AS orders, coalesce(a.revenue, 0.0) AS revenue,
       coalesce(t.tickets, 0) AS tickets,
       CASE WHEN coalesce(a.orders, 0) > 0 THEN coalesce(t.tickets, 0) * 100.0 / a.orders END
         AS tickets_per_100_orders,
       CASE WHEN coalesce(a.revenue, 0.0) <> 0 THEN coalesce(a.returned_revenue, 0.0) / a.revenue END
         AS returned_share
FROM raw_stores s
LEFT JOIN (SELECT store_id, count(*) AS orders, sum(order_total) AS revenue,
                  sum(order_total) FILTER (WHERE status IN ('returned', 'return_pending')) AS returned_revenue
           FROM gold_avg_order_value GROUP BY 1) a ON a.store_id = s.id
LEFT JOIN (SELECT store_id, sum(ticket_count) AS tickets FROM gold_tickets_per_order GROUP BY 1) t
  ON t.store_id = s.id""")

TICKET_STATUS_HISTORY_SQL = with_views("""
, arrived AS (
  SELECT t.ticket_id, t.ticket_status, f.landed_at,
         row_number() OVER (PARTITION BY t.ticket_id ORDER BY f.landed_at, line_id) AS n,
         row_number() OVER (PARTITION BY t.ticket_id, t.ticket_status ORDER BY f.landed_at, line_id) AS m
  FROM tickets t JOIN ticket_feed f USING (line_id) WHERE t.ticket_id IS NOT NULL),
periods AS (
  SELECT ticket_id, ticket_status, min(landed_at) AS valid_from, count(*) AS lines, min(n) AS first_line
  FROM arrived GROUP BY ticket_id, ticket_status, n - m)
SELECT ticket_id, CAST(row_number() OVER w AS INTEGER) AS period, ticket_status, valid_from,
       lead(valid_from) OVER w AS valid_to, lines
FROM periods WINDOW w AS (PARTITION BY ticket_id ORDER BY first_line)""")
