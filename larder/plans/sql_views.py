"""DuckDB SQL stating what the silver tables hold, used to test the Spark plans.

Each constant is a list of common table expressions over the raw exports
registered as views under their own names (raw_orders, raw_items, raw_products,
raw_customers, raw_stores, raw_supplies, ticket_feed).  Query modules prefix
their own SQL with these, so every statement reads the raw tables only.
"""

# dim_orders: keys renamed, order_date parsed as strict ISO 8601 to UTC.
DIM_ORDERS_CTE = r"""
dim_orders AS (
  SELECT id AS order_id, user_id AS customer_id,
    CASE WHEN regexp_full_match(order_date,
              '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
          AND left(order_date, 4) <> '0000'
         THEN CAST(TRY_CAST(
              regexp_replace(
                CASE WHEN regexp_matches(order_date, '(Z|[+-]\d{2}:\d{2})$') THEN order_date
                     ELSE order_date || '+00:00' END,
                '^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})$', '\1 00:00:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS order_date,
    status, store_id
  FROM raw_orders)"""

# fact_order_items: items left-joined to the menu, null keys matching.
FACT_ORDER_ITEMS_CTE = r"""
fact_order_items AS (
  SELECT i.id AS order_item_id, i.order_id, i.product_id, i.quantity,
         CAST(i.amount AS DOUBLE) AS amount, p.sku, p.name, p.type, p.price, p.description,
         CAST(i.amount AS DOUBLE) * i.quantity AS line_total
  FROM raw_items i LEFT JOIN raw_products p ON i.product_id IS NOT DISTINCT FROM p.id)"""

# Feed lines judged, files judged, accepted lines parsed, tickets conformed.
TICKETS_CTE = r"""
feed_kind AS (
  SELECT *,
    CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
         WHEN json_valid(body) AND try(json_type(CAST(body AS JSON))) = 'OBJECT'
              AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'),
                                     'NaN|Infinity|''')
         THEN 'object' ELSE 'malformed' END AS kind
  FROM ticket_feed),
feed_files AS (
  SELECT source_file, count(*) AS lines,
         count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
         count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
         min(line_id) FILTER (WHERE kind = 'malformed') AS first_bad_line_id
  FROM feed_kind GROUP BY source_file),
feed_accepted AS (
  SELECT k.* FROM feed_kind k JOIN feed_files f USING (source_file)
  WHERE k.kind = 'object' AND f.malformed_lines = 0 AND f.lines > f.blank_lines),
bronze_raw_tickets AS (
  SELECT line_id, source_file,
         json_extract_string(doc, '$.id') AS id,
         CAST(json_extract(doc, '$.order_id') AS BIGINT) AS order_id,
         CAST(json_extract(doc, '$.orderID') AS BIGINT) AS orderID,
         json_extract_string(doc, '$.created_at') AS created_at,
         json_extract_string(doc, '$.status') AS status,
         json_extract_string(doc, '$.channel') AS channel,
         json_extract_string(doc, '$.subject') AS subject,
         CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags,
         CAST(json_extract(doc, '$.meta') AS STRUCT(agent VARCHAR, app_version VARCHAR)) AS meta
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc FROM feed_accepted)),
tickets AS (
  SELECT line_id, source_file, id AS ticket_id, order_id, orderID,
    CASE WHEN regexp_full_match(created_at,
              '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
          AND left(created_at, 4) <> '0000'
         THEN CAST(TRY_CAST(
              regexp_replace(
                CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at
                     ELSE created_at || '+00:00' END,
                '^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})$', '\1 00:00:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS ticket_created_at,
    status AS ticket_status, channel AS ticket_channel, subject, tags, meta
  FROM bronze_raw_tickets)"""

# Feed lines judged one by one, as the streaming jobs do.
STREAM_LINES_CTE = r"""
stream_valid AS (
  SELECT line_id, source_file, landed_at, body,
         json_extract_string(doc, '$.id') AS id,
         CAST(json_extract(doc, '$.order_id') AS BIGINT) AS order_id,
         CAST(json_extract(doc, '$.orderID') AS BIGINT) AS orderID,
         json_extract_string(doc, '$.created_at') AS created_at,
         json_extract_string(doc, '$.status') AS status,
         json_extract_string(doc, '$.channel') AS channel,
         json_extract_string(doc, '$.subject') AS subject,
         CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags,
         CAST(json_extract(doc, '$.meta') AS STRUCT(agent VARCHAR, app_version VARCHAR)) AS meta
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc
        FROM feed_kind WHERE kind = 'object'))"""

# Gold marts on top of the silver expressions.
GOLD_CTE = r"""
order_totals AS (
  SELECT order_id, coalesce(sum(line_total), 0.0) AS order_total
  FROM fact_order_items WHERE order_id IS NOT NULL GROUP BY order_id),
gold_avg_order_value AS (
  SELECT o.*, coalesce(t.order_total, 0.0) AS order_total,
         avg(coalesce(t.order_total, 0.0)) OVER () AS overall_avg_order_value
  FROM dim_orders o LEFT JOIN order_totals t ON o.order_id = t.order_id),
ticket_counts AS (
  SELECT order_id, count(ticket_id) AS ticket_count
  FROM tickets WHERE order_id IS NOT NULL GROUP BY order_id),
gold_tickets_per_order AS (
  SELECT o.*, coalesce(c.ticket_count, 0) AS ticket_count
  FROM dim_orders o LEFT JOIN ticket_counts c ON o.order_id = c.order_id)"""

ALL_CTES = ",".join([DIM_ORDERS_CTE, FACT_ORDER_ITEMS_CTE, TICKETS_CTE, STREAM_LINES_CTE, GOLD_CTE])


def with_views(body: str) -> str:
    """A full statement: every silver and gold expression, then ``body``."""
    return "WITH " + ALL_CTES + "\n" + body
