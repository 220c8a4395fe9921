"""Silver layer: conformed customers, orders, priced order lines and tickets."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import parse_iso_utc, title_case
from larder.operators.joins import left_join_suffixed
from larder.operators.schema import (
    first_present,
    rename_columns,
    rename_if_absent,
    require_columns,
    resolve_alias,
)
from larder.plans.sql_views import with_views
from larder.sources import raw

log = logging.getLogger("larder")

# Ticket column aliases: canonical name, then the accepted source names in
# order of precedence (the first present wins).
TICKET_ALIASES = [
    ("ticket_id", ["id", "ticket_id"]),
    ("order_id", ["order_id", "orderID"]),
    ("ticket_created_at", ["created_at", "ticket_created_at"]),
    ("ticket_status", ["status", "ticket_status"]),
    ("ticket_channel", ["channel", "ticket_channel"]),
]

# Candidate product keys on each side of the order-line join, by precedence.
ITEM_PRODUCT_KEYS = ["product_id", "product", "sku"]
MENU_PRODUCT_KEYS = ["product_id", "sku"]


def _timestamp(df: DataFrame, name: str) -> Column:
    """Parse text timestamps strictly; keep existing timestamps as UTC wall clock."""
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.col(name).cast("timestamp_ntz")
    return parse_iso_utc(F.col(name).cast("string"))


def dim_customers(bronze_customers: DataFrame) -> DataFrame:
    """Customers with the key named ``customer_id`` and names in title case.

    Rows are neither filtered nor de-duplicated; other columns pass through.
    """
    df = rename_if_absent(bronze_customers, {"id": "customer_id"})
    for name in ("first_name", "last_name"):
        if name in df.columns:
            df = df.withColumn(name, title_case(F.col(name).cast("string")))
    return df


def dim_orders(bronze_orders: DataFrame, date_layouts: Sequence[str] = ()) -> DataFrame:
    """Orders keyed ``order_id`` / ``customer_id`` with ``order_date`` parsed to UTC.

    Text that is not ISO 8601 (or names an impossible date) is read by the first of
    ``date_layouts`` (Spark date patterns, such as ``MM/dd/yyyy``) under which it is a
    real date, as midnight UTC; text that fits none becomes null.  Rows are neither
    filtered nor de-duplicated.
    """
    df = rename_if_absent(bronze_orders, {"id": "order_id", "user_id": "customer_id"})
    if "order_date" in df.columns:
        text = F.col("order_date").cast("string")
        # Patterns would also accept a longer year after a plus sign.
        further = [F.when(~text.contains("+"), F.try_to_date(text, layout)).cast("timestamp_ntz")
                   for layout in date_layouts]
        df = df.withColumn("order_date", F.coalesce(_timestamp(df, "order_date"), *further))
    return df


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def fact_order_items(bronze_items: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Order lines left-joined to the menu, with ``line_total = measure * quantity``.

    * item ``id`` becomes ``order_item_id``; the menu's ``id`` becomes ``product_id``;
    * item key: ``product_id``, else ``product``, else ``sku``; menu key:
      ``product_id`` (or ``id``), else ``sku``; the two sides resolve independently;
    * a null key matches a null key, duplicate menu keys fan out, unmatched lines
      stay once with null menu columns, names on both sides get ``_x``/``_y``;
    * the measure is ``amount``, else ``price``, else a new ``amount`` of 0.0,
      chosen on the joined columns and cast to double in place (bad text fails);
    * ``quantity`` is cast to bigint (a null fails the job) or added as 1.

    Key types must agree, as a text key never equals a number.
    """
    items = rename_if_absent(bronze_items, {"id": "order_item_id"})
    menu = rename_if_absent(bronze_products, {"id": "product_id"})

    item_key = first_present(items.columns, ITEM_PRODUCT_KEYS)
    if item_key is None:
        raise KeyError(f"order-line export has no product key (expected one of {ITEM_PRODUCT_KEYS})")
    items = rename_columns(items, {item_key: "product_id"})
    menu_key = first_present(menu.columns, MENU_PRODUCT_KEYS)
    if menu_key is None:
        raise KeyError(f"menu export has no product key (expected id, {MENU_PRODUCT_KEYS})")
    menu = rename_columns(menu, {menu_key: "product_id"})
    require_columns(items, ["order_id"], "order-line export")

    left_type = items.schema["product_id"].dataType
    right_type = menu.schema["product_id"].dataType
    if left_type != right_type and not (_numeric(left_type) and _numeric(right_type)):
        raise TypeError(f"product keys differ in type: items {left_type.simpleString()}, "
                        f"menu {right_type.simpleString()}")

    joined = left_join_suffixed(items, menu, "product_id")

    measure = first_present(joined.columns, ["amount", "price"])
    if measure is None:
        if {"amount_x", "price_x"} & set(joined.columns):
            log.warning("measure column present on both sides of the join; revenue set to 0.0")
        joined = joined.withColumn("amount", F.lit(0.0))
        measure = "amount"
    else:
        joined = joined.withColumn(measure, F.col(measure).cast("double"))

    if "quantity" in joined.columns:
        qty = F.col("quantity")
        joined = joined.withColumn(
            "quantity",
            F.when(qty.isNull(), F.raise_error(F.lit("order line with null quantity")))
            .otherwise(qty.cast("bigint")),
        )
    else:
        joined = joined.withColumn("quantity", F.lit(1).cast("bigint"))

    return joined.withColumn("line_total", F.col(measure) * F.col("quantity"))


def conform_tickets(bronze_tickets: DataFrame) -> DataFrame:
    """Tickets with canonical column names, required keys checked, time parsed.

    For each canonical name the first present source name wins; a column that
    already held the canonical name is kept as ``<name>_orig``.  ``ticket_id`` and
    ``order_id`` must exist (their values may be null).  Status and channel text
    are kept exactly as written.
    """
    df = bronze_tickets
    for canonical, candidates in TICKET_ALIASES:
        df = resolve_alias(df, canonical, candidates)
    require_columns(df, ["ticket_id", "order_id"], "tickets")
    if "ticket_created_at" in df.columns:
        df = df.withColumn("ticket_created_at", _timestamp(df, "ticket_created_at"))
    return df


def run_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customers(raw.customers(spark, source_dir))


def run_dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_orders(raw.orders(spark, source_dir))


def run_dim_orders_with_slashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose dates may also be written month/day/year or, failing that, day/month/year."""
    return dim_orders(raw.orders(spark, source_dir), ["MM/dd/yyyy", "dd/MM/yyyy"])


def run_fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_order_items(raw.items(spark, source_dir), raw.products(spark, source_dir))


def run_conform_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_tickets(raw.bronze_tickets(spark, source_dir))


# DuckDB statements of the silver tables over the raw exports, for tests.
DIM_ORDERS_SQL = with_views("SELECT * FROM dim_orders")
DIM_ORDERS_WITH_SLASHES_SQL = with_views("""
SELECT r.id AS order_id, r.user_id AS customer_id,
       coalesce(d.order_date,
                CASE WHEN regexp_full_match(r.order_date, '\\d{2}/\\d{2}/\\d{4}')
                     THEN coalesce(try_strptime(r.order_date, '%m/%d/%Y'), try_strptime(r.order_date, '%d/%m/%Y'))
                END) AS order_date, r.status, r.store_id
FROM raw_orders r POSITIONAL JOIN dim_orders d""")
FACT_ORDER_ITEMS_SQL = with_views("SELECT * FROM fact_order_items")
CONFORM_TICKETS_SQL = with_views("SELECT * FROM tickets")
