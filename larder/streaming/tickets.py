"""Streaming jobs over the landed ticket feed.

Landed lines arrive as Parquet files of (line_id, source_file, landed_at, body)
in a landing folder.  Unlike the batch load, each line is judged alone: blank
lines are skipped, a line that is exactly one JSON object is a record, anything
else is quarantined.  Progress lives in a checkpoint folder per job, so a job
stopped at any point resumes without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.functions import is_blank_line, is_json_object, parse_iso_utc, utc_instant, utc_wall_clock
from larder.plans.sql_views import with_views
from larder.sources.ticket_feed import TICKET_LINE_SCHEMA, parse_records
from larder.streaming.runner import StreamPaths, append_stream, appended

# Shape of a landed line, declared up front (streams do not infer schemas).
LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The record keys kept in the streamed bronze table.
STREAM_RECORD_SCHEMA = T.StructType([f for f in TICKET_LINE_SCHEMA.fields if f.name in (
    "id", "order_id", "orderID", "created_at", "status", "channel", "subject", "tags", "meta")])

BRONZE_SCHEMA = T.StructType(LANDED_LINE_SCHEMA.fields[:2] + STREAM_RECORD_SCHEMA.fields)
BRONZE_LINE_COLUMNS = ("line_id", "source_file")
QUARANTINE_SCHEMA = T.StructType(LANDED_LINE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def read_landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed line files, oldest first, optionally a few files per batch."""
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def judge(lines: DataFrame) -> DataFrame:
    """Mark each line alone: ``valid`` (one JSON object) or a quarantine ``reason``; drop blanks."""
    kept = lines.where(~is_blank_line("body"))
    return kept.withColumn("valid", is_json_object("body"))


def parse_valid(judged: DataFrame, keep: tuple[str, ...] = ("line_id", "source_file", "landed_at")) -> DataFrame:
    """Records of the valid lines, with keys read as the batch load reads them."""
    return parse_records(judged.where("valid"), STREAM_RECORD_SCHEMA, keep=keep)


def run_bronze_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                      files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Append valid lines to bronze and malformed lines to quarantine, exactly once."""
    judged = judge(read_landed_lines(spark, landing_dir, files_per_batch))
    malformed = judged.where(~F.col("valid")).select(*LANDED_LINE_SCHEMA.fieldNames(), F.lit("malformed").alias("reason"))
    return [append_stream(parse_valid(judged, BRONZE_LINE_COLUMNS), paths.part("bronze"), available_now),
            append_stream(malformed, paths.part("quarantine"), available_now)]


def bronze_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return appended(spark, paths.part("bronze"), BRONZE_SCHEMA)


def quarantine_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return appended(spark, paths.part("quarantine"), QUARANTINE_SCHEMA)


def run_ticket_counts_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append order id and ticket id of every valid line that names an order."""
    valid = parse_valid(judge(read_landed_lines(spark, landing_dir, files_per_batch)))
    return append_stream(valid.where("order_id IS NOT NULL").select("order_id", "id"), paths, available_now)


def ticket_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Tickets per order id over all lines so far."""
    return (appended(spark, paths, "order_id bigint, id string")
            .groupBy("order_id").agg(F.count("id").alias("ticket_count")))


def run_volume_hourly_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append arrival hour, channel and ticket id of every valid line.

    No line is ever too late, in whatever order files arrive.
    """
    valid = parse_valid(judge(read_landed_lines(spark, landing_dir, files_per_batch)))
    landed = F.col("landed_at")
    hour = F.make_timestamp_ntz(F.year(landed), F.month(landed), F.day(landed), F.hour(landed), F.lit(0), F.lit(0))
    return append_stream(valid.select(hour.alias("hour"), "channel", "id"), paths, available_now)


def volume_hourly_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Lines and distinct tickets per arrival hour and channel."""
    per_id = (appended(spark, paths, "hour timestamp_ntz, channel string, id string")
              .groupBy("hour", "channel", "id").agg(F.count(F.lit(1)).alias("lines")))
    return per_id.groupBy("hour", "channel").agg(F.sum("lines").alias("lines"), F.count("id").alias("tickets"))


def run_created_windows_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                               files_per_batch: int | None = None, available_now: bool = True,
                               allowed_lateness: str = "1 day") -> StreamingQuery:
    """Append the creation hour of every valid line that is not too late.

    The watermark trails the end of the newest creation hour seen by ``allowed_lateness``;
    lines of hours that ended before it are dropped.  Until then, a line id counts once.
    """
    valid = parse_valid(judge(read_landed_lines(spark, landing_dir, files_per_batch)))
    hour = F.window(utc_instant(parse_iso_utc("created_at")), "1 hour")
    lines = (valid.select("line_id", hour.alias("hour")).select("line_id", F.col("hour.end").alias("hour_end"))
             .where("hour_end IS NOT NULL").withWatermark("hour_end", allowed_lateness)
             .dropDuplicates(["line_id", "hour_end"]))
    return append_stream(lines.select(utc_wall_clock(F.col("hour_end")).alias("window_end")), paths, available_now)


def created_windows_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Tickets per hour of creation."""
    start = F.col("window_end") - F.expr("INTERVAL 1 HOUR")
    return (appended(spark, paths, "window_end timestamp_ntz")
            .groupBy(start.alias("window_start"), "window_end").agg(F.count(F.lit(1)).alias("tickets")))


def run_dedup_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every valid line with the SHA-256 of its body, which tells redelivered lines.

    Bodies are compared on read, so a redelivery of any age is recognised.
    """
    judged = judge(read_landed_lines(spark, landing_dir, files_per_batch)).withColumn("body_key", F.sha2("body", 256))
    rows = parse_valid(judged, ("body_key", "line_id")).select("body_key", "line_id", "id", "order_id", "status")
    return append_stream(rows, paths, available_now)


def dedup_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per distinct body: its line with the smallest id, and its copies."""
    rows = appended(spark, paths, "body_key string, line_id bigint, id string, order_id bigint, status string")
    return (rows.groupBy("body_key")
            .agg(F.min_by(F.struct("line_id", "id", "order_id", "status"), "line_id").alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("first.*", "copies"))


# DuckDB statements of the streams' final results over the whole feed, for tests.
STREAM_TICKET_BRONZE_SQL = with_views("""
SELECT line_id, source_file, id, order_id, orderID, created_at, status, channel, subject, tags, meta
FROM stream_valid""")

STREAM_TICKET_COUNTS_SQL = with_views("""
SELECT order_id, count(id) AS ticket_count FROM stream_valid WHERE order_id IS NOT NULL GROUP BY 1""")

STREAM_TICKET_VOLUME_HOURLY_SQL = with_views("""
SELECT date_trunc('hour', landed_at) AS hour, channel, count(*) AS lines, count(DISTINCT id) AS tickets
FROM stream_valid GROUP BY 1, 2""")

STREAM_TICKET_DEDUP_SQL = with_views("""
SELECT min(line_id) AS line_id, arg_min_null(id, line_id) AS id, arg_min_null(order_id, line_id) AS order_id,
       arg_min_null(status, line_id) AS status, count(*) AS copies
FROM stream_valid GROUP BY body""")
