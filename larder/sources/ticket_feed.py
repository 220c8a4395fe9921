"""Support-ticket JSON Lines feed: judging, loading and quarantining lines.

The feed lands as a table of lines (``line_id``, ``source_file``, ``landed_at``,
``body``), one ``source_file`` per landed file.  The batch load treats each file
as one unit: blank lines are skipped, and a file that has no other line or holds
any line that is not exactly one JSON object is rejected whole.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import is_blank_line, is_json_object
from larder.session import stored

log = logging.getLogger("larder")

# Declared shape of one feed record, older and newer key names side by side;
# keys outside it are kept as JSON text.
TICKET_LINE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("orderID", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("ticket_created_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ticket_status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ticket_channel", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("agent", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ])),
])

BLANK, OBJECT, MALFORMED = "blank", "object", "malformed"


def read_jsonl_files(spark, path: str) -> DataFrame:
    """Landed JSON Lines text files as feed lines: line_id, source_file, landed_at, body.

    ``source_file`` is the file's path and ``landed_at`` its modification time
    (UTC), both from Spark's file metadata; files are split and read in
    parallel.  ``line_id`` is unique within one read but, unlike a line table
    written by the landing service, not stable across reads.
    """
    text = spark.read.text(path)
    modified = F.col("_metadata.file_modification_time")
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), modified.cast("timestamp_ntz")).alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_numbered_files(spark, folder: str) -> DataFrame:
    """Lines of all text files below ``folder``, each with its position in its file.

    Returns line_id (from 1, blank lines counted), source_file (the path below the folder),
    landed_at and body.  Large files are read in blocks by several tasks: the lines of
    every block are counted, and the counts of earlier blocks are added to the position
    inside the block.  The lines are stored once in the shared folder, so numbers never change.
    """
    text = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    modified = F.col("_metadata.file_modification_time")
    lines = stored(text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), modified.cast("timestamp_ntz")).alias("landed_at"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("body")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
              .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines"))
    # Paths come percent-encoded; a plus sign stands for itself.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/") + "/"
    return lines.join(blocks, ["file", "block"]).select(
        (F.col("row") - F.col("first") + F.col("before") + 1).alias("line_id"),
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("source_file"), "landed_at", "body")


def classify_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``line_kind``: blank, object (exactly one JSON object) or malformed."""
    kind = (F.when(is_blank_line(body), F.lit(BLANK))
            .when(is_json_object(body), F.lit(OBJECT))
            .otherwise(F.lit(MALFORMED)))
    return lines.withColumn("line_kind", kind)


def file_report(classified: DataFrame) -> DataFrame:
    """Per landed file: line counts, whether the strict load accepts it, first bad line.

    One aggregation with a map-side partial step, so a very large file costs no
    more than its share of the scan.
    """
    kind = F.col("line_kind")
    report = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == BLANK).alias("blank_lines"),
        F.count_if(kind == MALFORMED).alias("malformed_lines"),
        F.min(F.when(kind == MALFORMED, F.col("line_id"))).alias("first_bad_line_id"),
    )
    accepted = (F.col("malformed_lines") == 0) & (F.col("lines") > F.col("blank_lines"))
    return report.select(
        "source_file", "lines", "blank_lines", "malformed_lines",
        accepted.alias("accepted"), "first_bad_line_id",
    )


def stored_report(classified: DataFrame) -> DataFrame:
    """The per-file report, stored so that its size is known: a small one is sent to the lines, which then stay in place."""
    return stored(file_report(classified))


def accepted_object_lines(lines: DataFrame, report: DataFrame, body: str = "body") -> DataFrame:
    """Object lines of accepted files (a semi-join against the small file report).

    Every non-blank line of an accepted file is a JSON object by definition, so
    only the cheap blank test runs here; the full check ran once, for the report.
    """
    ok_files = report.where("accepted").select("source_file")
    return (lines.where(~is_blank_line(body))
            .join(ok_files, "source_file", "left_semi"))


def record_schema(lines: DataFrame, report: DataFrame, declared: T.StructType = TICKET_LINE_SCHEMA,
                  body: str = "body") -> T.StructType:
    """Schema of the union of keys over accepted files, case-sensitive.

    Distinct (file, key) pairs are kept for accepted files only, so the work is
    bounded by files times schema width.  Declared keys keep their declared
    type and order; other keys follow in name order as JSON text, also inside
    declared objects.  Only the distinct key names reach the driver.  Raises
    ``ValueError`` when no file is accepted.
    """
    ok_files = report.where("accepted").select("source_file")
    objects = [f.name for f in declared.fields if isinstance(f.dataType, T.StructType)]

    def keys_of(parent: str, text: Column) -> Column:
        names = F.coalesce(F.json_object_keys(text), F.array().cast("array<string>"))
        return F.transform(names, lambda key: F.struct(F.lit(parent).alias("parent"), key.alias("key")))

    found = F.concat(keys_of("", F.col(body)),
                     *[keys_of(name, F.get_json_object(body, f"$['{name}']")) for name in objects])
    pairs = (lines.where(~is_blank_line(body))
             .select("source_file", F.inline(found))
             .distinct()
             .join(ok_files, "source_file", "left_semi"))
    keys = {(r["parent"], r["key"]) for r in pairs.select("parent", "key").distinct().collect()}
    if not keys and ok_files.isEmpty():
        raise ValueError("the feed has no accepted line")

    def others(parent: str, known: T.StructType) -> list[T.StructField]:
        names = {key for above, key in keys if above == parent} - set(known.fieldNames())
        return [T.StructField(name, T.StringType()) for name in sorted(names)]

    fields = [T.StructField(f.name, T.StructType(f.dataType.fields + others(f.name, f.dataType)))
              if f.name in objects else f for f in declared.fields if ("", f.name) in keys]
    return T.StructType(fields + others("", declared))


def nested_schema(object_lines: DataFrame, declared: T.StructType = TICKET_LINE_SCHEMA,
                  body: str = "body") -> T.StructType:
    """Schema of the union of keys of all records, with nested objects as typed fields at any depth.

    Spark merges the records' own types.  Declared fields keep their type and come first, here
    and inside nested objects; values of mixed types are kept as JSON text.
    """
    merged = object_lines.agg(F.schema_of_variant_agg(F.parse_json(body))).first()[0]
    if merged == "VOID":
        raise ValueError("the feed has no accepted line")
    # The merged type is written as a column type, but for the word for records.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda found: found[0].replace("OBJECT<", "STRUCT<")
                 if found[0][0] != "`" else found[0], merged)
    return _typed_fields(T.DataType.fromDDL(ddl) if ddl != "STRUCT<>" else T.StructType(), declared)


def _typed_fields(found: T.DataType, declared: T.DataType | None = None) -> T.DataType:
    """The type to read values with: declared types first, JSON text where no one type fits."""
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType | None) and (found.fields or declared):
        known = {f.name: f.dataType for f in declared.fields} if declared else {}
        types = {f.name: f.dataType for f in found.fields}
        names = [name for name in known if name in types] + [name for name in types if name not in known]
        return T.StructType([T.StructField(name, _typed_fields(types[name], known.get(name))) for name in names])
    if declared is not None:
        return declared
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_typed_fields(found.elementType))
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return found if isinstance(found, T.LongType | T.DoubleType | T.BooleanType) else T.StringType()


def _distinct_names(struct: T.DataType) -> T.DataType:
    """The same fields, with underscores added to names that differ from an earlier one only in case."""
    if isinstance(struct, T.ArrayType):
        return T.ArrayType(_distinct_names(struct.elementType))
    if not isinstance(struct, T.StructType):
        return struct
    taken, fields = set(), []
    for f in struct.fields:
        name = f.name
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        fields.append(T.StructField(name, _distinct_names(f.dataType)))
    return T.StructType(fields)


def parse_records(object_lines: DataFrame, schema: T.StructType,
                  body: str = "body", keep: tuple[str, ...] = ("line_id", "source_file")) -> DataFrame:
    """One row per line: the kept line columns, then one column per record key."""
    # Whole numbers are read as text, so that 12.0 and "12" are not lost; keys that differ from an
    # earlier one only in case are read on their own, as Spark's columns ignore case.
    taken: set[str] = set()
    plain = [f for f in schema.fields if f.name.lower() not in taken and not taken.add(f.name.lower())]
    parsed = F.from_json(F.col(body), T.StructType(
        [T.StructField(f.name, T.StringType() if f.dataType == T.LongType() else f.dataType) for f in plain]),
        {"mode": "PERMISSIVE"})
    columns = []
    for f in schema.fields:
        value, name = parsed[f.name] if f in plain else F.get_json_object(body, f"$['{f.name}']"), f.name
        if f in plain and f.dataType == T.LongType():
            number = value.try_cast("decimal(38,6)")
            value = F.when(number == F.floor(number), number.try_cast("bigint"))
        elif f in plain and isinstance(f.dataType, T.StructType | T.ArrayType):
            value = value.cast(_distinct_names(f.dataType))
        while f not in plain and name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        columns.append(value.alias(name))
    return object_lines.select(*keep, *columns)


@dataclass
class FeedLoad:
    """Result of a strict batch load: records, per-file report, quarantined lines."""

    records: DataFrame
    report: DataFrame
    quarantine: DataFrame


def quarantined_lines(classified: DataFrame, report: DataFrame) -> DataFrame:
    """Lines the strict load left out, with the reason, for inspection and replay.

    malformed: the line itself is not one JSON object; rejected_file: a valid line
    in a file with a malformed line; empty_file: any line of an all-blank file.
    """
    rejected = report.where(~F.col("accepted")).select(
        "source_file", (F.col("lines") == F.col("blank_lines")).alias("all_blank"))
    joined = classified.join(rejected, "source_file", "inner")
    reason = (F.when(F.col("all_blank"), F.lit("empty_file"))
              .when(F.col("line_kind") == MALFORMED, F.lit("malformed"))
              .when(F.col("line_kind") == OBJECT, F.lit("rejected_file")))
    return (joined.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "reason", "body"))


def load_feed(lines: DataFrame, declared: T.StructType = TICKET_LINE_SCHEMA,
              schema: T.StructType | None = None,
              keep: tuple[str, ...] = ("line_id", "source_file")) -> FeedLoad:
    """Strict batch load of landed feed lines.

    Every line is judged once: the per-file report (one small row per file) is
    stored, and the records are then the non-blank lines of accepted
    files, parsed with the union of their keys (or with ``schema`` when given),
    after the line columns named by ``keep``.
    """
    classified = classify_lines(lines)
    report = stored_report(classified)
    if schema is None:
        schema = record_schema(lines, report, declared)
    good = accepted_object_lines(lines, report)
    records = parse_records(good, schema, keep=keep)
    return FeedLoad(records, report, quarantined_lines(classified, report))


def log_rejected_files(report: DataFrame) -> None:
    """Log every rejected file with its first bad line."""
    for row in report.where(~F.col("accepted")).orderBy("source_file").toLocalIterator():
        log.warning("rejected feed file %s: %s malformed of %s lines, first bad line %s",
                    row["source_file"], row["malformed_lines"], row["lines"],
                    row["first_bad_line_id"])
