"""CSV exports read with whole-file type inference and the usual null tokens.

Spark's own inference guesses dates and keeps ``NA`` as text.  Exports here are
read as text first; a single aggregate pass then decides, per column, whether
every non-null value is integral (bigint), numeric (double) or True/False
(boolean); anything else stays text, so date-like columns stay as written.
Pass ``schema`` to skip the inference pass when the types are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import stored

# Field values read as missing (the common spreadsheet and dataframe tokens).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Text accepted as booleans.
TRUE_TOKENS = ["True", "TRUE", "true"]
FALSE_TOKENS = ["False", "FALSE", "false"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"

_ODD_ROW = "__odd_row"  # the text of rows whose number of fields differs from the header's
_NO_NULL = "\u0000"


# A field with its comma, or a quoted field's text up to a doubled quote, right after the last match.
_CLOSED_FIELD = r'\G(?:"[^"]*"(?:(?=")|[^,]*(?:,|\z))|[^",][^,]*(?:,|\z)|,)'


def _read_text(spark: SparkSession, path: str, multi_line: bool) -> tuple[DataFrame, list[str]]:
    header = spark.read.options(header=True, escape='"', multiLine=multi_line).csv(path).columns
    options = {"escape": '"', "mode": "PERMISSIVE", "nullValue": _NO_NULL, "columnNameOfCorruptRecord": _ODD_ROW}
    if multi_line:
        names = [*(f"field{i}" for i in range(len(header))), _ODD_ROW]
        parsed = F.from_csv("record", ", ".join(f"{name} string" for name in names), {**options, "multiLine": "true"})
        text = joined_records(spark, path).select(parsed.alias("row")).select("row.*").toDF(*header, _ODD_ROW)
    else:
        fields = [T.StructField(c, T.StringType()) for c in [*header, _ODD_ROW]]
        text = (spark.read.schema(T.StructType(fields))
                .options(header=True, enforceSchema=True, columnPruning=False, **options).csv(path))
    # Spark refuses to read odd rows alone, so the test also looks at the first field.
    with_first = F.concat_ws("", F.col(_ODD_ROW), F.substring(F.col(_quoted(header[0])), 1, 0))
    return text.withColumn(_ODD_ROW, F.col(_ODD_ROW).isNotNull() & (_fields(with_first) > len(header))), header


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fields(row: Column) -> Column:
    """Number of fields of a row's text: commas outside quotes, and one."""
    plain = F.regexp_replace(row, '"[^"]*"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1


def _leaves_open(line: Column) -> Column:
    """Whether a quoted field is still open at the end of a line that starts a record."""
    return F.contains(line, F.lit('"')) & (F.regexp_replace(line, _CLOSED_FIELD, "") != "")


def has_broken_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field holds a line break."""
    return not spark.read.text(path).where(_leaves_open(F.col("value"))).isEmpty()


def _follow(rows: DataFrame, part: list[str], order: str) -> DataFrame:
    """Add whether a field is open after each row, for a part that starts outside and inside a field.

    ``outside`` and ``inside`` say this for one row alone and then for all rows of the part
    up to it.  A row either settles the state, whatever it was before, or keeps or turns it,
    so the last settled state and the turns since then are enough.
    """
    until = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(until)
    rows = rows.withColumn("turns", turns)
    settled = F.last(F.when(F.col("outside") == F.col("inside"), F.struct("outside", "turns")), True).over(until)
    turned = (F.col("turns") - F.coalesce(F.col("settled.turns"), F.lit(0))) % 2 == 1
    return rows.withColumn("settled", settled).withColumns({
        "outside": F.coalesce("settled.outside", F.lit(False)) != turned,
        "inside": F.coalesce("settled.outside", F.lit(True)) != turned}).drop("settled", "turns")


def joined_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files after their headers, as text, lines joined where a quoted field holds a break.

    Large files are read in blocks by several tasks.  No task knows whether its block starts
    inside a quoted field, so each block is followed for both cases; the ends of the earlier
    blocks then tell which one holds.  A quote that is never closed makes one record of the
    rest of its file.
    """
    value, block = F.col("value"), ["file", "block"]
    lines = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        _leaves_open(value).alias("outside"),
        (~F.contains(value, F.lit('"')) | _leaves_open(F.concat(F.lit('"'), value))).alias("inside")))
    in_block, in_file = Window.partitionBy(*block).orderBy("line"), Window.partitionBy("file").orderBy("block")
    lines = _follow(lines, block, "line").withColumns({
        "from_outside": F.lag("outside", 1, False).over(in_block), "from_inside": F.lag("inside", 1, True).over(in_block)})

    blocks = _follow(lines.groupBy(*block).agg(
        F.max_by("outside", "line").alias("outside"), F.max_by("inside", "line").alias("inside"),
        F.max(F.when(~F.col("from_outside"), F.col("line"))).alias("start_outside"),
        F.max(F.when(~F.col("from_inside"), F.col("line"))).alias("start_inside"),
        F.min("line").alias("first")), ["file"], "block")
    blocks = blocks.withColumn("starts_inside", F.lag("outside", 1, False).over(in_file))
    last_start = F.when(F.col("starts_inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*block, "starts_inside", F.last(last_start, True).over(earlier).alias("open_record"),
                           F.min("first").over(in_file).alias("header"))

    def chosen(inside: str, outside: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(inside)).otherwise(F.col(outside))

    lines = lines.join(blocks, block).select(
        *block, "line", "value", "header", "open_record", chosen("from_inside", "from_outside").alias("continues"),
        chosen("inside", "outside").alias("open"))
    start = F.last(F.when(~F.col("continues"), F.col("line")), True).over(in_block)
    lines = (lines.withColumn("record", F.coalesce(start, "open_record"))
             .where((F.col("record") != F.col("header")) & (F.col("continues") | ~value.isin("", "\r"))))
    broken = F.col("continues") | F.col("open")
    pieces = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = (lines.where(broken).groupBy("file", "record")
              .agg(F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value")))
    records = lines.where(~broken).select("value").unionByName(joined.select("value"))
    return stored(records.select(F.regexp_replace("value", r"\r\z", "").alias("record")))


def infer_types(text: DataFrame, columns: list[str]) -> dict[str, T.DataType]:
    """Per-column type from one aggregate over all rows (only flags reach the driver)."""
    checks = []
    for i, c in enumerate(columns):
        v = F.col(c)
        checks += [
            F.bool_and(v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()))
            .alias(f"i{i}"),
            F.bool_and(v.isNull() | v.rlike(NUMBER_PATTERN)).alias(f"f{i}"),
            F.bool_and(v.isNull() | v.isin(*TRUE_TOKENS, *FALSE_TOKENS)).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    checks.append(F.count_if(_ODD_ROW).alias("long_rows"))
    row = text.agg(*checks).first()
    if row["long_rows"]:
        raise ValueError(f"{row['long_rows']} rows have more fields than the header")
    types: dict[str, T.DataType] = {}
    for i, c in enumerate(columns):
        if row[f"i{i}"] is not False:
            types[c] = T.LongType()
        elif row[f"f{i}"]:
            types[c] = T.DoubleType()
        elif row[f"b{i}"]:
            types[c] = T.BooleanType()
        else:
            types[c] = T.StringType()
    return types


def _typed(c: str, dtype: T.DataType):
    v = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(v.isin(*TRUE_TOKENS), True).when(v.isin(*FALSE_TOKENS), False).alias(c)
    if isinstance(dtype, T.StringType):
        return v.alias(c)
    return v.cast(dtype).alias(c)


def read_csv_export(spark: SparkSession, path: str, null_tokens: list[str] | None = None,
                    schema: dict[str, T.DataType] | None = None,
                    multi_line: bool | None = None) -> DataFrame:
    """Read a CSV export with a header row into a typed DataFrame.

    Fields equal to a null token become null; other text is kept exactly (no
    trimming).  Rows with fewer fields are padded with nulls; rows with more
    fields than the header fail the read.  Columns keep header names and order.
    Large files are split among tasks, also where quoted fields hold line breaks.
    ``multi_line`` says in advance whether they do and saves a scan.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    text, header = _read_text(spark, path, has_broken_fields(spark, path) if multi_line is None else multi_line)
    cleaned = text.select(
        *[F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in header],
        _ODD_ROW)
    types = infer_types(cleaned, header) if schema is None else schema
    cleaned = cleaned.where(F.assert_true(~F.coalesce(_ODD_ROW, F.lit(False)), "a row has more fields than the header").isNull())
    return cleaned.select(*[_typed(c, types.get(c, T.StringType())) for c in header])
