"""Appending a stream's rows to Parquet files, each exactly once.

Spark's file sink lists the files of finished batches beside them, and its reader follows
that list, so a stopped or repeated batch never shows.  Figures are computed from the
appended rows when they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output."""

    checkpoint: str
    output: str

    def part(self, name: str) -> StreamPaths:
        """Folders of one of several outputs of the job."""
        return StreamPaths(f"{self.checkpoint}/{name}", f"{self.output}/{name}")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def append_stream(rows: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append the rows of a stream to ``paths.output``.

    Runs until all landed input is read, or keeps running with ``available_now=False``.
    A new checkpoint needs a new output folder: batches are numbered by the checkpoint,
    and the sink would take its first ones for repeats of those already there.
    """
    spark = rows.sparkSession
    if _exists(spark, f"{paths.output}/_spark_metadata") and not _exists(spark, f"{paths.checkpoint}/metadata"):
        raise ValueError(f"{paths.output} belongs to another checkpoint than {paths.checkpoint}")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def appended(spark: SparkSession, paths: StreamPaths, schema: StructType | str) -> DataFrame:
    """All rows appended so far; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(paths.output)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
