"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread_by: str, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows per group by ``order``, numbered 1..k in ``rank_name``.

    A group may be huge (one channel can hold most rows).  Rows are first split
    into ``buckets`` by a hash of ``spread_by``; the top ``k`` of each bucket is
    found in parallel, and the final ranking sorts at most ``k * buckets``
    candidates per group.  The result is exact: any row in a group's top ``k``
    is also in its bucket's top ``k``.  ``order`` must be a total order.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    first = F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(*order))
    candidates = staged.withColumn("__r", first).where(F.col("__r") <= k).drop("__r", "__bucket")
    final = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return candidates.withColumn(rank_name, final.cast("int")).where(F.col(rank_name) <= k)
