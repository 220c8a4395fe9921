"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.schema import rename_columns


def left_join_suffixed(left: DataFrame, right: DataFrame, key: str,
                       suffixes: tuple[str, str] = ("_x", "_y"),
                       null_safe: bool = True) -> DataFrame:
    """Left equi-join on ``key``, keeping the left key and suffixing shared names.

    Every left row survives; a left row with several matches fans out.  With
    ``null_safe`` a null key matches a null key.  Non-key columns present on both
    sides become ``<name>_x`` and ``<name>_y``.  The join strategy (broadcast or
    sort-merge) is left to Catalyst and adaptive execution, which measure the
    right side before broadcasting it.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    lx, rx = suffixes
    left = rename_columns(left, {c: c + lx for c in shared})
    right = rename_columns(right, {c: c + rx for c in shared})
    rkey = "__right_key"
    right = rename_columns(right, {key: rkey})
    cond = left[key].eqNullSafe(right[rkey]) if null_safe else left[key] == right[rkey]
    joined = left.join(right, cond, "left")
    return joined.drop(rkey)


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Plain left join on a key present on both sides; the right key is dropped."""
    return left.join(right, on=key, how="left")


def zero_if_null(df: DataFrame, name: str, zero) -> DataFrame:
    """Replace nulls in ``name`` with ``zero`` (after an outer join)."""
    return df.withColumn(name, F.coalesce(F.col(name), F.lit(zero)))
