"""Sums of doubles that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_parts(value: Column) -> tuple[Column, Column]:
    """Two aggregates that add up to the sum of ``value``.

    The first adds decimals with twelve places, which is the same in any order.  The
    second adds what no such decimal can hold: infinities and amounts from 10**16.
    """
    exact = value.try_cast("decimal(28,12)")
    return F.sum(exact), F.sum(F.when(exact.isNull(), value))


def joined_parts(exact: Column, large: Column) -> Column:
    """The double that the parts add up to; null if there was no value at all."""
    exact = exact.cast("double")
    return F.coalesce(exact + large, exact, large)


def exact_sum(value: Column) -> Column:
    """Sum of a double column, equal bit for bit however the rows are dealt to tasks."""
    return joined_parts(*exact_parts(value))
