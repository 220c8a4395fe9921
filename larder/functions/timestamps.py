"""Strict ISO 8601 parsing to UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, optional space-or-T time with optional fraction,
# optional Z or +HH:MM / -HH:MM offset.  Nothing else, no surrounding blanks.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO text to ``timestamp_ntz`` in UTC; anything else gives null.

    Offsets are applied, date-only text means midnight, and impossible dates
    (2024-02-30, month 13, year 0) give null.  The result does not depend on the
    session time zone.
    """
    text = F.col(c) if isinstance(c, str) else c
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}(Z|[+-]\d{2}:\d{2})?\z")
    has_offset = text.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    # Give every value an explicit time and offset so parsing is zone independent.
    with_time = F.when(
        date_only,
        F.concat(F.substring(text, 1, 10), F.lit("T00:00:00"), F.substring(text, 11, 6)),
    ).otherwise(text)
    explicit = F.when(has_offset, with_time).otherwise(F.concat(with_time, F.lit("Z")))
    wall_clock = utc_wall_clock(F.try_to_timestamp(explicit))
    valid = text.rlike(ISO_TIMESTAMP_PATTERN) & (F.substring(text, 1, 4) != "0000")
    return F.when(valid, wall_clock)


def utc_wall_clock(instant: Column) -> Column:
    """An instant (``timestamp``) as UTC ``timestamp_ntz``.

    Counted from a fixed epoch, because local time repeats or skips an hour in zones
    with summer time.
    """
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_instant(c: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``), whatever the session zone."""
    wall = F.col(c) if isinstance(c, str) else c
    return F.concat(wall.cast("string"), F.lit("Z")).cast("timestamp")
