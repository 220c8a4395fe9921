"""Schema adaptation decided on column names while the plan is built.

Exports vary in their column names between versions.  These helpers inspect
``df.columns`` (case-sensitively, unlike ``withColumnsRenamed``) and rename by
rebuilding the column list with ``toDF``, so they add no work to the job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

log = logging.getLogger("larder")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact name; names not in ``mapping`` stay."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def rename_if_absent(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename ``old`` to ``new`` only when ``old`` exists and ``new`` does not."""
    cols = set(df.columns)
    active = {old: new for old, new in mapping.items() if old in cols and new not in cols}
    return rename_columns(df, active) if active else df


def first_present(columns: Iterable[str], candidates: Sequence[str]) -> str | None:
    """The first candidate name present among ``columns``."""
    cols = set(columns)
    return next((c for c in candidates if c in cols), None)


def resolve_alias(df: DataFrame, canonical: str, candidates: Sequence[str]) -> DataFrame:
    """Give the canonical name to the first candidate present.

    If another column already holds the canonical name, it is kept as
    ``<canonical>_orig`` so the table never carries two columns of one name.
    """
    chosen = first_present(df.columns, candidates)
    if chosen is None or chosen == canonical:
        return df
    mapping = {chosen: canonical}
    if canonical in df.columns:
        mapping[canonical] = displaced_name(df.columns, canonical)
    return rename_columns(df, mapping)


def displaced_name(columns: Iterable[str], name: str) -> str:
    """A free name for a column pushed aside by ``name``: ``name_orig`` (then _2, ...)."""
    taken = set(columns)
    candidate, n = f"{name}_orig", 2
    while candidate in taken:
        candidate, n = f"{name}_orig_{n}", n + 1
    return candidate


def make_room(df: DataFrame, name: str) -> DataFrame:
    """Move an existing column called ``name`` aside so a computed one can take it."""
    if name not in df.columns:
        return df
    return rename_columns(df, {name: displaced_name(df.columns, name)})


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Raise ``KeyError`` naming the table and every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"{table} is missing required columns: {missing}")
    return df


def log_shape(df: DataFrame, table: str, rows: int | None = None) -> None:
    """Log a table's column list, with its row count when already known."""
    if rows is None:
        log.info("%s columns: %s", table, df.columns)
    else:
        log.info("%s rows: %s; columns: %s", table, rows, df.columns)
