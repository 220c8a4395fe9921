"""Column functions built from Spark's JVM-side expressions (no Python UDFs)."""

from larder.functions.json_lines import is_blank_line, is_json_object
from larder.functions.timestamps import parse_iso_utc, utc_instant, utc_wall_clock

__all__ = [
    "is_blank_line",
    "is_json_object",
    "parse_iso_utc",
    "utc_instant",
    "utc_wall_clock",
]
