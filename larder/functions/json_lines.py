"""Judging JSON Lines text with JVM expressions only.

A line is accepted when it is exactly one JSON object with standard syntax:
no single quotes, no NaN or Infinity literals, nothing after the object.  Spark's
JSON functions are lenient about quotes and trailing text, so the rule combines
four checks that are each cheap and vectorised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted JSON string: no raw control characters, escapes allowed.
_JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"'
# What may remain of valid JSON once its strings are removed.
_JSON_SKELETON = r"^[ \t\r\n{}\[\],:0-9eE.+\-truefalsn]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_line(c: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return _col(c).rlike(r"(?U)^\s*$")


def is_json_object(c: Column | str) -> Column:
    """True when the text is exactly one standard JSON object (blanks around allowed).

    * it starts with ``{`` after leading white space;
    * wrapped in ``[...]`` it is an array of exactly one element, which rejects
      unclosed objects, bad literals and a second value after a comma;
    * wrapped as ``{"v": ...}`` it still parses, which rejects trailing text that
      would close the array early;
    * with its double-quoted strings removed, only JSON punctuation, numbers and
      the literals true/false/null remain, which rejects single-quoted strings.
    """
    line = _col(c)
    starts_object = line.rlike(r"^[ \t\r\n]*\{")
    one_element = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    wrapped = F.get_json_object(F.concat(F.lit('{"v":'), line, F.lit("}")), "$.v")
    skeleton = F.regexp_replace(line, _JSON_STRING, "")
    return F.coalesce(
        starts_object & one_element & wrapped.isNotNull() & skeleton.rlike(_JSON_SKELETON),
        F.lit(False),
    )
