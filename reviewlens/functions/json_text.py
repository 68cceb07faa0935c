"""JSON encoding of values as the browser client writes its CSV download."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes applied in this order: backslash first so later escapes are not doubled.
_SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]
# Every other control character U+0000..U+001F becomes \u00xx (lower-case hex).
_CONTROL_ESCAPES = [(chr(c), "\\u%04x" % c) for c in range(0x20) if chr(c) not in "\b\f\n\r\t"]


def json_string(value) -> Column:
    """A string as a JSON string literal: quoted, with \\", \\\\, \\b, \\f, \\n, \\r, \\t and \\u00xx escapes."""
    s = F.coalesce(value if isinstance(value, Column) else F.col(value), F.lit(""))
    for raw, escaped in _SHORT_ESCAPES + _CONTROL_ESCAPES:
        s = F.replace(s, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit('"'), s, F.lit('"'))


def json_number(value) -> Column:
    """A double in shortest form, with a whole number written without '.0' (50.0 -> 50)."""
    v = value if isinstance(value, Column) else F.col(value)
    s = v.cast("string")
    return F.regexp_replace(s, r"\.0$", "")
