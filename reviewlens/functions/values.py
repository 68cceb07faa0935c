"""Column expressions that turn raw string cells and JSON values into typed inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import WS_CLASS

# Label spellings accepted besides integers (compared after trim + lower-case).
FAKE_WORDS = ["fake", "1", "true", "yes", "y"]
GENUINE_WORDS = ["genuine", "real", "0", "false", "no", "n"]

# Text Python's int() accepts: optional sign, digits with single underscores between.
INT_STRING = rf"(?U)^[{WS_CLASS}]*[+-]?[0-9](_?[0-9])*[{WS_CLASS}]*$"
# Text Python's float() accepts (ASCII digits): decimal with optional exponent, inf, nan.
_DIGITS = r"[0-9](_?[0-9])*"
FLOAT_STRING = (
    rf"(?U)^[{WS_CLASS}]*[+-]?("
    rf"(({_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)([eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))"
    rf"[{WS_CLASS}]*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def normalize_label(raw) -> Column:
    """Raw label cell -> 1 (fake), 0 (genuine) or null.

    An integer spelling (``" 1 "``, ``"1_0"``) is read as that integer; otherwise the
    trimmed, lower-cased word is looked up in the two word lists.
    """
    r = _col(raw)
    as_int = F.when(r.rlike(INT_STRING), _strip(F.regexp_replace(r, "_", "")).try_cast("bigint"))
    word = F.lower(_strip(r))
    from_word = (F.when(word.isin(FAKE_WORDS), F.lit(1))
                 .when(word.isin(GENUINE_WORDS), F.lit(0)))
    return F.when(r.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(as_int.try_cast("int"), from_word.cast("int")))


def parse_float(raw) -> Column:
    """A string parsed the way Python's float() does, null when it is not a number."""
    r = _col(raw)
    return F.when(r.rlike(FLOAT_STRING), _strip(F.regexp_replace(r, "_", "")).try_cast("double"))


def parse_int(raw) -> Column:
    """A string parsed the way Python's int() does, null when it is not an integer."""
    r = _col(raw)
    return F.when(r.rlike(INT_STRING), _strip(F.regexp_replace(r, "_", "")).try_cast("bigint"))


def _decimal(raw) -> Column:
    """The cell as a decimal number, null when unparseable; Spark alone would read "5d" and "5f" as 5."""
    r = _col(raw)
    return F.when(~r.cast("string").rlike(r"(?U)[0-9.][dDfF]\s*$"), r.try_cast("double"))


def decimal_or_zero(raw) -> Column:
    """Serving-profile number: the cell as a decimal number, 0 when absent or unparseable."""
    v = _decimal(raw)
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def truncated_int_or_zero(raw) -> Column:
    """Serving-profile flag: decimal number truncated toward zero, 0 when unparseable."""
    v = _decimal(raw)
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(9.2e18))
    return F.when(ok, v.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def verified_from_words(raw) -> Column:
    """Training-profile flag: TRUE/FALSE in any letter case -> 1/0; everything else 0."""
    u = F.upper(_col(raw))
    return F.when(u == "TRUE", F.lit(1)).otherwise(F.lit(0))


def numeric_or_null(raw) -> Column:
    """Training-profile number: the cell as a decimal number, null when unparseable."""
    v = _decimal(raw)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
